"""Metric rules on small invented inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from loomwatch.operators import browse, metrics

FLAGS = (
    "dept string, issue string, decision string, is_rejected boolean, is_overdue boolean, "
    "is_repeat boolean, is_critical boolean, days_open bigint, source_id string, source_ord int, "
    "file_path string, row_seq long, sr_no string, customer string, registered_at timestamp_ntz"
)


def test_empty_input_gives_zero_rates_and_full_score(spark):
    empty = spark.createDataFrame([], FLAGS)
    (rates,) = metrics.quality_rates(empty).collect()
    assert all(v == 0 for v in rates.asDict().values())
    assert metrics.quality_score(empty).collect()[0].score == 100
    assert metrics.overview_kpis(empty).collect()[0].asDict() == dict.fromkeys(
        ["total", "critical", "rejected", "overdue", "repeats", "closed", "pending"], 0)


def test_bands(spark):
    df = spark.createDataFrame([(49,), (50,), (74,), (75,)], "s int")
    assert [r.b for r in df.select(metrics.band(F.col("s")).alias("b")).collect()] == ["Poor", "Average", "Average", "Good"]


def test_issue_risk_levels(spark):
    rows = []
    for issue, rejected, repeats in [("a", 3, 0), ("b", 0, 4), ("c", 2, 3), ("d", 2, 0)]:
        n = max(rejected, repeats)
        for i in range(n):
            rows.append(("QA", issue, "x", i < rejected, False, i < repeats, True, 1, "common", 0, None, i, str(i), "c", None))
    risk = {r.issue: r.risk for r in metrics.issue_risk(spark.createDataFrame(rows, FLAGS)).collect()}
    assert risk == {"a": "High", "b": "High", "c": "Medium", "d": "Low"}


def test_report_details_counts_what_is_left(spark):
    def rows(n):
        return spark.createDataFrame(
            [("QA", "i", "Open", False, False, False, True, 1, "common", 0, None, k, str(k), "c", None) for k in range(n)], FLAGS)
    assert {r.more for r in browse.report_details(rows(12)).collect()} == {0}
    got = browse.report_details(rows(13)).collect()
    assert len(got) == 12 and {r.more for r in got} == {1}
    assert [r.position for r in got] == list(range(1, 13))
