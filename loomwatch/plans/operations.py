"""The day's work in one run: intake, reload, scores and alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwatch.operators.alarms import alarm_candidates
from loomwatch.operators.metrics import measure, quality_score_expr
from loomwatch.plans.alarms import run_check
from loomwatch.plans.complaints import complaints
from loomwatch.plans.intake import register_complaints, registrations_store
from loomwatch.session import work_dir
from loomwatch.settings import PERIOD_END
from loomwatch.sources.sinks import stamp
from loomwatch.sources.tables import read_table


def daily_operations(
    spark: SparkSession, data_dir: str, as_of=PERIOD_END,
    registered: str | None = None, checks: str | None = None,
) -> DataFrame:
    """Register waiting complaints, reload everything, score and alarm departments.

    One row per department.  ``registered`` and ``checks`` are the stores of
    registrations and of alarm checks; a rerun, also in a new session, finds the
    submissions registered and rewrites the day's check instead of adding one.
    """
    registered = registered or registrations_store(spark, data_dir)
    checks = checks or work_dir(spark, "daily_operations", data_dir)
    register_complaints(spark, data_dir, registered)
    rows = complaints(spark, data_dir, as_of, registered)
    outbox = run_check(
        spark, alarm_candidates(rows), read_table(spark, data_dir, "alert_keys"),
        read_table(spark, data_dir, "dept_routes"), checks, f"day-{stamp(as_of)}", as_of,
    )
    placed = rows.filter(F.col("dept").isNotNull())
    counts = placed.groupBy("dept").agg(
        F.count("submission_id").alias("registered"),
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(measure(m)).alias(m) for m in ("critical", "overdue", "accepted", "repeats")],
    )
    score = quality_score_expr(*map(F.col, ("total", "accepted", "overdue", "repeats")))
    alarmed = outbox.select("dept", "recipient", F.lit(True).alias("alarmed"))
    return counts.join(alarmed, "dept", "left").select(
        "dept", "registered", "total", "critical", "overdue", score.alias("score"),
        F.coalesce("alarmed", F.lit(False)).alias("alarmed"), "recipient",
    )
