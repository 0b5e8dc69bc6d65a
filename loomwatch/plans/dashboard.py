"""Dashboard jobs over every source: scorecards, summaries and headline counts.

Each job reads the input tables of ``data_dir``, enriches every complaint at
the close of the reporting period and aggregates.  Nothing is collected to
the driver: the result is a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomwatch.operators import metrics
from loomwatch.plans.complaints import complaints, source_complaints_view
from loomwatch.session import work_dir
from loomwatch.settings import COMMON, PERIOD_END
from loomwatch.sources.sinks import export_table, read_back


def _exported(spark: SparkSession, df: DataFrame, name: str, data_dir: str, as_of, out_dir: str | None) -> DataFrame:
    """Export ``df`` as CSV for download and return it as read back."""
    base = out_dir or work_dir(spark, "exports", data_dir)
    path = export_table(df, base, name, as_of, "csv")
    return read_back(spark, path, "csv", df)


def department_scorecard(spark: SparkSession, data_dir: str, as_of=PERIOD_END, out_dir: str | None = None) -> DataFrame:
    """Score every department 0-100, band it, with its counts and top issue.

    The scorecard is exported as CSV under a folder named with the result
    and ``as_of`` (replaced on rerun) and returned as read back.
    """
    card = metrics.department_scorecard(complaints(spark, data_dir, as_of))
    return _exported(spark, card, "department_scorecard", data_dir, as_of, out_dir)


def overview_kpis(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Headline counts over all sources, closed and pending over the register."""
    return metrics.overview_kpis(complaints(spark, data_dir, as_of))


def active_alarm_count(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Number of critical complaints across every source."""
    return metrics.active_alarm_count(complaints(spark, data_dir, as_of))


def top_issue(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Each department's most frequent issue across all sources."""
    return metrics.top_issue(complaints(spark, data_dir, as_of), "dept")


def department_summary(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Per department: complaints, critical ones, all-clear flag, top issue."""
    return metrics.department_summary(complaints(spark, data_dir, as_of))


def quality_rates(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Decision counts, percentages and mean age over all sources."""
    return metrics.quality_rates(complaints(spark, data_dir, as_of))


def quality_score(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """One overall 0-100 quality score."""
    return metrics.quality_score(complaints(spark, data_dir, as_of))


def customer_summary(spark: SparkSession, data_dir: str, as_of=PERIOD_END, out_dir: str | None = None) -> DataFrame:
    """Per customer: counts, acceptance percentage and top issue.

    Exported as CSV like the scorecard and returned as read back.
    """
    summary = metrics.customer_summary(complaints(spark, data_dir, as_of))
    return _exported(spark, summary, "customer_summary", data_dir, as_of, out_dir)


def issue_risk(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Per issue: counts and a High, Medium or Low risk rating."""
    return metrics.issue_risk(complaints(spark, data_dir, as_of))


def source_quality(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """The register and each key account compared on decisions and score."""
    return metrics.source_quality(complaints(spark, data_dir, as_of))


def monthly_quality_trend(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Volume, rejections, overdue cases and score per month of registration."""
    return metrics.monthly_quality_trend(complaints(spark, data_dir, as_of))


# Departments of the standard selection view.
SELECTION_DEPTS = ["QA"]


def selection_kpis(
    spark: SparkSession, data_dir: str, as_of=PERIOD_END, depts=None, source: str = COMMON
) -> DataFrame:
    """Headline counts of the register, or of a key account, in chosen departments."""
    from loomwatch.operators.browse import filter_complaints

    rows = filter_complaints(
        source_complaints_view(spark, data_dir, source, as_of), source,
        SELECTION_DEPTS if depts is None else depts,
    )
    return metrics.selection_kpis(rows)


def aging_buckets(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Open complaints per department by age band, over all sources."""
    return metrics.aging_buckets(complaints(spark, data_dir, as_of))


def response_times(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """How fast each department acts, against the 48 hours that alarms demand."""
    return metrics.response_times(complaints(spark, data_dir, as_of))
