"""Report jobs: source selection, headline figures and weekly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwatch.operators import browse, reports
from loomwatch.plans.complaints import complaints, register_complaints_view
from loomwatch.session import work_dir
from loomwatch.settings import PERIOD_END
from loomwatch.sources.sinks import stamp, write_table

# Accounts chosen for the standard account report.
ACCOUNT_REPORT_SOURCES = ["MERIDIAN DRAPERY LTD", "KESTREL HOME BV", "QUILLON INTÉRIEUR SA"]


def select_sources(spark: SparkSession, data_dir: str, as_of=PERIOD_END, sources=None) -> DataFrame:
    """Complaints of the chosen sources (none chosen means the register)."""
    rows = reports.select_sources(
        complaints(spark, data_dir, as_of), ACCOUNT_REPORT_SOURCES if sources is None else sources
    )
    return rows.select("source_id", "sr_no", "customer", "issue", "dept", "decision", "days_open", "is_critical")


def report_kpis(spark: SparkSession, data_dir: str, as_of=PERIOD_END, sources=None, kind="rejected") -> DataFrame:
    """The four headline figures of a report over chosen sources."""
    rows = reports.select_sources(
        complaints(spark, data_dir, as_of), ACCOUNT_REPORT_SOURCES if sources is None else sources
    )
    return reports.report_kpis(browse.select_report_rows(rows, kind))


def weekly_stats(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Top issues, customers and rejecting departments over all history."""
    return reports.weekly_stats(complaints(spark, data_dir, as_of))


def recent_week_stats(spark: SparkSession, data_dir: str, as_of=PERIOD_END, days: int = 7) -> DataFrame:
    """Weekly statistics over the last seven days of registrations only.

    Flags are computed over all rows before the date filter.
    """
    rows = reports.recent_rows(complaints(spark, data_dir, as_of), as_of, days)
    return reports.weekly_stats(rows)


def rank_issues(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Ranks and bar lengths of the weekly top issues."""
    return reports.rank_issues(weekly_stats(spark, data_dir, as_of))


def build_report(spark: SparkSession, data_dir: str, as_of=PERIOD_END, out_dir: str | None = None) -> DataFrame:
    """Headline figures of all eight report kinds over the register.

    Also writes every kind's attachment rows (customer, issue, department,
    decision, age, action), partitioned by kind, under a folder named with
    ``as_of``; a rerun replaces that folder.
    """
    rows = register_complaints_view(spark, data_dir, as_of)
    base = out_dir or work_dir(spark, "build_report", data_dir)
    attachments = rows.select(
        F.explode(reports.report_kinds_of_row()).alias("kind"),
        *browse.report_attachment(rows).columns,
    )
    write_table(attachments, f"{base}/attachments/as_of={stamp(as_of)}", "parquet", partition_by=["kind"])
    return reports.report_headlines(rows, as_of)


def source_reports(spark: SparkSession, data_dir: str, as_of=PERIOD_END, out_dir: str | None = None) -> DataFrame:
    """The complete reports of every source, ready to send.

    Each report's rows are written as its attachment, by source and kind, under
    a folder named with ``as_of``; a rerun replaces that folder.
    """
    rows = complaints(spark, data_dir, as_of)
    base = out_dir or work_dir(spark, "source_reports", data_dir)
    attached = reports.kinds_of_source_rows(rows).select("source_id", "kind", *browse.report_attachment(rows).columns)
    write_table(attached, f"{base}/attachments/as_of={stamp(as_of)}", "parquet", partition_by=["source_id", "kind"])
    return reports.source_reports(rows)
