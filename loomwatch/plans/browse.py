"""Browsing and listing jobs over the common register or all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwatch.functions import parse_register_date
from loomwatch.operators import browse, changes, metrics, repeats
from loomwatch.operators.enrich import age_in_days, enrich
from loomwatch.operators.enrich import fill_customer as fill_customer_op
from loomwatch.plans.complaints import (
    complaints,
    read_canonical,
    register_canonical,
    register_complaints_view,
    source_complaints_view,
)
from loomwatch.session import work_dir
from loomwatch.settings import PERIOD_END
from loomwatch.sources.sinks import export_table
from loomwatch.sources.tables import read_table

# Default parameters of the standard browsing views.
QA_BROWSE = {"source": "common", "depts": ["QA", "Packing"], "decisions": ["Rejected", "Pending"], "critical_only": True}
ACCOUNT_BROWSE = {"source": "HALVORSEN WEAVES AS", "depts": ["QA", "Packing"], "decisions": ["Pending", "Rejected"]}
FIRST_HALF_YEAR = ("2026-01-01", "2026-06-30")
FIRST_QUARTER_MONTH = ("2026-03-01", "2026-03-31")
ISSUE_REPORT_VALUES = ["Holes", "Shade variation"]
LOOKUP_REQUESTS = [
    ("common", "1000"),
    ("HALVORSEN WEAVES AS", "B900"),
    ("CASA LUMEN S.R.L.", "860"),
    ("common", "0"),
]

_SHORT = ["sr_no", "customer", "issue", "dept", "decision", "days_open"]


def enrich_complaints(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Every register complaint with decision, age and the four flags."""
    from loomwatch.operators.enrich import ENRICHED_COLUMNS

    return register_complaints_view(spark, data_dir, as_of).select(*ENRICHED_COLUMNS)


def normalize_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw QA decision with its normalised form and row count."""
    return browse.decision_mapping(read_table(spark, data_dir, "register_rows"))


def days_open(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Each register row's parsed date and age in whole days."""
    from loomwatch.functions import days_between, to_ntz

    reg = read_table(spark, data_dir, "register_rows")
    parsed = reg.select("sr_no", "register_date", parse_register_date("register_date").alias("registered_at"))
    days = F.coalesce(days_between("registered_at", to_ntz(as_of)), F.lit(0).cast("bigint"))
    return parsed.withColumn("days_open", days)


def fill_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: named rows and whether its missing names are filled."""
    return fill_customer_op(read_canonical(spark, data_dir))


def flag_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each customer raised the same issue in the register."""
    return browse.flag_repeats(read_table(spark, data_dir, "register_rows"))


def _repeated_pairs(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    reg = register_canonical(read_table(spark, data_dir, "register_rows"))
    return browse.distinct_repeats(reg.withColumn("days_open", age_in_days(as_of)))


def distinct_repeats(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Each repeated register pair once, by its first complaint.

    Names count as delivered: a complaint without one is in no pair.
    """
    return _repeated_pairs(spark, data_dir, as_of).select(
        "customer", "issue", F.col("sr_no").cast("bigint").alias("sr_no"),
        "registered_at", "dept", "repeat_count",
    )


def complaint_timeline(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Four handling stages of every register complaint."""
    out = browse.complaint_timeline(register_complaints_view(spark, data_dir, as_of))
    return out.withColumn("sr_no", F.col("sr_no").cast("bigint"))


def complaint_listing(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """The browsable register list with formatted date and Yes/No markers."""
    return browse.complaint_listing(register_complaints_view(spark, data_dir, as_of))


def classify_severity(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Severity, aged marker and status of every register complaint."""
    return browse.classify_severity(register_complaints_view(spark, data_dir, as_of))


def filter_complaints(spark: SparkSession, data_dir: str, as_of=PERIOD_END, **params) -> DataFrame:
    """One source browsed by department, decision and critical flag.

    ``source`` is ``common`` (the register, the default) or a key account.
    """
    p = {**QA_BROWSE, **params}
    rows = browse.filter_complaints(source_complaints_view(spark, data_dir, p["source"], as_of), **p)
    return rows.select("sr_no", "customer", "issue", "dept", "decision", "days_open", "is_critical")


def browse_account(
    spark: SparkSession, data_dir: str, as_of=PERIOD_END, period=FIRST_HALF_YEAR, out_dir: str | None = None, **params
) -> DataFrame:
    """An account manager's list: one account's complaints of a period.

    The selection's headline counts and its departments are written beside it,
    as ``selection_kpis`` and ``department_summary`` under ``out_dir``.
    """
    p = {**ACCOUNT_BROWSE, **params}
    rows = browse.filter_complaints(source_complaints_view(spark, data_dir, p["source"], as_of), **p)
    rows = browse.filter_date_range(rows, *period)
    base = out_dir or work_dir(spark, "browse_account", f"{data_dir}/{p['source']}")
    export_table(metrics.selection_kpis(rows), base, "selection_kpis", as_of, "parquet")
    export_table(metrics.department_summary(rows), base, "department_summary", as_of, "parquet")
    return browse.complaint_listing(rows)


def repeat_chains(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Days between consecutive complaints of each repeated customer and issue."""
    return repeats.repeat_chains(complaints(spark, data_dir, as_of))


def customer_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer codes with unsteady names, and the repeats these hide."""
    return repeats.customer_spellings(read_table(spark, data_dir, "register_rows"))


def filter_date_range(spark: SparkSession, data_dir: str, as_of=PERIOD_END, start=None, end=None) -> DataFrame:
    """Register complaints registered within an inclusive date range."""
    lo, hi = start or FIRST_QUARTER_MONTH[0], end or FIRST_QUARTER_MONTH[1]
    rows = browse.filter_date_range(register_complaints_view(spark, data_dir, as_of), lo, hi)
    return rows.select("sr_no", "registered_at", "customer", "issue", "dept", "decision")


def select_report_rows(spark: SparkSession, data_dir: str, as_of=PERIOD_END, kind="issue", values=None) -> DataFrame:
    """Register rows of one report kind, listed rather than grouped."""
    vals = ISSUE_REPORT_VALUES if values is None else values
    rows = browse.select_report_rows(register_complaints_view(spark, data_dir, as_of), kind, vals)
    return rows.select(*_SHORT)


def critical_list(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Critical complaints of all sources with formatted date."""
    return browse.critical_list(complaints(spark, data_dir, as_of))


def lookup_complaint(spark: SparkSession, data_dir: str, as_of=PERIOD_END, requests=None) -> DataFrame:
    """First complaint matching each (source, serial) request."""
    rows = read_canonical(spark, data_dir)
    hits = browse.requested(rows, requests or LOOKUP_REQUESTS)
    found = browse.first_of_serial(enrich(rows, as_of, only=hits))
    return found.select("source_id", "sr_no", "customer", "issue", "dept", "decision", "days_open", "is_critical")


def overdue_complaints(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Every overdue complaint across all sources."""
    rows = browse.overdue_complaints(complaints(spark, data_dir, as_of))
    return rows.select("source_id", "sr_no", "customer", "issue", "dept", "registered_at", "days_open")


def active_alarm_feed(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """The overview page's alarm feed in fixed sections."""
    return browse.active_alarm_feed(complaints(spark, data_dir, as_of), _repeated_pairs(spark, data_dir, as_of))


def report_details(spark: SparkSession, data_dir: str, as_of=PERIOD_END, kind="critical") -> DataFrame:
    """First twelve rows of a register report and how many more exist."""
    rows = browse.select_report_rows(register_complaints_view(spark, data_dir, as_of), kind)
    return browse.report_details(rows)


def report_attachment(spark: SparkSession, data_dir: str, as_of=PERIOD_END, kind="overdue") -> DataFrame:
    """The attachment table of a register report."""
    rows = browse.select_report_rows(register_complaints_view(spark, data_dir, as_of), kind)
    return browse.report_attachment(rows)


def facet_values(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Distinct filter choices of the register."""
    from loomwatch.operators.metrics import facet_values as facets

    return facets(register_complaints_view(spark, data_dir, as_of))


def alert_key(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """The alarm de-duplication key of every register complaint."""
    from loomwatch.operators.alarms import alert_key_expr

    return register_complaints_view(spark, data_dir, as_of).select("sr_no", alert_key_expr().alias("alert_key"))


def alert_key_by_record(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """The record-based alarm key of every register complaint."""
    from loomwatch.operators.alarms import record_key_expr

    return register_complaints_view(spark, data_dir, as_of).select("sr_no", record_key_expr().alias("alert_key"))


# Last week's review, against which the worklist is drawn up.
LAST_REVIEW = "2026-06-23 12:00:00"


def newly_critical(spark: SparkSession, data_dir: str, as_of=PERIOD_END, since=LAST_REVIEW) -> DataFrame:
    """The register's complaints that turned critical after ``since``, and why."""
    return changes.newly_critical(read_table(spark, data_dir, "register_rows"), since, as_of)
