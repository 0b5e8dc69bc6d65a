"""Browsing: filters, lists, look-ups and per-complaint views.

Filters run after enrichment, so a filter never changes a repeat flag.
"First rows" views use ``orderBy(...).limit(n)``, which Spark plans as a
per-partition top-n followed by one small merge, never a full sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomwatch.functions import day_label, to_ntz
from loomwatch.operators.enrich import normalize_decision, resolved
from loomwatch.operators.metrics import action_done, order_key
from loomwatch.settings import AGED_AFTER_DAYS, COMMON, REPORT_DETAIL_ROWS


# Columns that order rows sharing one file position (a serial delivered
# more than once with different content): dated rows first, then by date,
# customer, issue, department, decision and age, missing values last.
TIE_COLUMNS = ("registered_at", "customer", "issue", "dept", "decision", "days_open")


def file_order_columns() -> list[Column]:
    """Sort columns of file order with a deterministic tie-break."""
    cols = [order_key()]
    for c in TIE_COLUMNS:
        cols += [F.col(c).isNull(), F.col(c)]
    return cols


def _yes_no(flag: str) -> Column:
    return F.when(F.col(flag), "Yes").otherwise("No")


def filter_complaints(
    df: DataFrame,
    source: str,
    depts: Sequence[str] = (),
    decisions: Sequence[str] = (),
    critical_only: bool = False,
) -> DataFrame:
    """One source's complaints filtered by departments, normalised decisions
    and the critical flag; an empty list means no filter on that column."""
    out = df.filter(F.col("source_id") == source)
    if depts:
        out = out.filter(F.col("dept").isin(list(depts)))
    if decisions:
        out = out.filter(F.col("decision").isin(list(decisions)))
    if critical_only:
        out = out.filter("is_critical")
    return out


def filter_date_range(df: DataFrame, start, end) -> DataFrame:
    """Complaints registered from ``start`` to ``end`` inclusive.

    Both bounds are dates taken at midnight, so a complaint dated on the
    last day counts; undated complaints drop out.
    """
    lo = to_ntz(f"{start} 00:00:00")
    hi = to_ntz(f"{end} 00:00:00")
    return df.filter(F.col("registered_at").between(lo, hi))


REPORT_KINDS = ("weekly", "critical", "rejected", "overdue", "repeat", "department", "customer", "issue")
_FLAG_OF_KIND = {
    "critical": "is_critical",
    "rejected": "is_rejected",
    "overdue": "is_overdue",
    "repeat": "is_repeat",
}
_COLUMN_OF_KIND = {"department": "dept", "customer": "customer", "issue": "issue"}


def select_report_rows(df: DataFrame, kind: str, values: Sequence[str] = ()) -> DataFrame:
    """Rows of a report of ``kind``: all rows, rows with a flag, or rows whose
    department, customer or issue equals one of ``values`` exactly."""
    if kind not in REPORT_KINDS:
        raise ValueError(f"unknown report kind {kind!r}; expected one of {REPORT_KINDS}")
    if kind in _FLAG_OF_KIND:
        return df.filter(F.col(_FLAG_OF_KIND[kind]))
    if kind in _COLUMN_OF_KIND and values:
        return df.filter(F.col(_COLUMN_OF_KIND[kind]).isin(list(values)))
    return df


def critical_list(df: DataFrame) -> DataFrame:
    """Critical complaints of all sources with their date formatted."""
    return df.filter("is_critical").select(
        "source_id", "sr_no", "customer", day_label("registered_at").alias("registered"),
        "issue", "dept", "decision", "days_open",
    )


def overdue_complaints(df: DataFrame) -> DataFrame:
    """Every overdue complaint: the candidates for department alarms."""
    return df.filter("is_overdue")


def requested(df: DataFrame, requests: Iterable[tuple[str, str]]) -> DataFrame:
    """All complaints matching a (source, serial) request.

    The serial is compared as text, exactly as typed.
    """
    schema = T.StructType(
        [T.StructField("source_id", T.StringType()), T.StructField("sr_no", T.StringType())]
    )
    wanted = df.sparkSession.createDataFrame(list(requests), schema)
    # The request list is a parameter of the call, small by construction.
    return df.join(F.broadcast(wanted), ["source_id", "sr_no"], "left_semi")


def first_of_serial(hits: DataFrame) -> DataFrame:
    """The first complaint, in file order, of each source and serial."""
    cols = [c for c in hits.columns if c not in ("source_id", "sr_no")]
    keys = [c.alias(f"_k{i}") for i, c in enumerate(file_order_columns())]
    first = hits.groupBy("source_id", "sr_no").agg(
        F.min(F.struct(*keys, *[F.col(c) for c in cols])).alias("m")
    )
    return first.select("source_id", "sr_no", *[F.col(f"m.{c}").alias(c) for c in cols])


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group, numbered from 1 as ``position``.

    Every task keeps ``n`` rows per group before the shuffle, so no group is
    gathered whole.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def distinct_repeats(df: DataFrame) -> DataFrame:
    """Each repeated (customer, issue) pair once, by its first complaint.

    The first complaint is the one earliest in file order; one aggregation
    gives both the count and that row, so no group is sorted.
    """
    pairs = df.filter(F.col("customer").isNotNull() & F.col("issue").isNotNull())
    first = pairs.groupBy("customer", "issue").agg(
        F.count(F.lit(1)).alias("repeat_count"),
        F.min(
            F.struct(
                order_key().alias("o"),
                # Rows sharing the first position (a serial delivered twice
                # with different content) resolve to a dated row first, then
                # the earliest date, then the department.
                F.col("registered_at").isNull().alias("_undated"), "registered_at",
                F.col("dept").isNull().alias("_no_dept"), "dept", "days_open",
                "source_id", "source_ord", "file_path", "row_seq", "sr_no",
            )
        ).alias("m"),
    )
    return first.filter(F.col("repeat_count") > 1).select(
        "customer", "issue", "m.source_id", "m.source_ord", "m.file_path", "m.row_seq",
        "m.sr_no", "m.registered_at", "m.dept", "m.days_open", "repeat_count",
    )


# Sections of the alarm feed and how many rows each shows.
FEED_SECTIONS = {"overdue_common": 4, "overdue_accounts": 2, "rejected_common": 3, "repeat_common": 3}


def active_alarm_feed(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """The overview alarm feed: first overdue, rejected and repeated rows.

    Sections, each in file order: the first 4 overdue register rows, the
    first 2 overdue rows of all account feeds together, the first 3 rejected
    register rows and the first 3 repeated register ``pairs`` (from
    :func:`distinct_repeats`, by their delivered names).
    """
    common = F.col("source_id") == COMMON
    sections = F.array_compact(F.array(
        F.when(common & F.col("is_overdue"), "overdue_common"),
        F.when(~common & F.col("is_overdue"), "overdue_accounts"),
        F.when(common & F.col("is_rejected"), "rejected_common"),
    ))
    columns = ["section", "source_ord", "file_path", "row_seq", *TIE_COLUMNS, "source_id", "sr_no"]
    rows = df.withColumn("section", F.explode(sections)).select(*columns)
    pairs = pairs.withColumns({"section": F.lit("repeat_common"), "decision": F.lit(None).cast("string")})
    top = first_rows(rows.unionByName(pairs.select(*columns)), ["section"], file_order_columns(), max(FEED_SECTIONS.values()))
    shown = F.element_at(F.create_map(*[F.lit(x) for kv in FEED_SECTIONS.items() for x in kv]), F.col("section"))
    return top.filter(F.col("position") <= shown).select(
        "section", F.col("position").cast("int"), "source_id", "sr_no", "customer", "issue", "dept", "days_open"
    )


def severity_columns() -> list[Column]:
    """Severity, aged marker, resolution status and shown decision."""
    severity = (
        F.when(F.col("is_rejected") | F.col("is_overdue"), "high")
        .when(F.col("is_repeat"), "medium")
        .otherwise("normal")
    )
    status = (
        F.when(resolved("decision"), "resolved")
        .when(F.lower("decision") == "rejected", "rejected")
        .otherwise("open")
    )
    shown = F.when(F.col("decision") == "", "Pending").otherwise(F.col("decision"))
    return [
        severity.alias("severity"),
        (F.col("days_open") > AGED_AFTER_DAYS).alias("aged"),
        status.alias("status"),
        shown.alias("shown_decision"),
    ]


def classify_severity(df: DataFrame) -> DataFrame:
    """Each complaint labelled for reports: severity, aged, status."""
    return df.select("sr_no", *severity_columns())


def report_details(df: DataFrame, max_rows: int = REPORT_DETAIL_ROWS) -> DataFrame:
    """The first ``max_rows`` report rows with status and age, and how many
    rows are left over (the same value on every row)."""
    total = df.agg(F.count(F.lit(1))).scalar()
    top = df.orderBy(*file_order_columns()).limit(max_rows)
    # The window sees at most max_rows rows.
    pos = F.row_number().over(Window.orderBy(*file_order_columns()))
    status = severity_columns()[2]
    return top.select(
        pos.cast("int").alias("position"), "sr_no", "customer", "issue", "dept",
        status, "days_open",
        F.greatest(total - F.lit(max_rows), F.lit(0)).cast("bigint").alias("more"),
    )


def report_attachment(df: DataFrame) -> DataFrame:
    """The table attached to a report: one row per report row."""
    return df.select("customer", "issue", "dept", "decision", "days_open", "corrective_action")


def complaint_listing(df: DataFrame) -> DataFrame:
    """Browsable list with formatted date and Yes/No markers."""
    return df.select(
        "sr_no", "customer", day_label("registered_at").alias("registered"), "issue",
        "dept", "decision", "days_open", _yes_no("is_repeat").alias("repeat"),
        _yes_no("is_overdue").alias("overdue"),
    )


def complaint_timeline(df: DataFrame) -> DataFrame:
    """Four handling stages per complaint, one row each.

    Registered, Corrective Action, QA Decision and Closed / Resolved, with a
    detail text, a done flag and a tone (info, good, waiting, bad, neutral).
    The action falls back to the root cause only for feeds without an
    action column.
    """
    action = F.when(F.col("has_action_col"), F.col("corrective_action")).otherwise(
        F.col("root_cause")
    )
    act_done = action_done(action)
    low = F.lower("decision")
    decided = ~low.isin("pending", "nan", "")
    closed = resolved("decision")

    def stage(no: int, name: str, detail: Column, done: Column, tone: Column, days: Column) -> Column:
        return F.struct(
            F.lit(no).alias("stage_no"), F.lit(name).alias("stage"), detail.alias("detail"),
            done.alias("done"), tone.alias("tone"), days.cast("bigint").alias("days_ago"),
        )

    none = F.lit(None).cast("bigint")
    stages = F.array(
        stage(
            1, "Registered",
            F.coalesce(day_label("registered_at"), F.lit("—")),
            F.lit(True), F.lit("info"),
            F.when(F.col("registered_at").isNotNull(), F.col("days_open")),
        ),
        stage(
            2, "Corrective Action",
            F.when(act_done, F.substring(action, 1, 40)).otherwise("Pending"),
            act_done, F.when(act_done, "good").otherwise("waiting"), none,
        ),
        stage(
            3, "QA Decision", F.col("decision"), decided,
            F.when(closed, "good").when(low == "rejected", "bad").otherwise("waiting"), none,
        ),
        stage(
            4, "Closed / Resolved", F.when(closed, "Resolved").otherwise("Open"), closed,
            F.when(closed, "good").otherwise("neutral"), none,
        ),
    )
    return df.select("sr_no", F.inline(stages))


def flag_repeats(register: DataFrame) -> DataFrame:
    """Rows per exact (customer, issue) pair of raw register rows."""
    return (
        register.filter(F.col("customer").isNotNull() & F.col("issue").isNotNull())
        .groupBy("customer", "issue")
        .agg(F.count(F.lit(1)).alias("repeat_count"))
        .withColumn("is_repeat", F.col("repeat_count") > 1)
    )


def decision_mapping(register: DataFrame) -> DataFrame:
    """Every raw QA decision with its normalised form and row count."""
    return (
        register.groupBy("qa_decision")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("qa_decision", normalize_decision("qa_decision").alias("decision"), "rows")
    )
