"""Reports: source selection, headline figures, weekly top lists.

A report is a set of complaint rows plus headline figures.  The figures of
all eight report kinds come from one conditional aggregation over the
enriched rows, so building every kind costs one scan.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwatch.functions import to_ntz
from loomwatch.functions.dates import as_datetime
from loomwatch.operators.browse import REPORT_KINDS, first_rows, severity_columns
from loomwatch.settings import COMMON, REPORT_DETAIL_ROWS

# Display titles of the report kinds.
REPORT_TITLES = {
    "weekly": "Weekly complaint summary",
    "critical": "Critical complaints",
    "rejected": "Rejected complaints",
    "overdue": "Overdue complaints",
    "repeat": "Repeated complaints",
    "department": "Complaints by department",
    "customer": "Complaints by customer",
    "issue": "Complaints by issue",
}

_KIND_FLAG = {
    "weekly": None,
    "critical": "is_critical",
    "rejected": "is_rejected",
    "overdue": "is_overdue",
    "repeat": "is_repeat",
    "department": None,
    "customer": None,
    "issue": None,
}


def _kind_filter() -> dict[str, Column]:
    """Rows each report kind keeps when no value list is given."""
    return {k: (F.lit(True) if f is None else F.col(f)) for k, f in _KIND_FLAG.items()}


def select_sources(df: DataFrame, sources: Sequence[str] = ()) -> DataFrame:
    """Complaints of the chosen sources; choosing none means the register."""
    chosen = list(sources) or [COMMON]
    return df.filter(F.col("source_id").isin(chosen))


def report_kpis(df: DataFrame) -> DataFrame:
    """Total, critical, rejected and overdue among a report's rows."""
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if("is_critical").alias("critical"),
        F.count_if("is_rejected").alias("rejected"),
        F.count_if("is_overdue").alias("overdue"),
    )


def report_kinds_of_row() -> Column:
    """The report kinds (without value lists) that include each row."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(k)) for k, cond in _kind_filter().items()]),
        lambda k: k.isNotNull(),
    )


def report_headlines(
    df: DataFrame, as_of, max_rows: int = REPORT_DETAIL_ROWS, organisation: str = "Quality"
) -> DataFrame:
    """Headline figures of every report kind in one pass.

    One row per kind: title, dated subject, total rows, how many are
    critical, rejected and overdue, rows shown (at most ``max_rows``) and
    rows left over.
    """
    aggs = []
    for kind, cond in _kind_filter().items():
        aggs += [
            F.count_if(cond).alias(f"{kind}__total"),
            F.count_if(cond & F.col("is_critical")).alias(f"{kind}__critical"),
            F.count_if(cond & F.col("is_rejected")).alias(f"{kind}__rejected"),
            F.count_if(cond & F.col("is_overdue")).alias(f"{kind}__overdue"),
        ]
    wide = df.agg(*aggs)
    date = F.date_format(to_ntz(as_of), "dd MMMM yyyy")
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("kind"),
                    F.lit(REPORT_TITLES[k]).alias("title"),
                    F.concat_ws(" - ", F.lit(organisation), F.lit(REPORT_TITLES[k]), date).alias("subject"),
                    *[F.col(f"{k}__{m}").alias(m) for m in ("total", "critical", "rejected", "overdue")],
                )
                for k in REPORT_KINDS
            ]
        )
    )
    out = wide.select(rows.alias("r")).select("r.*")
    return out.select(
        "kind", "title", "subject", "total", "critical", "rejected", "overdue",
        F.least(F.col("total"), F.lit(max_rows)).cast("bigint").alias("shown"),
        F.greatest(F.col("total") - F.lit(max_rows), F.lit(0)).cast("bigint").alias("more"),
    )


def weekly_labels() -> Column:
    """What a complaint adds to the weekly top lists: its issue, its customer
    and, when rejected, its department."""
    return F.array(
        F.struct(F.lit("issues").alias("section"), F.col("issue").alias("label")),
        F.struct(F.lit("customers").alias("section"), F.col("customer").alias("label")),
        F.struct(
            F.lit("departments").alias("section"),
            F.when(F.col("is_rejected"), F.col("dept")).alias("label"),
        ),
    )


def top_labels(labels: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` most frequent labels per section and group of ``keys``, with
    ``count`` and ``position``; ties go by label in code-point order."""
    counts = labels.filter(F.col("label").isNotNull()).groupBy(*keys, "section", "label").agg(F.count(F.lit(1)).alias("count"))
    return first_rows(counts, [*keys, "section"], [F.desc("count"), F.asc("label")], k)


def _top_of(counts: DataFrame, section: str, k: int) -> DataFrame:
    part = counts.filter(F.col("section") == section)
    order = [F.desc("count"), F.asc("label")]
    top = part.orderBy(*order).limit(k)
    # The window sees at most k rows.
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select("section", rank.cast("int").alias("rank"), "label", "count")


def weekly_stats(df: DataFrame, issues: int = 5, customers: int = 3, departments: int = 3) -> DataFrame:
    """Top issues, top customers and departments with most rejections.

    One pass: every complaint contributes its issue, its customer and, when
    rejected, its department to one grouped count; the three top lists are
    cut from that small result.  Ranks are 1-based by count, ties broken by
    label in code-point order; departments without rejections are absent.
    """
    counts = (
        df.select(F.inline(weekly_labels()))
        .filter(F.col("label").isNotNull())
        .groupBy("section", "label")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return (
        _top_of(counts, "issues", issues)
        .unionByName(_top_of(counts, "customers", customers))
        .unionByName(_top_of(counts, "departments", departments))
    )


# Kinds of report that every source gets.
SOURCE_KINDS = ("weekly", "critical", "rejected", "overdue", "repeat")


def kinds_of_source_rows(df: DataFrame) -> DataFrame:
    """Every complaint once per report of its source that includes it, as ``kind``."""
    kept = _kind_filter()
    kinds = F.array_compact(F.array(*[F.when(kept[k], F.lit(k)) for k in SOURCE_KINDS]))
    return df.withColumn("kind", F.explode(kinds))


def _listed(df: DataFrame, keys: list[str], fields: list[str], name: str) -> DataFrame:
    """Per group, its few rows as an array of ``fields`` in the order of ``position``."""
    rows = F.array_sort(F.collect_list(F.struct("position", *fields)))
    bare = F.transform(rows, lambda r: F.struct(*[r[f].alias(f) for f in fields]))
    return df.groupBy(*keys).agg(bare.alias(name))


# Rows are counted by stretches of so many places in file order.
_STRETCH = 1000


def source_reports(df: DataFrame, max_rows: int = REPORT_DETAIL_ROWS, top: tuple[int, int, int] = (5, 3, 3)) -> DataFrame:
    """Complete reports of every source, one row per source and kind.

    Headline counts, the first ``max_rows`` complaints in file order and how
    many more there are; weekly reports also have the ``top`` issues, customers
    and departments with most rejections of the source.  Kinds without
    complaints have zeros and no details.
    """
    kept = _kind_filter()
    measures = {"total": F.lit(True), **{m: F.col(f"is_{m}") for m in ("critical", "rejected", "overdue")}}
    stretch = {
        "_file": F.coalesce(F.col("file_path"), F.lit("")),
        "_stretch": F.coalesce(F.floor(F.col("row_seq") / _STRETCH), F.lit(-(1 << 62))),  # no place comes first
    }
    stretches = df.withColumns(stretch).groupBy("source_id", *stretch).agg(
        *[F.count_if(kept[k] & cond).alias(f"{k}_{m}") for k in SOURCE_KINDS for m, cond in measures.items()]
    )
    counts = stretches.groupBy("source_id").agg(*[F.sum(f"{k}_{m}").alias(f"{k}_{m}") for k in SOURCE_KINDS for m in measures])
    per_kind = [F.struct(F.lit(k).alias("kind"), *[F.col(f"{k}_{m}").alias(m) for m in measures]) for k in SOURCE_KINDS]
    heads = counts.select("source_id", F.inline(F.array(*per_kind)))

    fields = ["customer", "issue", "dept", "status", "days_open"]
    rows = df.withColumn("status", severity_columns()[2].cast("string"))
    order = [F.coalesce(F.col("file_path"), F.lit("")), F.col("row_seq"), *[F.asc_nulls_last(f) for f in fields]]
    # The counts tell which few stretches hold the first rows, so no other row is sorted.
    sizes = stretches.select("source_id", *stretch, F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(f"{k}_total").alias("size")) for k in SOURCE_KINDS])))
    earlier = Window.partitionBy("source_id", "kind").orderBy(*stretch).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.filter("size > 0").withColumn("_before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    leading = F.broadcast(sizes.filter(F.col("_before") < max_rows))
    rows = kinds_of_source_rows(rows).withColumns(stretch).join(leading, ["source_id", "kind", *stretch], "left_semi")
    details = _listed(first_rows(rows, ["source_id", "kind"], order, max_rows), ["source_id", "kind"], fields, "details")

    sections = dict(zip(("issues", "customers", "departments"), top))
    labels = top_labels(df.select("source_id", F.inline(weekly_labels())), ["source_id"], max(top))
    limit = F.element_at(F.create_map(*[F.lit(x) for kv in sections.items() for x in kv]), F.col("section"))
    labels = labels.filter(F.col("position") <= limit).withColumn("rank", F.col("position"))
    most = F.max("count").over(Window.partitionBy("source_id", "section"))  # of at most five rows
    labels = labels.withColumn("bar", F.greatest(F.lit(10), F.floor(F.col("count").cast("double") / most.cast("double") * 160.0)).cast("int"))
    out = heads.join(details, ["source_id", "kind"], "left")
    lists = {"issues": "top_issues", "customers": "top_customers", "departments": "worst_departments"}
    for section, name in lists.items():
        own = ["rank", "label", "count", *(["bar"] if section == "issues" else [])]
        part = _listed(labels.filter(F.col("section") == section), ["source_id"], own, name)
        out = out.join(part, "source_id", "left")
    kinds = {f.name: f.dataType for f in out.schema}

    def or_empty(name: str) -> Column:
        return F.coalesce(F.col(name), F.array().cast(kinds[name]))

    return out.select(
        "source_id", "kind", *measures, or_empty("details").alias("details"),
        F.greatest(F.col("total") - max_rows, F.lit(0)).cast("bigint").alias("more"),
        *[F.when(F.col("kind") == "weekly", or_empty(name)).alias(name) for name in lists.values()],
    )


def rank_issues(weekly: DataFrame) -> DataFrame:
    """Rank and relative bar length (10 to 160) of the weekly top issues."""
    issues = weekly.filter(F.col("section") == "issues")
    # At most the weekly top-k rows reach this window.
    top = F.max("count").over(Window.partitionBy())
    bar = F.greatest(F.lit(10), F.floor(F.col("count").cast("double") / top.cast("double") * 160.0))
    return issues.select("rank", "label", "count", bar.cast("int").alias("bar"))


def recent_rows(df: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Rows registered in the last ``days`` calendar days up to ``as_of``'s
    date (midnight bounds, both inclusive)."""
    day = as_datetime(as_of).date()
    start = day - _dt.timedelta(days=days - 1)
    return df.filter(
        F.col("registered_at").between(to_ntz(f"{start} 00:00:00"), to_ntz(f"{day} 00:00:00"))
    )
