"""Enrichment: the derived columns every complaint view starts from.

Derived columns depend on the clock (a complaint's age grows every day), so
the jobs store raw facts and derive flags on read for an explicit
``as_of``.  The work is split in two steps:

* :func:`prepare` derives what does not depend on the clock: the
  normalised decision, the all-null customer fill and the repeat counts.
* :func:`age` adds the age in days and the overdue, rejected, repeat and
  critical flags for one ``as_of``.

Repeat counts use a grouped count joined back to the rows rather than a
window over complaint rows: partial aggregation shrinks the data before the
shuffle, and a customer holding a large share of all rows is never gathered
into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwatch.functions import days_between, strip_spaces, title_case, to_ntz
from loomwatch.settings import COMMON, OVERDUE_AFTER_DAYS, RESOLVED_DECISIONS

PENDING = "Pending"

ENRICHED_COLUMNS = [
    "source_id", "sr_no", "registered_at", "customer", "issue", "dept",
    "decision", "corrective_action", "days_open", "repeat_count", "is_overdue",
    "is_rejected", "is_repeat", "is_critical",
]


def normalize_decision(raw: Column | str) -> Column:
    """Null becomes ``Pending``; otherwise strip white space and title-case.

    Only null becomes ``Pending``: a blank decision becomes the empty string.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.when(raw.isNull(), F.lit(PENDING)).otherwise(title_case(strip_spaces(raw)))


def fill_value(source_id: Column) -> Column:
    """Name given to every complaint of a source that carries no names."""
    return F.when(source_id == COMMON, F.lit("")).otherwise(source_id)


def fill_customer(df: DataFrame) -> DataFrame:
    """Per source: named rows, whether names are filled and the fill value.

    A source's missing names are replaced only when the whole source carries
    no names; partial nulls are never filled.
    """
    named = df.groupBy("source_id").agg(F.count("customer").alias("named"))
    filled = F.col("named") == 0
    return named.select(
        "source_id",
        "named",
        filled.alias("filled"),
        F.when(filled, fill_value(F.col("source_id"))).alias("fill_value"),
    )


def prepare(df: DataFrame, single_source: bool = False, only: DataFrame | None = None) -> DataFrame:
    """Add ``decision``, the filled ``customer`` and ``repeat_count``.

    ``df`` holds canonical complaint rows with at least ``source_id``,
    ``customer``, ``issue`` and ``decision_raw``.  Repeats are counted within
    one source over exact customer and issue text; a row whose customer or
    issue is null has no count.  ``single_source`` declares that ``df``
    holds one source only (such as the register alone); its count of named
    rows is then a single value.

    ``only`` are the rows of ``df`` to return, if not all: their repeats are
    counted in ``df``, but no other complaint's.

    Names and repeat counts come by left joins on keys that are unique on the
    right, so the optimizer leaves out each join whose column a job never reads.
    """
    counted = fill_names_from(df, df, single_source)
    rows = counted if only is None else fill_names_from(only, df, single_source)
    rows = rows.withColumn("decision", normalize_decision("decision_raw"))
    keys = ["customer", "issue"] if single_source else ["source_id", "customer", "issue"]
    if only is not None:
        counted = counted.join(rows.select(*keys), keys, "left_semi")
    pairs = (
        counted.filter(F.col("customer").isNotNull() & F.col("issue").isNotNull())
        .groupBy(*[F.col(k).alias(f"_p_{k}") for k in keys])
        .agg(F.count(F.lit(1)).alias("repeat_count"))
    )
    same_pair = [F.col(k) == F.col(f"_p_{k}") for k in keys]
    return rows.join(pairs, same_pair, "left").drop(*[f"_p_{k}" for k in keys])


def age_in_days(as_of) -> Column:
    """Whole days from registration to ``as_of``, rounded down; 0 for an unknown date."""
    return F.coalesce(days_between("registered_at", to_ntz(as_of)), F.lit(0).cast("bigint"))


def overdue_rows(
    df: DataFrame, as_of, overdue_after: int = OVERDUE_AFTER_DAYS, single_source: bool = False
) -> DataFrame:
    """Overdue complaints with a department at ``as_of``, names filled.

    Equal to the overdue rows of :func:`enrich` with a department, without
    counting repeats: being overdue depends on the complaint alone.
    """
    decided = df.withColumn("decision", normalize_decision("decision_raw"))
    due = decided.withColumn("days_open", age_in_days(as_of)).filter(
        F.col("corrective_action").isNull()
        & ~resolved("decision")
        & (F.col("days_open") >= overdue_after)
        & F.col("dept").isNotNull()
    )
    return fill_names_from(due, df, single_source)


def fill_names_from(rows: DataFrame, source_rows: DataFrame, single_source: bool = False) -> DataFrame:
    """Fill names of ``rows`` by the named counts of all ``source_rows``."""
    named_expr = F.count("customer").alias("named")
    if single_source:
        out = rows.withColumn("named", source_rows.agg(named_expr).scalar())
    else:
        # One row per source: bounded by the feed registry plus the register.
        counts = F.broadcast(source_rows.groupBy("source_id").agg(named_expr))
        out = rows.join(counts, "source_id", "left")
    customer = F.when(F.col("named") == 0, fill_value(F.col("source_id"))).otherwise(F.col("customer"))
    return out.withColumn("customer", customer).drop("named")


def resolved(decision: Column | str) -> Column:
    """True for decisions that close a complaint (closed or accepted)."""
    decision = F.col(decision) if isinstance(decision, str) else decision
    return F.lower(decision).isin(*RESOLVED_DECISIONS)


def age(df: DataFrame, as_of, overdue_after: int = OVERDUE_AFTER_DAYS) -> DataFrame:
    """Add ``days_open`` and the four flags for the clock value ``as_of``.

    ``days_open`` counts whole days from registration, rounded down, and is
    0 for an unknown date.  A complaint is overdue when it has no corrective
    action, is neither closed nor accepted and is at least ``overdue_after``
    days old; critical when rejected, overdue or repeated.
    """
    out = df.withColumn("days_open", age_in_days(as_of))
    no_action = F.col("corrective_action").isNull() & ~resolved("decision")
    overdue = no_action & (F.col("days_open") >= overdue_after)
    rejected = F.lower("decision") == "rejected"
    repeat = F.coalesce(F.col("repeat_count") > 1, F.lit(False))
    return (
        out.withColumn("is_overdue", overdue)
        .withColumn("is_rejected", rejected)
        .withColumn("is_repeat", repeat)
        .withColumn(
            "is_critical", F.col("is_rejected") | F.col("is_overdue") | F.col("is_repeat")
        )
    )


def enrich(
    df: DataFrame, as_of, overdue_after: int = OVERDUE_AFTER_DAYS, single_source: bool = False,
    only: DataFrame | None = None,
) -> DataFrame:
    """All derived columns of canonical complaint rows at ``as_of``, or of some
    of them (see :func:`prepare`)."""
    return age(prepare(df, single_source, only), as_of, overdue_after)
