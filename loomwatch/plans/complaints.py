"""The complaints table: register and account feeds in one enriched view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwatch.operators.enrich import age, enrich, prepare
from loomwatch.operators.intake import first_digits
from loomwatch.settings import COMMON, COMMON_KIND, PERIOD_END
from loomwatch.sources import registrations
from loomwatch.sources.feeds import feed_rows, usable_layouts
from loomwatch.sources.register import common_rows
from loomwatch.sources.tables import read_table

# Columns shared by register and feed rows before enrichment.
CANONICAL = [
    "source_id", "source_ord", "source_kind", "file_path", "line_no", "row_seq",
    "sr_no", "registered_at", "customer", "issue", "dept", "decision_raw",
    "root_cause", "corrective_action", "has_action_col",
]

# Columns of the stored complaints table.
LOADED_COLUMNS = [
    "source_id", "source_ord", "sr_no", "registered_at", "customer", "issue",
    "dept", "decision", "corrective_action", "has_action_col", "days_open",
    "repeat_count", "is_overdue", "is_rejected", "is_repeat", "is_critical",
]


def register_canonical(register: DataFrame) -> DataFrame:
    """Register rows in the shared canonical columns."""
    rows = common_rows(register).withColumn("row_seq", F.col("sr_no").cast("bigint"))
    return rows.select(
        "source_id",
        F.lit(0).alias("source_ord"),
        F.lit(COMMON_KIND).alias("source_kind"),
        F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("bigint").alias("line_no"),
        "row_seq", "sr_no", "registered_at", "customer", "issue", "dept",
        "decision_raw", "root_cause", "corrective_action",
        F.lit(True).alias("has_action_col"),
    )


def feeds_canonical(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Account feed rows in the shared canonical columns."""
    rows = feed_rows(lines, usable_layouts(lines, registry))
    return rows.withColumn("row_seq", F.col("line_no")).select(*CANONICAL)


def canonical_complaints(
    register: DataFrame, lines: DataFrame, registry: DataFrame
) -> DataFrame:
    """Register and feed rows, unioned by name before any enrichment."""
    return register_canonical(register).unionByName(feeds_canonical(lines, registry))


def registered_canonical(accepted: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered submissions in the shared canonical columns, with ``submission_id``.

    They stand behind the delivered complaints of their source, in the order of
    their serials, and are dated at midnight like those.
    """
    # One row per key account: a small, fixed table.
    places = F.broadcast(registry.select("source_id", F.col("source_ord").alias("_ord")))
    common = F.col("source_id") == COMMON
    rows = accepted.join(places, "source_id", "left")
    return rows.withColumns({
        "source_ord": F.when(common, 0).otherwise(F.col("_ord")),
        "file_path": F.when(~common, F.lit("registered")),
        "line_no": F.lit(None).cast("bigint"),
        "row_seq": first_digits("sr_no").cast("bigint"),
        "registered_at": F.date_trunc("day", "registered_at").cast("timestamp_ntz"),
        "has_action_col": F.lit(True),
    }).select("submission_id", *CANONICAL)


def read_canonical(spark: SparkSession, data_dir: str, registered: str | None = None) -> DataFrame:
    """Complaints of every source before any enrichment.

    ``registered`` names a store of registrations, whose accepted submissions
    are then complaints like the delivered ones.
    """
    registry = read_table(spark, data_dir, "feed_registry")
    rows = canonical_complaints(
        read_table(spark, data_dir, "register_rows"), read_table(spark, data_dir, "feed_lines"), registry
    )
    if registered is None:
        return rows
    new = registered_canonical(registrations.accepted(spark, registered), registry)
    return rows.withColumn("submission_id", F.lit(None).cast("bigint")).unionByName(new)


def complaints(
    spark: SparkSession, data_dir: str, as_of=PERIOD_END, registered: str | None = None
) -> DataFrame:
    """All complaints of ``data_dir`` enriched at ``as_of`` (lazy plan), with
    those of the store ``registered`` if one is given."""
    return enrich(read_canonical(spark, data_dir, registered), as_of)


def register_complaints_view(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """The common register alone, enriched at ``as_of`` (lazy plan)."""
    register = register_canonical(read_table(spark, data_dir, "register_rows"))
    return enrich(register, as_of, single_source=True)


def source_complaints_view(spark: SparkSession, data_dir: str, source: str, as_of=PERIOD_END) -> DataFrame:
    """The complaints of the register or of one key account, enriched at ``as_of``.

    Names and repeats are counted within a source, so no other source is read.
    """
    if source == COMMON:
        return register_complaints_view(spark, data_dir, as_of)
    registry = read_table(spark, data_dir, "feed_registry")
    feeds = feeds_canonical(read_table(spark, data_dir, "feed_lines"), registry)
    return enrich(feeds.filter(F.col("source_id") == source), as_of, single_source=True)


__all__ = [
    "CANONICAL", "COMMON", "LOADED_COLUMNS", "age", "canonical_complaints",
    "complaints", "enrich", "feeds_canonical", "prepare", "read_canonical",
    "register_canonical", "register_complaints_view", "source_complaints_view",
]
