"""Live headline counts of the common register while its rows arrive.

Whether a complaint is a repeat depends on every other complaint of the
same customer and issue, so each micro-batch adds one row per (customer,
issue) pair that it meets: its complaints and how many of them are rejected or
overdue.  Headline counts follow from the sums of these rows at any moment, and
the final numbers do not depend on arrival order or batch sizes.  A replayed
micro-batch rewrites its own folder, so no row is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loomwatch.functions import days_between, to_ntz
from loomwatch.operators.enrich import normalize_decision, resolved
from loomwatch.plans.complaints import register_canonical
from loomwatch.settings import OVERDUE_AFTER_DAYS
from loomwatch.sources.tables import read_optional

PAIRS = T.StructType(
    [
        T.StructField("customer", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("overdue", T.LongType()),
        T.StructField("flagged", T.LongType()),
    ]
)


def pair_counts(register_rows: DataFrame, as_of, overdue_after: int = OVERDUE_AFTER_DAYS) -> DataFrame:
    """Per (customer, issue) pair of raw register rows: complaints, rejected,
    overdue, and rejected-or-overdue."""
    canon = register_canonical(register_rows).withColumn("decision", normalize_decision("decision_raw"))
    days = F.coalesce(days_between("registered_at", to_ntz(as_of)), F.lit(0).cast("bigint"))
    overdue = F.col("corrective_action").isNull() & ~resolved("decision") & (days >= overdue_after)
    rejected = F.lower("decision") == "rejected"
    return canon.groupBy("customer", "issue").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(rejected).alias("rejected"),
        F.count_if(overdue).alias("overdue"),
        F.count_if(rejected | overdue).alias("flagged"),
    )


def start_overview(
    register_stream: DataFrame, store: str, checkpoint: str, as_of,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the pair counts of ``register_stream`` current under ``store``.

    A micro-batch writes the counts of its own rows only, so its work follows
    what arrived and not all that was ever received.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        pair_counts(batch, as_of).write.mode("overwrite").parquet(f"{store}/pairs/batch={epoch_id}")

    w = register_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def overview_kpis(pairs: DataFrame) -> DataFrame:
    """Headline counts of the register from its pair counts, in any number of
    rows per pair.

    A pair with both parts known and more than one complaint is a repeat,
    so all its complaints are repeats and critical; the complaints of other
    pairs are critical when rejected or overdue.  When no complaint carries
    a customer name, names read as the empty string, as in the batch jobs.
    """
    named = pairs.agg(F.sum(F.when(F.col("customer").isNotNull(), F.col("rows")))).scalar()
    customer = F.when(F.coalesce(named, F.lit(0)) == 0, F.coalesce(F.col("customer"), F.lit(""))).otherwise(
        F.col("customer")
    )
    merged = pairs.withColumn("customer", customer).groupBy("customer", "issue").agg(
        *[F.sum(c).alias(c) for c in ("rows", "rejected", "overdue", "flagged")]
    )
    repeat = F.col("customer").isNotNull() & F.col("issue").isNotNull() & (F.col("rows") > 1)
    out = merged.agg(
        F.sum("rows").alias("received"),
        F.sum("rows").alias("total"),
        F.sum(F.when(repeat, F.col("rows")).otherwise(F.col("flagged"))).alias("critical"),
        F.sum("rejected").alias("rejected"),
        F.sum("overdue").alias("overdue"),
        F.sum(F.when(repeat, F.col("rows")).otherwise(0)).alias("repeats"),
    )
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in out.columns])


def stored_overview(spark: SparkSession, store: str) -> DataFrame:
    """Headline counts from the pair counts kept under ``store``."""
    return overview_kpis(read_optional(spark, f"{store}/pairs", PAIRS))

