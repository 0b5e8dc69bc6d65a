"""Consecutive numbering within groups, without gathering a group in one task.

``row_number()`` over ``Window.partitionBy(group)`` sorts each group inside a
single task, which stalls when one group holds a large share of the rows.
Here the rows are range-partitioned by (group, order) across all tasks,
each task numbers its slice locally, and a small table of per-slice counts
turns the local numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame, group: str, order: str, name: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 1-based position of each row by ``order`` in its group.

    ``order`` must be unique within a group for the numbers to be
    reproducible.  The input is checkpointed once it is sorted, so the
    numbers stay fixed however often the result is read.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        df.repartitionByRange(n, F.col(group), F.col(order))
        .sortWithinPartitions(group, order)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    slices = sliced.groupBy(group, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = slices.select(
        group, "_slice", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    # One row per (group, slice): bounded by the groups times the slices.
    numbered = sliced.join(F.broadcast(offsets), [group, "_slice"])
    return numbered.withColumn(
        name, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint")
    ).drop("_slice", "_seq", "_first", "_offset")
