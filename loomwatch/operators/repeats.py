"""Repeat complaints over time, and those that unsteady names hide."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomwatch.operators.metrics import action_done


def repeat_chains(df: DataFrame) -> DataFrame:
    """Days between consecutive complaints of each repeated customer and issue.

    One row per pair and day with a complaint; copies and further complaints
    of a day belong to one link.  ``previous_acted`` tells whether a complaint
    of the day before in the chain had a corrective action, so that a short
    gap after an action shows that it did not hold.
    """
    days = (
        df.filter(F.col("is_repeat") & F.col("registered_at").isNotNull())
        .groupBy("source_id", "customer", "issue", F.to_date("registered_at").alias("registered_on"))
        .agg(F.count(F.lit(1)).alias("complaints"), F.max(action_done(F.col("corrective_action"))).alias("acted"))
    )
    # The window sees one row per day, however many complaints a pair has.
    chain = Window.partitionBy("source_id", "customer", "issue").orderBy("registered_on")
    previous = F.lag("registered_on").over(chain)
    return days.select(
        "source_id", "customer", "issue", "registered_on", "complaints",
        previous.alias("previous_on"),
        F.date_diff("registered_on", previous).cast("bigint").alias("gap_days"),
        F.lag("acted").over(chain).alias("previous_acted"),
    )


def customer_spellings(register: DataFrame) -> DataFrame:
    """Customer codes whose complaints carry different names, or none.

    ``hidden_repeats`` counts complaints that are no repeats by name although
    the same code raised the same issue more than once.  Everything starts
    from counts per code, name and issue, so no code's rows are gathered.
    """
    cells = register.groupBy("customer_code", "customer", "issue").agg(F.count(F.lit(1)).alias("n"))
    named = F.col("customer").isNotNull()
    coded = cells.filter(F.col("customer_code").isNotNull())

    names = coded.groupBy("customer_code", "customer").agg(F.sum("n").alias("n"))
    codes = names.groupBy("customer_code").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("total"),
        F.min(F.when(named, F.struct((-F.col("n")).alias("rank"), "customer"))).getField("customer").alias("preferred"),
        F.array_sort(F.collect_list("customer")).alias("names"),
        F.sum(F.when(named, 0).otherwise(F.col("n"))).alias("unnamed"),
    ).filter("spellings > 1")

    by_name = cells.filter(named & F.col("issue").isNotNull()).groupBy("customer", "issue").agg(F.sum("n").alias("by_name"))
    by_code = coded.filter(F.col("issue").isNotNull()).groupBy("customer_code", "issue").agg(F.sum("n").alias("by_code"))
    hidden = (
        coded.join(by_code.filter("by_code > 1"), ["customer_code", "issue"])
        .join(by_name, ["customer", "issue"], "left")
        .filter(F.coalesce("by_name", F.lit(1)) == 1)
        .groupBy("customer_code")
        .agg(F.sum("n").alias("hidden"))
    )
    return codes.join(hidden, "customer_code", "left").select(
        "customer_code", "total", "preferred",
        F.array_remove("names", F.col("preferred")).alias("others"),
        "unnamed", F.coalesce("hidden", F.lit(0)).cast("bigint").alias("hidden_repeats"),
    )
