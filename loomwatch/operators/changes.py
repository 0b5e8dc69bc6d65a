"""What changed in the register between two times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwatch.functions import to_ntz
from loomwatch.operators.enrich import age, fill_value, normalize_decision
from loomwatch.sources.register import common_rows

REASONS = {"rejected": "is_rejected", "overdue": "is_overdue", "repeat": "is_repeat"}


def newly_critical(register: DataFrame, since, as_of) -> DataFrame:
    """Complaints critical at ``as_of`` that were not at ``since``, with reasons.

    Each time sees the raw register rows received by then, and counts repeats
    among them; decisions and actions are taken as they stand.  One grouped
    count gives the repeats of both times.
    """
    rows = common_rows(register.filter(F.col("received_at") <= to_ntz(as_of)), "received_at")
    rows = rows.withColumn("decision", normalize_decision("decision_raw"))
    known = F.col("received_at") <= to_ntz(since)

    # Rows without a name are counted too: they form pairs while no row has one.
    pairs = rows.filter(F.col("issue").isNotNull()).groupBy(F.col("customer").alias("_customer"), F.col("issue").alias("_issue"))
    pairs = pairs.agg(F.count(F.lit(1)).alias("_now"), F.count_if(known).alias("_then"))
    rows = rows.join(pairs, F.col("customer").eqNullSafe(F.col("_customer")) & (F.col("issue") == F.col("_issue")), "left")
    named = rows.agg(F.count("customer").alias("now"), F.count(F.when(known, F.col("customer"))).alias("then"))
    # A single row with two counts.
    rows = rows.withColumns({f"_named_{t}": named.select(t).scalar() for t in ("now", "then")})

    def counted(time: str) -> Column:
        return F.when(F.col("customer").isNotNull() | (F.col(f"_named_{time}") == 0), F.col(f"_{time}"))

    rows = age(rows.withColumn("repeat_count", counted("then")), since)
    rows = rows.withColumns({f"_was_{flag}": known & F.col(flag) for flag in [*REASONS.values(), "is_critical"]})
    rows = age(rows.withColumn("repeat_count", counted("now")), as_of)
    reasons = [F.when(F.col(flag) & ~F.col(f"_was_{flag}"), F.lit(name)) for name, flag in REASONS.items()]
    customer = F.when(F.col("_named_now") == 0, fill_value(F.col("source_id"))).otherwise(F.col("customer"))
    return rows.filter(F.col("is_critical") & ~F.col("_was_is_critical")).select(
        "sr_no", customer.alias("customer"), "issue", "dept", "decision", "days_open",
        (~known).alias("is_new"), F.array_compact(F.array(*reasons)).alias("reasons"),
    )
