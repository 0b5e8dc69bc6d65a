"""Data checks run before loading: repeated rows, bad dates, missing fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwatch.functions import is_blank, parse_register_date, to_ntz


def register_checks(register: DataFrame, period_end: str, late_after_days: int = 7) -> DataFrame:
    """One row of counts over the raw register.

    ``repeated`` is rows minus distinct rows (equal in every column);
    ``future_date`` counts dates after ``period_end``'s day; ``late`` counts
    rows received more than ``late_after_days`` days after their date.
    """
    parsed = register.withColumn("_at", parse_register_date("register_date"))
    end_day = to_ntz(f"{str(period_end)[:10]} 00:00:00")
    late_cut = F.col("_at") + F.make_interval(days=F.lit(late_after_days))
    counts = parsed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_at").isNull()).alias("no_date"),
        F.count_if(F.col("_at") > end_day).alias("future_date"),
        F.count_if(is_blank("customer")).alias("no_customer"),
        F.count_if(is_blank("issue")).alias("no_issue"),
        F.count_if(is_blank("dept")).alias("no_dept"),
        F.count_if(F.col("quantity") < 0).alias("negative_qty"),
        F.count_if(F.col("received_at") > late_cut).alias("late"),
    )
    # Rows compare by two independent 64- and 32-bit hashes of every column
    # plus serial and arrival time, so the distinct count shuffles a few
    # bytes per row instead of whole rows with long free-text columns.
    cols = [F.col(c) for c in register.columns]
    # The hashes skip nulls, so which columns are null is hashed as well.
    cols += [c.isNull() for c in cols]
    fingerprint = register.select(
        "sr_no", "received_at", F.xxhash64(*cols).alias("_h1"), F.hash(*cols).alias("_h2")
    )
    distinct_rows = fingerprint.distinct().agg(F.count(F.lit(1))).scalar()
    return counts.select(
        "rows", (F.col("rows") - distinct_rows).alias("repeated"), "no_date", "future_date",
        "no_customer", "no_issue", "no_dept", "negative_qty", "late",
    )
