"""The common register: typed canonical rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwatch.functions import parse_day, parse_register_date
from loomwatch.settings import COMMON, COMMON_KIND
from loomwatch.sources.tables import read_table

# Columns of the canonical register rows, in output order.
COMMON_COLUMNS = [
    "source_id", "source_kind", "sr_no", "reference_no", "registered_at",
    "country", "customer_code", "customer", "product_hierarchy", "billing_date",
    "item", "order_no", "invoice_no", "quantity", "net_price", "amount", "issue",
    "dept", "decision_raw", "root_cause", "corrective_action",
]


def common_rows(register: DataFrame, *more: str) -> DataFrame:
    """Canonical columns of raw register rows, and the raw columns ``more``.

    Dates that cannot be read become null, the source is tagged and the
    serial becomes text so that it unions with account serials such as
    ``B851``.  Text columns are copied unchanged: no trimming, case change or
    null filling.
    """
    return register.select(
        F.lit(COMMON).alias("source_id"),
        F.lit(COMMON_KIND).alias("source_kind"),
        F.col("sr_no").cast("string").alias("sr_no"),
        "reference_no",
        parse_register_date("register_date").alias("registered_at"),
        "country", "customer_code", "customer", "product_hierarchy",
        parse_day("billing_date", "M/d/yyyy").cast("date").alias("billing_date"),
        "item", "order_no", "invoice_no", "quantity", "net_price", "amount",
        "issue", "dept",
        F.col("qa_decision").alias("decision_raw"),
        "root_cause", "corrective_action", *more,
    )


def read_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the common register of ``data_dir`` into canonical columns."""
    return common_rows(read_table(spark, data_dir, "register_rows"))
