"""Bulk intake of complaint forms: shaping, validation, serials, references.

The steps of registering submitted complaints, as DataFrame operators so a
whole batch of forms is validated and numbered at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwatch.functions import is_blank
from loomwatch.operators.numbering import rank_within
from loomwatch.settings import COMMON, OTHER_CHOICE

# Validation messages, in the order they are reported.
ERROR_CUSTOMER = "Customer Name is required."
ERROR_ITEM = "Item Description is required."
ERROR_ISSUE = "Complaint Description is required."
ERROR_DEPT = "Department is required."
ERROR_QUANTITY = "Delivery Qty must not be negative."
ERROR_PRICE = "Net Price must not be negative."
ERROR_SOURCE = "Big customer file not found."

SHAPED_COLUMNS = [
    "submission_id", "source_id", "country", "customer_code", "customer", "item",
    "issue", "dept", "registered_at", "billing_date", "quantity", "net_price",
    "decision_raw", "root_cause", "corrective_action",
]

# Columns carried along for storage with the registered complaint.
CARRIED_COLUMNS = ["submitted_at", "order_no", "invoice_no", "material", "batch", "grey_lot"]

# Prefix of account serials.
ACCOUNT_SERIAL_PREFIX = "B"


def _chosen(choice: str, other: str) -> Column:
    return F.when(F.col(choice) == OTHER_CHOICE, F.coalesce(F.col(other), F.lit(""))).otherwise(
        F.col(choice)
    )


def shape_intake(forms: DataFrame) -> DataFrame:
    """Register rows from submitted forms, one per submission.

    Re-delivered copies of a submission are identical and count once.  An
    ``Other (specify)`` issue or department takes the submitter's free text
    (empty when none was given).  Values stay untrimmed; decision, root cause
    and corrective action start empty (null).
    """
    none = F.lit(None).cast("string")
    return forms.dropDuplicates(["submission_id"]).select(
        "submission_id", "source_id", "country", "customer_code", "customer", "item",
        _chosen("issue", "issue_other").alias("issue"),
        _chosen("dept", "dept_other").alias("dept"),
        "registered_at", "billing_date", "quantity", "net_price",
        none.alias("decision_raw"), none.alias("root_cause"), none.alias("corrective_action"),
        *CARRIED_COLUMNS,
    )


def validate_intake(shaped: DataFrame, accounts_with_files: DataFrame) -> DataFrame:
    """Add ``errors`` (every reason, in fixed order) and ``accepted``.

    ``accounts_with_files`` lists the ``source_id`` of registered accounts
    that have at least one file; any other target except the common
    register is refused.
    """
    # One row per registered account: bounded by the feed registry.
    known = F.broadcast(
        accounts_with_files.select(F.col("source_id").alias("_known")).distinct()
    )
    j = shaped.join(known, shaped["source_id"] == F.col("_known"), "left")
    target_ok = (F.col("source_id") == COMMON) | F.col("_known").isNotNull()
    checks = [
        (is_blank("customer"), ERROR_CUSTOMER),
        (is_blank("item"), ERROR_ITEM),
        (is_blank("issue"), ERROR_ISSUE),
        (is_blank("dept"), ERROR_DEPT),
        (F.coalesce(F.col("quantity") < 0, F.lit(False)), ERROR_QUANTITY),
        (F.coalesce(F.col("net_price") < 0, F.lit(False)), ERROR_PRICE),
        (~target_ok, ERROR_SOURCE),
    ]
    errors = F.array_compact(F.array(*[F.when(c, F.lit(m)) for c, m in checks]))
    return (
        j.withColumn("errors", errors)
        .withColumn("accepted", F.size("errors") == 0)
        .drop("_known")
    )


def first_digits(serial: Column | str) -> Column:
    """Integer value of the first run of ASCII digits, null if none."""
    serial = F.col(serial) if isinstance(serial, str) else serial
    digits = F.regexp_extract(serial, r"[0-9]+", 0)
    return F.when(digits != "", digits.try_cast("decimal(38,0)"))


def serial_bases(common_largest: Column, account_bases: DataFrame) -> DataFrame:
    """Per source, the number the next serial follows: the register's
    largest serial (0 when empty) and each account's from
    :func:`account_serial_base`."""
    spark = account_bases.sparkSession
    common = spark.range(1).select(
        F.lit(COMMON).alias("source_id"),
        F.coalesce(common_largest.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)")).alias("_base"),
    )
    return common.unionByName(account_bases.select("source_id", "_base"))


def assign_serials(accepted: DataFrame, bases: DataFrame) -> DataFrame:
    """Number accepted submissions per source after its base, in ascending
    ``submission_id`` without gaps: plain numbers for the register, ``B`` +
    number for accounts.  All sources are numbered in one pass."""
    ranked = rank_within(accepted, "source_id", "submission_id", "_r")
    # One row per source: bounded by the feed registry plus the register.
    j = ranked.join(F.broadcast(bases), "source_id", "left")
    number = (F.coalesce(F.col("_base"), F.lit(0).cast("decimal(38,0)")) + F.col("_r")).cast("string")
    serial = F.when(F.col("source_id") == COMMON, number).otherwise(
        F.concat(F.lit(ACCOUNT_SERIAL_PREFIX), number)
    )
    return j.withColumn("sr_no", serial).drop("_r", "_base")


def assign_common_serials(accepted: DataFrame, largest: Column) -> DataFrame:
    """Number accepted register submissions after the largest serial.

    ``largest`` is the largest serial already registered (a scalar column,
    null when the register is empty).  Serials follow ascending
    ``submission_id`` without gaps.
    """
    rows = accepted.filter(F.col("source_id") == COMMON)
    ranked = rank_within(rows, "source_id", "submission_id", "_r")
    base = F.coalesce(largest, F.lit(0)).cast("bigint")
    return ranked.withColumn("sr_no", base + F.col("_r")).drop("_r")


def account_serial_base(serials: DataFrame) -> DataFrame:
    """Largest numeric part of each account's existing serials.

    ``serials`` has ``source_id`` and ``serial``; serials without digits are
    ignored, and an account without numbered serials has 0.
    """
    return serials.groupBy("source_id").agg(
        F.coalesce(F.max(first_digits("serial")), F.lit(0)).cast("decimal(38,0)").alias("_base")
    )


def assign_account_serials(accepted: DataFrame, bases: DataFrame) -> DataFrame:
    """Number accepted account submissions as ``B`` + the next numbers.

    ``bases`` comes from :func:`account_serial_base`; numbering continues per
    account in ascending ``submission_id``.
    """
    return assign_serials(accepted.filter(F.col("source_id") != COMMON), bases)


def _name10(c: Column) -> Column:
    return F.translate(F.substring(c, 1, 10), " ", "_")


def reference_number(df: DataFrame) -> DataFrame:
    """Add ``reference_no``: ``CC/{country}/{name}/PD/{ddMMyyyy}/{serial}``.

    The name is the first 10 characters of the customer (register) or the
    account with spaces as ``_``; account references use country ``BE``.
    """
    day = F.date_format("registered_at", "ddMMyyyy")
    common = F.concat_ws(
        "/", F.lit("CC"), F.coalesce(F.col("country"), F.lit("")),
        F.coalesce(_name10(F.col("customer")), F.lit("")), F.lit("PD"), day,
        F.col("sr_no").cast("string"),
    )
    account = F.concat_ws(
        "/", F.lit("CC"), F.lit("BE"), _name10(F.col("source_id")), F.lit("PD"), day,
        F.col("sr_no").cast("string"),
    )
    ref = F.when(F.col("source_id") == COMMON, common).otherwise(account)
    return df.withColumn("reference_no", ref)


def intake_error_summary(validated: DataFrame) -> DataFrame:
    """Refused submissions per source and reason."""
    return (
        validated.select("source_id", "submission_id", F.explode("errors").alias("error"))
        .groupBy("source_id", "error")
        .agg(F.count_distinct("submission_id").alias("submissions"))
    )
