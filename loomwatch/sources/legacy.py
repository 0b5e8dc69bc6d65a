"""Readers of the file formats kept by earlier single-machine installations.

Used once when moving an installation's history into the tables: an alarm
log kept as CSV (``Timestamp, Department, Count, Email Sent To``) and alert
state kept as JSON files, each holding one array of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header of the CSV alarm log, in file order.
ALARM_LOG_HEADER = ("Timestamp", "Department", "Count", "Email Sent To")


def read_alarm_log_csv(spark: SparkSession, path: str, run_id: str = "imported") -> DataFrame:
    """Alarm history rows from a CSV log with a header row.

    Times are written ``yyyy-MM-dd HH:mm:ss``; each row becomes one alarm of
    run ``run_id``.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ALARM_LOG_HEADER])
    raw = spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)
    return raw.select(
        F.try_to_timestamp(F.col("Timestamp"), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz").alias("logged_at"),
        F.col("Department").alias("dept"),
        F.col("Count").try_cast("bigint").alias("complaints"),
        F.col("Email Sent To").alias("recipient"),
        F.lit(run_id).alias("run_id"),
    )


def read_alert_keys_json(spark: SparkSession, path: str, run_id: str = "imported", alerted_at=None) -> DataFrame:
    """Alert state rows from JSON files that each hold one array of keys.

    Each file is read whole (an array may span lines) and exploded, so the
    keys of many files spread over many tasks; a key listed twice is kept
    once.
    """
    files = spark.read.text(path, wholetext=True)
    keys = files.select(
        F.explode(F.from_json("value", T.ArrayType(T.StringType()))).alias("alert_key")
    ).filter(F.col("alert_key").isNotNull()).distinct()
    when = F.lit(alerted_at).cast("timestamp_ntz") if alerted_at is not None else F.lit(None).cast("timestamp_ntz")
    return keys.select("alert_key", F.lit(run_id).alias("run_id"), when.alias("alerted_at"))
