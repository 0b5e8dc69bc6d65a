"""Declared schemas of the input tables and a typed reader.

Reading with a declared schema skips schema inference (no extra pass over
the files) and fails fast when a file does not match what the jobs expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The common register, one row per delivered line.
REGISTER_ROWS = _schema(
    ("sr_no", _L), ("reference_no", _S), ("register_date", _S), ("country", _S),
    ("customer_code", _S), ("customer", _S), ("product_hierarchy", _S),
    ("billing_date", _S), ("item", _S), ("order_no", _S), ("invoice_no", _S),
    ("quantity", _L), ("net_price", _MONEY), ("amount", _MONEY), ("issue", _S),
    ("dept", _S), ("qa_decision", _S), ("root_cause", _S),
    ("corrective_action", _S), ("received_at", _TS),
)

# Key-account CSV exports, one row per physical line.
FEED_LINES = _schema(("file_path", _S), ("line_no", _L), ("line", _S))

# Registered key accounts and the folder prefix of their files.
FEED_REGISTRY = _schema(("source_id", _S), ("source_ord", _I), ("path", _S))

# Complaint forms waiting to be registered.
INTAKE_FORMS = _schema(
    ("submission_id", _L), ("submitted_at", _TS), ("source_id", _S),
    ("country", _S), ("customer_code", _S), ("customer", _S), ("order_no", _S),
    ("invoice_no", _S), ("item", _S), ("material", _S), ("batch", _S),
    ("grey_lot", _S), ("issue", _S), ("issue_other", _S), ("dept", _S),
    ("dept_other", _S), ("billing_date", T.DateType()), ("registered_at", _TS),
    ("quantity", _L), ("net_price", _MONEY),
)

# Alarms already sent, one row per department and run.
ALARM_HISTORY = _schema(
    ("logged_at", _TS), ("dept", _S), ("complaints", _L), ("recipient", _S),
    ("run_id", _S),
)

# Content keys already alerted.
ALERT_KEYS = _schema(("alert_key", _S), ("run_id", _S), ("alerted_at", _TS))

# Department to mail recipient; the default route covers the rest.
DEPT_ROUTES = _schema(("dept", _S), ("recipient", _S))

SCHEMAS: dict[str, T.StructType] = {
    "register_rows": REGISTER_ROWS,
    "feed_lines": FEED_LINES,
    "feed_registry": FEED_REGISTRY,
    "intake_forms": INTAKE_FORMS,
    "alarm_history": ALARM_HISTORY,
    "alert_keys": ALERT_KEYS,
    "dept_routes": DEPT_ROUTES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path``; an absent path reads as an empty table."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
