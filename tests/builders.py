"""Small invented inputs for unit tests, built in the input tables' schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from loomwatch.sources.tables import SCHEMAS


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of ``rows`` in the declared schema of table ``name``;
    columns a row does not mention are null."""
    schema = SCHEMAS[name]
    return spark.createDataFrame(
        [tuple(r.get(f.name) for f in schema.fields) for r in rows], schema
    )


def register(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Register rows from (serial, date, customer, issue, dept, decision, action)."""
    keys = ("sr_no", "register_date", "customer", "issue", "dept", "qa_decision", "corrective_action")
    received = dt.datetime(2026, 6, 1)
    return table(spark, "register_rows", [{**dict(zip(keys, r)), "received_at": received} for r in rows])


def feed(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """Feed lines from file path -> physical lines (the first is the header)."""
    rows = [
        {"file_path": path, "line_no": i, "line": line}
        for path, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return table(spark, "feed_lines", rows)


def registry(spark: SparkSession, entries: list[tuple[str, str]]) -> DataFrame:
    """Registry rows from (account, folder) in registry order."""
    return table(
        spark, "feed_registry",
        [{"source_id": s, "source_ord": i + 1, "path": p} for i, (s, p) in enumerate(entries)],
    )
