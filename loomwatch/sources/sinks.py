"""Writers: exports, the complaints table and append-only stores.

Every write replaces exactly the folder it owns (a dated or per-run
folder), so a rerun of a job rewrites its own output and never duplicates
it.  Writes are distributed: each task writes its own part files, and no
result is gathered into one task or onto the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loomwatch.functions.dates import as_datetime

FORMATS = ("csv", "json", "parquet")

# Files that a task writing into several folders keeps open at once.  Without
# it, every task would first sort all of its rows by folder; only rows beyond so
# many folders are sorted now.
_OPEN_FILES = ("spark.sql.maxConcurrentOutputFileWriters", "100")

# CSV options that keep text exactly: no trimming, and values may span lines.
_CSV_TEXT = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
}
# On read, only an unquoted empty field is null: the null marker is set to a
# control character that the writer never produces on its own, and a quoted
# empty field reads as the empty string.
_CSV_READ = {**_CSV_TEXT, "nullValue": "\u0001", "emptyValue": ""}


def stamp(as_of) -> str:
    """Folder-safe form of a clock value, such as ``20260630T120000``."""
    return as_datetime(as_of).strftime("%Y%m%dT%H%M%S")


def write_table(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to ``path`` in ``fmt``, replacing what the folder held.

    CSV carries a header row; a null is written as an empty field and an
    empty string as ``""``, so both read back unchanged.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    name, many = _OPEN_FILES
    conf = df.sparkSession.conf
    before = conf.get(name)
    conf.set(name, many)
    try:
        if fmt == "csv":
            w.options(**_CSV_TEXT).csv(path)
        elif fmt == "json":
            w.option("ignoreNullFields", False).json(path)
        else:
            w.parquet(path)
    finally:
        conf.set(name, before)


def read_back(spark: SparkSession, path: str, fmt: str, like: DataFrame) -> DataFrame:
    """Read a table written by :func:`write_table` with ``like``'s schema."""
    r = spark.read.schema(like.schema)
    if fmt == "csv":
        return r.options(**_CSV_READ).csv(path)
    if fmt == "json":
        return r.json(path)
    return r.parquet(path)


def export_table(df: DataFrame, base: str, name: str, as_of, fmt: str) -> str:
    """Export a result for download under ``base/name/<as_of>/<fmt>``."""
    path = f"{base.rstrip('/')}/{name}/{stamp(as_of)}/{fmt}"
    write_table(df, path, fmt)
    return path
