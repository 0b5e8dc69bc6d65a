"""Tables that several jobs add to, read whole or not at all.

A table is a folder of parts, and a numbered list of versions.  A version is a
small file that names the parts it consists of.  A writer first writes its rows
as a new part, which no reader sees yet, and then creates the next version;
whoever creates a number first wins, and the other starts again from the newer
version.  So a job that stops midway leaves nothing behind, and two jobs never
build on the same state.

Small parts are rewritten as one from time to time, which keeps their number
small however many runs a table has seen.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: So many parts of about one size are rewritten as one, this many times larger.
MERGED_PARTS = 8


@dataclass(frozen=True)
class Version:
    """State of a table: its number (0 before the first write) and the rows of each part."""

    number: int
    parts: dict[str, int]


def _files(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its content in one step; False if it exists already."""
    jvm, target, fs = _files(spark, path)
    written = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    out = fs.create(written)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if fs.getScheme() != "file":
            return bool(fs.rename(written, target))  # does not replace an existing file
        old, new = (jvm.java.io.File(p.toUri().getPath()) for p in (written, target))
        if new.exists():
            return False
        try:
            jvm.java.nio.file.Files.createLink(new.toPath(), old.toPath())
        except Exception:
            if new.exists():
                return False
            raise
        return True
    finally:
        fs.delete(written, False)


def current(spark: SparkSession, table: str) -> Version:
    """The newest version of ``table``; one without parts if nothing was written yet."""
    jvm, folder, fs = _files(spark, f"{table}/versions")
    if not fs.exists(folder):
        return Version(0, {})
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    newest = max((n for n in names if n.isdigit()), default=None)
    if newest is None:
        return Version(0, {})
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(folder, newest))
    try:
        parts = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return Version(int(newest), parts)


def read(spark: SparkSession, table: str, schema: T.StructType, version: Version | None = None) -> DataFrame:
    """The rows of ``table`` at ``version``, by default the newest."""
    version = version or current(spark, table)
    return _parts(spark, table, schema, list(version.parts)).select(*schema.names)


def _parts(spark: SparkSession, table: str, schema: T.StructType, parts: list[str]) -> DataFrame:
    schema = T.StructType([*schema.fields, T.StructField("part", T.StringType())])
    if not parts:
        return spark.createDataFrame([], schema)
    paths = [f"{table}/data/part={p}" for p in parts]
    return spark.read.schema(schema).option("basePath", f"{table}/data").parquet(*paths)


def commit(
    spark: SparkSession, table: str, version: Version, rows: DataFrame,
    partition_by: str, instead_of: Column | None = None,
) -> bool:
    """Add ``rows`` to ``version``; False if another writer made the next version first.

    ``instead_of`` selects earlier rows that the new ones replace.
    ``partition_by`` names a column by which readers pick files.
    """
    schema = rows.schema
    gone = []
    if instead_of is not None and version.parts:
        # At most one name per part comes back.
        found = _parts(spark, table, schema, list(version.parts)).filter(instead_of).select("part").distinct()
        gone = [r.part for r in found.collect()]
        if gone:
            rows = rows.unionByName(_parts(spark, table, schema, gone).filter(~F.coalesce(instead_of, F.lit(False))).drop("part"))
    parts = {p: n for p, n in version.parts.items() if p not in gone}
    part, size = _write(spark, table, rows, partition_by)
    alike = [p for p, n in parts.items() if _tier(n) <= _tier(size)]
    if len(alike) >= MERGED_PARTS:
        part, size = _write(spark, table, _parts(spark, table, schema, [*alike, part]).drop("part"), partition_by)
        parts = {p: n for p, n in parts.items() if p not in alike}
    if size:
        parts[part] = size
    elif not gone:
        return True
    return create_file(spark, f"{table}/versions/{version.number + 1:012d}", json.dumps(parts))


def _tier(rows: int) -> int:
    return int(math.log(max(rows, 1), MERGED_PARTS))


def _write(spark: SparkSession, table: str, rows: DataFrame, partition_by: str) -> tuple[str, int]:
    part = uuid.uuid4().hex
    path = f"{table}/data/part={part}"
    rows.write.partitionBy(partition_by).parquet(path)
    return part, spark.read.schema(rows.schema).parquet(path).count()
