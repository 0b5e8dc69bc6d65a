"""Intermediate tables in shared storage, and column helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwatch.session import checkpoint_dir

#: A word: a run of characters without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Tables up to this many narrow rows may be broadcast; larger ones are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    Later steps then start from files that survive a lost executor, instead
    of computing ``df`` again.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame) -> DataFrame:
    """Mark ``df`` for broadcast if it is countably small; leave it alone otherwise."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
