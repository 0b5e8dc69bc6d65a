"""Prepare a document corpus for training, stage by stage.

Each stage reads what the one before it wrote and works on all of it.  All
but the last return documents in their original columns; the last returns
packed training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwatch.llm.common import documents, stored
from loomwatch.llm.line_dedup import drop_common_lines
from loomwatch.llm.mixing import mix, mixed_text
from loomwatch.llm.ngram_join import first_of_each
from loomwatch.llm.packing import pack
from loomwatch.llm.quality import fit, judge, labelled_documents


def _like(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The result in the columns of ``docs``, with ``n_chars`` of the new text."""
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        result = result.withColumn("n_chars", F.char_length("text").cast(kind))
    return result.select(docs.columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the rules and are mostly content."""
    model = fit(labelled_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return judge(docs, model).filter("kept").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that ten or more documents share."""
    return _like(drop_common_lines(docs), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return first_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or shorten documents so that the sources meet their weights."""
    mixed = mix(docs).filter("taken > 0")
    return _like(mixed.withColumn("text", mixed_text()), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' token ids into training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_lines),
    ("n-gram join", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
