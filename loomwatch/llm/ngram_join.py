"""Join documents that share most of their word n-grams.

Every document is the set of its distinct five-word shingles; two documents
link if the sets' Jaccard similarity is 0.8 or more.  Candidates come from
prefixes under many global shingle orders: each order ranks all shingles by
its own keyed hash, and a set's prefix there is its first shingle.  A pair
must share the prefix under three orders at once (any of 32 such triples),
and under at least 52 of all 96 orders, before its sets are compared exactly.

Two sets of similarity 0.8 share an order's prefix with a chance of 0.8, so
no triple finds a link in less than one case in 10**9, and the second filter
loses as few.  Longer prefixes of a single order would need no such odds but
hold a fifth of all shingles, and passages that unrelated documents share
would make them candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwatch.llm import shingles
from loomwatch.llm.common import documents, stored
from loomwatch.llm.linking import link_similar

ORDERS = 96
ORDERS_PER_KEY = 3
LEAST_AGREEING = 52

_SETS = "doc_id long, n long, set_a long, set_b long, lead array<int>, keys array<long>"


def ngram_join(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the component of its links.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles) and
    ``component_id``, the smallest id reachable by links.  Other columns of
    ``docs`` are ignored.  A null or blank text has no shingles and stays
    alone.  Equal sets, so also copies that differ in case or white space
    only, are compared once.  Rows that repeat an id count as one document in
    links and are all returned; a row without id has no component.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sets = stored(docs.mapInArrow(_describe, _SETS), "sets")
    same = ["n", "set_a", "set_b"]
    classes = sets.filter("n > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    members = stored(sets.join(classes, same, "left"), "members")
    items = members.filter("doc_id = id").select("id", "n", "lead", "keys")
    found = link_similar(items, docs, LEAST_AGREEING)
    return members.join(found, members.id == found.node, "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "id", "doc_id").alias("component_id"),
    )


def first_of_each(docs: DataFrame) -> DataFrame:
    """Keep, of every component, the row with the smallest id.

    Each row counts by itself, so of rows that repeat an id with similar texts
    one stays.  Rows without id take part and come after those with one.
    """
    docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    joined = ngram_join(docs, "_row").select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = docs.select("_row", "doc_id").join(joined, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select("first._row"), "_row", "left_semi").select([c for c in docs.columns if c != "_row"])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, at = shingles.buffers(batch.column(1))
        for i, j in shingles.slices(at):
            grams, ptr = shingles.shingle_sets(data[at[i] : at[j]], at[i : j + 1] - at[i])
            size = np.diff(ptr)
            lead = shingles.leaders(grams, ptr, ORDERS)
            keys = shingles.joint_keys(lead, ORDERS_PER_KEY)
            able = size >= 4  # smaller sets are similar to equal ones only
            begin = np.concatenate([[0], np.cumsum(able * keys.shape[1])]).astype(np.int32)
            lists = np.arange(0, lead.size + 1, ORDERS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(i, j - i),
                    pa.array(size.astype(np.int64)),
                    *map(pa.array, shingles.set_hashes(grams, ptr)),
                    pa.ListArray.from_arrays(lists, lead.view(np.int32).ravel()),
                    pa.ListArray.from_arrays(begin, keys[able].ravel()),
                ],
                ["doc_id", "n", "set_a", "set_b", "lead", "keys"],
            )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents among all documents."""
    return ngram_join(documents(spark, data_dir))
