"""Find paragraphs, and passages inside them, that repeat across documents.

A paragraph is a line.  MinHash values of its five-word shingles are joined in
bands; eight bands of two find 999 in 1000 pairs of similarity 0.8.  Paragraphs
that collide in a band are compared exactly, and connected ones form a cluster
of which one copy stays.

The lines that stay are then searched for passages: every run of 20 words that
stands in two places is found, whatever surrounds it and however it is
punctuated.  Each run has a mark, the least hash of its eight-word parts.
Neighbouring runs mostly share theirs, so few marks tell which runs can repeat,
and only those are compared.  Overlapping runs with the same origin form one
passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwatch.llm import shingles
from loomwatch.llm.common import documents, small, stored
from loomwatch.llm.linking import link_similar

#: Shorter paragraphs are phrases that unrelated documents may share.
LEAST_WORDS = 20
BANDS, ROWS = 8, 2
#: Words of the parts that a run is marked by, and how many such parts it has.
PART = 8
PARTS = LEAST_WORDS - PART + 1

_PIECES = "doc_id long, paragraph long, start long, length long, n_words long, id long, n long, keys array<long>, marks array<long>"
_RUNS = "run long, doc_id long, paragraph long, word long, begin long, end long"


def _cuts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Borders of all paragraphs (one more than there are), each one's text and word count."""
    starts, _, _ = shingles.word_bounds(data, offsets)
    borders = np.unique(np.concatenate([offsets, np.flatnonzero(data == 0x0A)]))
    return borders, np.searchsorted(offsets, borders[:-1], "right") - 1, np.diff(np.searchsorted(starts, borders))


def _runs(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, ...]:
    """All runs of 20 words within a paragraph: paragraph, number of the first word there, first and last byte, hash and mark."""
    starts, ends, first = shingles.word_bounds(data, borders)
    words = shingles.word_hashes(data, starts, ends, shingles.FOLDED)
    runs, parts = shingles.windows(words, LEAST_WORDS), shingles.windows(words, PART)
    marks = parts[: len(runs)].copy()
    for k in range(1, PARTS):
        np.minimum(marks, parts[k : k + len(runs)], out=marks)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(owner[: len(runs)] == owner[LEAST_WORDS - 1 :][: len(runs)])
    return owner[at], at - first[owner[at]], starts[at], ends[at + LEAST_WORDS - 1], runs[at], marks[at]


def _marks(data: np.ndarray, borders: np.ndarray, long: np.ndarray) -> pa.ListArray:
    """The marks of each long paragraph, once for every place that the marking part stands in."""
    owner, *_, marks = _runs(data, borders)
    at = np.arange(len(marks))
    new = np.ones(len(marks), bool)
    new[1:] = (marks[1:] != marks[:-1]) | (owner[1:] != owner[:-1])
    once = (at - np.maximum.accumulate(np.where(new, at, 0))) % PARTS == 0  # one place marks no more runs than that
    lists = np.append(np.searchsorted(owner[once], long), once.sum()).astype(np.int32)
    return pa.ListArray.from_arrays(lists, marks[once].view(np.int64))


def _chars(data: np.ndarray) -> np.ndarray:
    """Number of characters before each byte, and in all."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def _parts(column: pa.Array) -> Iterator[tuple]:
    data, at = shingles.buffers(column)
    for i, j in shingles.slices(at):
        part, own = data[at[i] : at[j]], at[i : j + 1] - at[i]
        borders, text, n_words = _cuts(part, own)
        if len(text):
            grams, ptr = shingles.shingle_sets(part, borders)
            long = np.flatnonzero(n_words >= LEAST_WORDS)
            yield i, part, own, borders, text, n_words, grams, ptr, long


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, part, own, borders, text, n_words, grams, ptr, long in _parts(batch.column(1)):
            keys = shingles.joint_keys(shingles.leaders(grams, ptr, BANDS * ROWS), ROWS)[long]
            before = _chars(part)
            chars = before[borders]
            number = np.arange(len(text)) - np.searchsorted(text, text)
            start = chars[:-1] - before[own[text]]
            columns = [number, start, np.diff(chars), n_words, shingles.set_hashes(grams, ptr)[0], np.diff(ptr)]
            lists = np.arange(0, keys.size + 1, BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(i + text[long])), *(pa.array(c[long].astype(np.int64)) for c in columns), pa.ListArray.from_arrays(lists, keys.ravel()), _marks(part, borders, long)],
                ["doc_id", "paragraph", "start", "length", "n_words", "id", "n", "keys", "marks"],
            )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, part, _, borders, _, _, grams, ptr, long in _parts(batch.column(0)):
            texts = pa.StringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(part.tobytes()))
            ids = shingles.set_hashes(grams, ptr)[0]
            yield pa.RecordBatch.from_arrays([pa.array(ids[long]), texts.take(pa.array(long))], ["id", "text"])


def _marked_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs whose mark is among the given ones, with their place in the document."""
    for batch in batches:
        data, at = shingles.buffers(batch.column(3))
        shared = np.unique(batch.column(4).flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
        start = batch.column(2).to_numpy(zero_copy_only=False)
        for i, j in shingles.slices(at):
            part, own = data[at[i] : at[j]], at[i : j + 1] - at[i]
            owner, word, begin, end, runs, marks = _runs(part, own)
            there = np.isin(marks, shared)
            owner, chars = owner[there], _chars(part)
            shift = start[i + owner] - chars[own[owner]]
            place = [batch.column(k).take(pa.array(i + owner)) for k in (0, 1)]
            columns = [word[there], shift + chars[begin[there]], shift + chars[end[there]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs[there].view(np.int64)), *place, *(pa.array(c.astype(np.int64)) for c in columns)],
                ["run", "doc_id", "paragraph", "word", "begin", "end"],
            )


def _passages(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Repeated passages of ``lines``, in the columns of :func:`repeated_paragraphs`."""
    marks = lines.select("id", F.explode("marks").alias("mark"))
    shared = marks.groupBy("mark").agg(F.count("*").alias("places")).filter("places > 1")
    marks = marks.join(shared, "mark").groupBy("id").agg(F.collect_set("mark").alias("marks"))
    marked = stored(lines.drop("marks").join(marks, "id").select("id", "doc_id", "paragraph", "start", "marks"), "marked")
    texts = texts.join(small(marked.select("id").distinct()), "id", "left_semi").dropDuplicates(["id"])
    runs = marked.join(texts, "id").select("doc_id", "paragraph", "start", "text", "marks")
    runs = stored(runs.mapInArrow(_marked_runs, _RUNS), "runs")

    place = F.struct("doc_id", "paragraph", "word", "begin", "end")
    origins = runs.groupBy("run").agg(F.count("*").alias("places"), F.min(place).alias("origin")).filter("places > 1")
    is_same_line = F.struct("doc_id", "paragraph").eqNullSafe(F.struct("origin.doc_id", "origin.paragraph"))
    found = runs.join(origins, "run").filter(~is_same_line | (F.col("word") >= F.col("origin.word") + LEAST_WORDS))
    found = found.withColumns({"from_doc": F.col("origin.doc_id"), "from_paragraph": F.col("origin.paragraph")})
    pair = ["doc_id", "paragraph", "from_doc", "from_paragraph"]
    in_order = Window.partitionBy(*pair).orderBy("word")
    is_new = F.coalesce(F.col("word") - F.lag("word").over(in_order) >= LEAST_WORDS, F.lit(True))
    found = found.withColumn("is_new", is_new.cast("int")).withColumn("passage", F.sum("is_new").over(in_order))

    def extent(of: str) -> list:
        n_words = F.max(f"{of}word") - F.min(f"{of}word") + LEAST_WORDS
        return [F.min(f"{of}begin"), F.max(f"{of}end") - F.min(f"{of}begin"), n_words]

    names = ["start", "length", "n_words"]
    columns = [c.alias(n) for c, n in zip(extent("") + extent("origin."), names + [f"from_{n}" for n in names])]
    found = found.groupBy(*pair, "passage").agg(*columns)
    origin = ["from_doc", "from_paragraph", "from_start", "from_length", "from_n_words"]
    found = stored(found.withColumn("cluster_id", F.xxhash64(*origin)), "passages")
    clusters = found.groupBy("cluster_id", *origin).agg((F.count("*") + 1).alias("copies"))
    kept = clusters.select(*(F.col(c).alias(n) for c, n in zip(origin, ["doc_id", "paragraph", *names])), "cluster_id", "copies", F.lit(False).alias("removed"))
    copies = found.join(clusters.select("cluster_id", "copies"), "cluster_id")
    return kept.union(copies.select("doc_id", "paragraph", *names, "cluster_id", "copies", F.lit(True)))


def repeated_paragraphs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per paragraph or passage of at least 20 words that occurs more than once.

    Returns ``doc_id``, ``paragraph`` (the line's number in the document),
    ``start`` and ``length`` in characters, ``n_words``, ``cluster_id``,
    ``copies`` and ``removed``: false for the copy that stays, the first by
    document and number.  Null and blank texts have no paragraphs; other
    columns are ignored.  Copies within one document count as well.

    Lines are clustered whole if they are at least 80 % alike.  Passages are
    word for word the same but for case and white space, so an edited one
    yields its unchanged parts of 20 or more words; they are searched for in
    lines that stay, and the copies that stay may overlap.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    pieces = stored(docs.mapInArrow(_describe, _PIECES), "paragraphs")
    texts = docs.select("text").mapInArrow(_texts, "id long, text string")
    found = link_similar(pieces.select("id", "n", "keys"), texts, 0)
    pieces = pieces.join(found, pieces.id == found.node, "left").withColumn("cluster_id", F.coalesce("component", "id"))
    pieces = stored(pieces.drop("n", "keys", "node", "component"), "clustered")
    clusters = pieces.groupBy("cluster_id").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "paragraph")).alias("first"))
    pieces = pieces.join(clusters.filter("copies > 1"), "cluster_id", "left")
    is_first = F.struct("doc_id", "paragraph").eqNullSafe(F.col("first"))
    pieces = pieces.withColumn("removed", F.col("copies").isNotNull() & ~is_first)
    passages = _passages(pieces.filter("not removed").select("id", "doc_id", "paragraph", "start", "marks"), texts)
    lines = pieces.filter("copies > 1")
    return lines.select("doc_id", "paragraph", "start", "length", "n_words", "cluster_id", "copies", "removed").union(passages)


def document_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated paragraphs and passages of all documents."""
    return repeated_paragraphs(documents(spark, data_dir))
