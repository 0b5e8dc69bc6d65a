"""Remove lines that many documents share.

A table counts for every line key the documents that hold it, exactly.  Keys
at or above the threshold go into cuckoo filters, one per shard of the key
space, which a worker can hold in memory while it reads the documents once.
A filter can report a line it never got, so the count table is run through
the filters as well, and the few rare keys that they report wrongly travel
with them as exceptions.  Nothing is dropped by chance.

Counts and filters both support removal: :func:`recount` adds and withdraws
documents, and :func:`revise` moves the keys that crossed the threshold in or
out of the filters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomwatch.llm import shingles
from loomwatch.llm.common import documents, stored

LEAST_DOCUMENTS = 10
#: Keys of one filter, and keys whose filters are held in memory at a time.
SHARD_KEYS = 1 << 17
HELD_KEYS = 1 << 22

_SLOTS = 4


class CuckooFilter:
    """A set of 64-bit hashes, kept as 32-bit fingerprints in one of two buckets."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        buckets = 1 << max(1, int(len(hashes) / _SLOTS / 0.8)).bit_length()
        while True:
            own = cls(np.zeros((buckets, _SLOTS), np.uint32))
            if own.add(hashes):
                return own
            buckets *= 2

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = shingles.mix(hashes.view(np.uint64))
        print_ = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        one = (hashes & np.uint64(len(self.slots) - 1)).astype(np.int64)
        return print_, one, one ^ self._hop(print_)

    def _hop(self, print_: np.ndarray) -> np.ndarray:
        return (shingles.mix(print_.astype(np.uint64)) & np.uint64(len(self.slots) - 1)).astype(np.int64)

    def add(self, hashes: np.ndarray) -> bool:
        """Add every hash; False if a fingerprint found no free slot."""
        for mark, *places in zip(*(x.tolist() for x in self._places(hashes))):
            for at in places:
                free = np.flatnonzero(self.slots[at] == 0)
                if len(free):
                    self.slots[at, free[0]] = mark
                    break
            else:
                at = places[1]
                for turn in range(500):  # push residents to their other bucket
                    mark, self.slots[at, turn % _SLOTS] = int(self.slots[at, turn % _SLOTS]), mark
                    at ^= int(self._hop(np.array([mark], np.uint32))[0])
                    free = np.flatnonzero(self.slots[at] == 0)
                    if len(free):
                        self.slots[at, free[0]] = mark
                        break
                else:
                    return False
        return True

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that were added before."""
        for mark, *places in zip(*(x.tolist() for x in self._places(hashes))):
            for at in places:
                held = np.flatnonzero(self.slots[at] == mark)
                if len(held):
                    self.slots[at, held[0]] = 0
                    break

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        mark, one, two = self._places(hashes)
        return ((self.slots[one] == mark[:, None]) | (self.slots[two] == mark[:, None])).any(axis=1)


class _Lines:
    """Lines of a batch of texts and the hashes of their keys."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.text, self.begin, self.end, self.later = shingles.line_bounds(data, offsets)
        solid = np.flatnonzero(~shingles.SPACE[data])
        a = np.searchsorted(solid, self.begin)
        b = np.searchsorted(solid, self.end)
        self.blank = a == b
        solid = np.append(solid, 0)
        starts = np.where(self.blank, 0, solid[a])
        ends = np.where(self.blank, 0, solid[b - 1] + 1)
        self.key = shingles.word_hashes(data, starts, ends, shingles.FOLDED).view(np.int64)
        self.check = shingles.word_hashes(data, starts, ends, shingles.FOLDED_AGAIN).view(np.int64)


def _line_batches(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, _Lines]]:
    data, at = shingles.buffers(column)
    for i, j in shingles.slices(at):
        part, own = data[at[i] : at[j]], at[i : j + 1] - at[i]
        yield i, j, part, own, _Lines(part, own)


def _keys_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for *_, lines in _line_batches(batch.column(0)):
            text, key, check = (x[~lines.blank] for x in (lines.text, lines.key, lines.check))
            order = np.lexsort((check, key, text))
            text, key, check = text[order], key[order], check[order]
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (key[1:] != key[:-1]) | (check[1:] != check[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(key[new]), pa.array(check[new])], ["key", "check"])


def count_lines(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """In how many documents each line key occurs: ``key``, ``check``, ``docs``.

    A key is the line without white space at its ends and with A-Z
    lower-cased, as two 64-bit hashes.  Blank lines have none.
    """
    keys = docs.select(F.col(text_column).cast("string")).mapInArrow(_keys_of_each, "key long, check long")
    return keys.groupBy("key", "check").agg(F.count("*").alias("docs"))


def recount(counts: DataFrame, added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """``counts`` after documents were added to or removed from the corpus."""
    for docs, sign in ((added, 1), (removed, -1)):
        if docs is not None:
            counts = counts.union(count_lines(docs).withColumn("docs", sign * F.col("docs")))
    return counts.groupBy("key", "check").agg(F.sum("docs").alias("docs")).filter("docs > 0")


def build_filters(keys: DataFrame, shards: int) -> DataFrame:
    """A cuckoo filter for each shard of ``keys``: ``shard``, ``slots``."""

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        own = CuckooFilter.of(rows.column("key").to_numpy())
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "slots": pa.array([own.slots.tobytes()], pa.binary())})

    keys = keys.select("key", F.pmod("key", F.lit(shards)).cast("long").alias("shard"))
    return keys.groupBy("shard").applyInArrow(build, "shard long, slots binary")


def revise(slots: bytes, gone: Iterable[int], come: Iterable[int]) -> bytes | None:
    """A stored filter after keys fell below or reached the threshold; None if it is full."""
    own = CuckooFilter(np.frombuffer(slots, np.uint32).reshape(-1, _SLOTS).copy())
    own.remove(np.fromiter(gone, np.int64))
    return own.slots.tobytes() if own.add(np.fromiter(come, np.int64)) else None


class _Held:
    """Filters of some shards, with the keys that they report wrongly."""

    def __init__(self, shards: int, filters: dict[int, bytes], wrong: np.ndarray):
        self.shards, self.wrong = shards, wrong
        self.filters = {k: CuckooFilter(np.frombuffer(v, np.uint32).reshape(-1, _SLOTS)) for k, v in filters.items()}

    def holds(self, key: np.ndarray, check: np.ndarray) -> np.ndarray:
        out = np.zeros(len(key), bool)
        shard = key % self.shards
        for k, own in self.filters.items():
            at = np.flatnonzero(shard == k)
            out[at] = own.holds(key[at])
        if len(self.wrong) and out.any():
            at = np.flatnonzero(out)
            out[at] = ~np.isin(check[at], self.wrong)
        return out


def drop_common_lines(docs: DataFrame, counts: DataFrame | None = None, text_column: str = "text") -> DataFrame:
    """Drop the lines whose key at least ten documents hold.

    The text's other lines stay, joined by line breaks; ``n_lines`` and
    ``n_dropped`` are added, replacing columns of these names.  A null text
    becomes an empty one, which is one blank line; blank lines always stay.
    ``counts`` may come from a larger corpus than ``docs``.
    """
    counts = stored(count_lines(docs, text_column) if counts is None else counts, "line-counts")
    common = counts.filter(F.col("docs") >= LEAST_DOCUMENTS)
    n = common.count()
    shards = max(1, -(-n // SHARD_KEYS))
    filters = stored(build_filters(common, shards), "line-filters")
    docs = docs.drop("n_lines", "n_dropped").withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")})
    step = max(1, HELD_KEYS // SHARD_KEYS)
    for k in range(0, shards, step):
        own = {r.shard: bytes(r.slots) for r in filters.filter(F.col("shard").between(k, k + step - 1)).toLocalIterator()}
        docs = _drop(docs, _with_exceptions(counts, shards, own), text_column)
        if k + step < shards:
            docs = stored(docs, "fewer-lines")
    return docs


def _with_exceptions(counts: DataFrame, shards: int, filters: dict[int, bytes]) -> _Held:
    spark = counts.sparkSession
    given = spark.sparkContext.broadcast((shards, filters))

    def wrong(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Held(*given.value, np.zeros(0, np.int64))
        for batch in batches:
            key, check = (batch.column(i).to_numpy() for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(check[held.holds(key, check)])], ["check"])

    rare = counts.filter(F.col("docs") < LEAST_DOCUMENTS).select("key", "check")
    found = [r.check for r in rare.mapInArrow(wrong, "check long").toLocalIterator()]
    return _Held(shards, filters, np.array(sorted(found), np.int64))


def _drop(docs: DataFrame, held: _Held, text_column: str) -> DataFrame:
    docs = docs.withColumn(text_column, F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in docs.schema])
    at_text, names = docs.columns.index(text_column), docs.columns
    given = docs.sparkSession.sparkContext.broadcast(held)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets, lines in _line_batches(batch.column(at_text)):
                keep = lines.blank | ~given.value.holds(lines.key, lines.check)
                columns = [c.slice(i, j - i) for c in batch.columns]
                columns[at_text] = _kept(data, offsets, lines, keep)
                count = np.bincount(lines.text, minlength=j - i)
                gone = np.bincount(lines.text, ~keep, minlength=j - i).astype(np.int64)
                for name, more in (("n_lines", count), ("n_dropped", gone)):
                    k = names.index(name)
                    before = columns[k].to_numpy(zero_copy_only=False)
                    columns[k] = pa.array(np.maximum(before, more) if name == "n_lines" else before + more)
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(clean, schema)


def _kept(data: np.ndarray, offsets: np.ndarray, lines: _Lines, keep: np.ndarray) -> pa.Array:
    """The texts without the lines not kept; a later line brings its line break."""
    stay = np.repeat(keep, lines.end - lines.begin)
    first = np.flatnonzero(keep)
    first = first[np.unique(lines.text[first], return_index=True)[1]]
    first = first[lines.later[first]]  # a text's first remaining line needs no break before it
    stay[lines.begin[first]] = False
    at = np.concatenate([[0], np.cumsum(stay)])[offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(at), pa.py_buffer(data[stay].tobytes()))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it loses and a digest of what stays."""
    docs = drop_common_lines(documents(spark, data_dir).select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
