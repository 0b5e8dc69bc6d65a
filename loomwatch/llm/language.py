"""Identify the language of documents with bit-sliced Bloom filters.

One Bloom filter per language holds the four-letter sequences typical of it.
The filters are stored slice by slice: entry ``i`` of the table is a bit mask
of the languages whose filter has bit ``i`` set.  Looking a sequence up thus
takes one entry per hash function, joined by AND, and returns all languages
that contain it.  A document's sequences are counted per language, less the
share that each filter reports by mistake; the highest count decides.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwatch.llm import shingles
from loomwatch.llm.common import documents

#: Documents per language that the filters are built from, chosen by a hash of their id.
SAMPLE = 400
#: A sequence is typical of a language if it is this share as frequent there as anywhere.
TYPICAL = 0.3
LEAST_COUNT = 2
UNKNOWN = "und"

_SIZE, _BITS = 4, 21
_PLACES = np.array([1, 0x9E3779B1, 0x85EBCA77C2B2AE63, 0xC2B2AE3D27D4EB4F], np.uint64)


@functools.lru_cache(maxsize=1)
def _lower() -> np.ndarray:
    """Lower-case letter of every code point, 0 for all that are no letters."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            table[c] = ord(chr(c).lower()[0])
    return table


def sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all letter sequences, the text each is from, and per text if it has letters.

    A sequence covers four places of the text, of which the second holds a
    letter; what is no letter counts as a space.
    """
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    count = np.diff(chars)
    text = np.repeat(np.arange(len(count)), count)
    padded = np.zeros(len(points) + 3 * (len(count) + 1), np.uint32)
    at = np.arange(len(points)) + 3 * text + 1
    padded[at] = _lower()[points]
    own = at[padded[at] > 0]
    total = np.zeros(len(own), np.uint64)
    for k in range(_SIZE):
        total += padded[own + k - 1].astype(np.uint64) * _PLACES[k]
    text = text[padded[at] > 0]
    return shingles.mix(total), text, np.bincount(text, minlength=len(count)) > 0


@dataclass
class Filters:
    """The languages, their joint filter table and each filter's rate of mistakes."""

    languages: list[str]
    masks: np.ndarray
    mistaken: np.ndarray

    @classmethod
    def of(cls, languages: list[str], typical: list[np.ndarray]) -> Filters:
        masks = np.zeros((1 << _BITS, -(-len(languages) // 8)), np.uint8)
        for k, grams in enumerate(typical):
            for place in cls._places(grams):
                masks[place, k // 8] |= np.uint8(1 << k % 8)
        filled = [np.mean(masks[:, k // 8] >> np.uint8(k % 8) & np.uint8(1)) for k in range(len(languages))]
        return cls(languages, masks, np.array(filled) ** 2)

    @staticmethod
    def _places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = np.uint64((1 << _BITS) - 1)
        return (grams & low).astype(np.int64), (grams >> np.uint64(32) & low).astype(np.int64)

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        grams, text, known = sequences(data, offsets)
        n = len(offsets) - 1
        total = np.maximum(1, np.bincount(text, minlength=n))
        one, two = self._places(grams)
        shares = np.zeros((n, len(self.languages)))
        for byte in range(self.masks.shape[1]):
            found = self.masks[one, byte] & self.masks[two, byte]
            for k in range(8 * byte, min(8 * byte + 8, len(self.languages))):
                hits = np.bincount(text, found >> np.uint8(k % 8) & np.uint8(1), minlength=n) / total
                shares[:, k] = (hits - self.mistaken[k]) / (1 - self.mistaken[k])
        if not self.languages:
            return [UNKNOWN] * n, np.zeros(n)
        best = shares.argmax(axis=1)
        score = np.where(known, np.clip(shares[np.arange(n), best], 0, 1), 0.0)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())], score


def fit(labelled: DataFrame) -> Filters:
    """Build the filters from documents with ``doc_id``, ``text`` and ``lang``.

    ``SAMPLE`` documents of each language are used; rows without text or
    language are ignored.
    """
    usable = labelled.filter("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= SAMPLE)
    rows = usable.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi").select("lang", "text").collect()
    languages = sorted({r.lang for r in rows})
    counts = []
    for lang in languages:
        data, at = shingles.buffers(pa.array([r.text for r in rows if r.lang == lang], pa.large_string()))
        parts = [sequences(data[at[i] : at[j]], at[i : j + 1] - at[i])[0] for i, j in shingles.slices(at)]
        counts.append(np.unique(np.concatenate(parts), return_counts=True))
    grams = np.unique(np.concatenate([g for g, _ in counts])) if counts else np.zeros(0, np.uint64)
    most = np.zeros(len(grams))
    for g, c in counts:
        at = np.searchsorted(grams, g)
        most[at] = np.maximum(most[at], c / max(1, c.sum()))
    typical = [g[(c >= LEAST_COUNT) & (c / max(1, c.sum()) >= TYPICAL * most[np.searchsorted(grams, g)])] for g, c in counts]
    return Filters.of(languages, typical)


def identify(docs: DataFrame, filters: Filters, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the share of sequences typical of that language.

    A null text or one without letters is ``und`` with score 0.  Ties go to
    the first language by name.  Other columns are ignored.
    """
    given = docs.sparkSession.sparkContext.broadcast(filters)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = shingles.buffers(batch.column(1))
            for i, j in shingles.slices(at):
                lang, score = given.value.predict(data[at[i] : at[j]], at[i : j + 1] - at[i])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(lang, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    return rows.mapInArrow(predicted, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the ids is held out from fitting."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = documents(spark, data_dir)
    found = identify(docs, fit(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
