"""Judge documents by labelling their lines as content or boilerplate.

A linear-chain conditional random field scores each line by its form (share
of symbols, capitals, repeated words and so on) and each pair of neighbouring
lines by whether their labels agree.  Viterbi decoding finds the best
labelling of the whole document; it is kept if most of its words stand in
content lines.  Counts of plain rules come with the verdict, and documents
that are very short or mostly repeat themselves fail without one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomwatch.llm import shingles
from loomwatch.llm.common import documents

LEAST_WORDS = 20
MOST_REPEATED = 30  # per cent of the words
WINDOW = 8
CONTENT_SHARE = 0.5
#: Labelled documents the model is fitted on, chosen by a hash of their id.
TRAINING_DOCUMENTS = 3000
#: Bound of the bonus for equal neighbours: labels given by document overstate it.
MOST_AGREEMENT = 1.0

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

RULES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long", "base_failed": "boolean", "kept": "boolean", "content_share": "double"}

FEATURES = ["always", "symbols", "capitals", "other marks", "digits", "words equal to one of three before", "words without letters", "fewer than three words", "line seen before"]


def _among(chars: str) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[[ord(c) for c in chars]] = 1
    return table


_IS_SYMBOL = _among(SYMBOLS)
_IS_CAPITAL = _among("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_IS_DIGIT = _among("0123456789")
_IS_MARK = _among("!\"'()+-/:;=?@[\\]^_`{}~")
#: Bytes that begin a character other than white space.
_IS_CHAR = np.array([not (0x80 <= b < 0xC0 or b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)], np.int64)
_IS_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)], np.int64)


@dataclass
class Chain:
    """A binary linear-chain field: log-odds of "content" by line, and the bonus of equal neighbours."""

    weights: np.ndarray
    agreement: float

    def decode(self, odds: list[float]) -> list[bool]:
        """The best labelling of one document's lines (Viterbi); ties go to content."""
        back, content, other = [], 0.0, 0.0
        bonus = self.agreement
        for value in odds:
            stay, turn = content + bonus, other
            keep, leave = other + bonus, content
            back.append((stay >= turn, keep >= leave))
            content, other = max(stay, turn) + value, max(keep, leave)
        label, out = content >= other, []
        for from_content, from_other in reversed(back):
            out.append(label)
            label = from_content if label else not from_other
        return out[::-1]


#: Used where no labels exist: every line is content.
NO_MODEL = Chain(np.eye(1, len(FEATURES))[0], 0.0)


class _Texts:
    """Counts and line features of a batch of texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, first = shingles.word_bounds(data, offsets)
        words = shingles.word_hashes(data, starts, ends, shingles.EXACT)
        self.n_words = np.diff(first)
        self.word_chars = self._sums(_IS_CHAR[data], offsets)
        self.n_symbols = self._sums(_IS_SYMBOL[data], offsets)
        of_word = np.repeat(np.arange(len(self.n_words)), self.n_words)
        self.n_repeat_words = np.bincount(of_word, _repeated(words, of_word), minlength=len(self.n_words)).astype(np.int64)

        self.text, begin, end, later = shingles.line_bounds(data, offsets)
        at = np.append(begin, len(data))
        at_word = np.searchsorted(starts, at)
        self.line_words = np.diff(at_word)
        keys = shingles.word_hashes(data, begin + later, end, shingles.EXACT)
        order = np.lexsort((keys, self.text))
        again = np.zeros(len(keys), bool)
        again[order[1:]] = (keys[order][1:] == keys[order][:-1]) & (self.text[order][1:] == self.text[order][:-1])
        again &= self.line_words > 0
        self.n_dup_lines = np.bincount(self.text, again, minlength=len(self.n_words)).astype(np.int64)

        near = np.zeros(len(words), np.int64)
        for k in (1, 2, 3):
            near[k:] |= (words[k:] == words[:-k]) & (of_word[k:] == of_word[:-k])
        letters = np.concatenate([[0], np.cumsum(_IS_LETTER[data])])
        bare = (letters[ends] == letters[starts]).astype(np.int64)
        chars = np.maximum(1, self._sums(_IS_CHAR[data], at))
        n = np.maximum(1, self.line_words)
        marks = [self._sums(t[data], at) / chars for t in (_IS_SYMBOL, _IS_CAPITAL, _IS_MARK, _IS_DIGIT)]
        shares = [self._sums(x, at_word) / n for x in (near, bare)]
        self.features = np.stack([np.ones(len(n)), *marks, *shares, self.line_words < 3, again], axis=1)
        self.lines = np.searchsorted(self.text, np.arange(len(offsets)))

    @staticmethod
    def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[at])


def _repeated(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word lies in a window of eight that its text holds twice."""
    grams = shingles.windows(words, WINDOW)
    inside = text[: len(grams)] == text[WINDOW - 1 :][: len(grams)]
    grams = grams ^ shingles.mix(text[: len(grams)].astype(np.uint64) + np.uint64(1))
    ordered = np.sort(grams[inside])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    steps = np.zeros(len(words) + 1, np.int64)
    if len(twice):
        at = np.flatnonzero(inside & np.isin(grams, twice))
        np.add.at(steps, at, 1)
        np.add.at(steps, at + WINDOW, -1)
    return np.cumsum(steps)[:-1] > 0


def _parts(column: pa.Array) -> Iterator[tuple[int, int, _Texts]]:
    data, at = shingles.buffers(column)
    for i, j in shingles.slices(at):
        yield i, j, _Texts(data[at[i] : at[j]], at[i : j + 1] - at[i])


def fit(labelled: DataFrame) -> Chain:
    """Fit the field to documents with ``doc_id``, ``text`` and ``quality`` (1 good, 0 bad).

    At most ``TRAINING_DOCUMENTS`` documents are used.  Only whole documents
    have labels, so every line starts with its document's; then lines of bad
    documents that look like content are relabelled and the fit is repeated.
    """

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, texts in _parts(batch.column(0)):
                cut = zip(texts.lines[:-1], texts.lines[1:])
                rows = pa.array([texts.features[a:b].astype("<f8").tobytes() for a, b in cut], pa.binary())
                yield pa.RecordBatch.from_arrays([rows, batch.column(1).slice(i, j - i)], ["lines", "quality"])

    usable = labelled.filter("text is not null and quality in (0, 1)")
    chosen = usable.select("doc_id", F.xxhash64("doc_id").alias("h")).orderBy("h", "doc_id").limit(TRAINING_DOCUMENTS)
    sample = usable.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi")
    rows = sample.select("text", F.col("quality").cast("int")).mapInArrow(lines, "lines binary, quality int").collect()
    if len({r.quality for r in rows}) < 2:
        return NO_MODEL
    docs = [np.frombuffer(r.lines, "<f8").reshape(-1, len(FEATURES)) for r in rows]
    good = [bool(r.quality) for r in rows]
    labels = [np.full(len(x), g) for x, g in zip(docs, good)]
    model = NO_MODEL
    for _ in range(4):
        model = _fit_labels(docs, labels)
        for k in np.flatnonzero(~np.array(good)):
            labels[k] = np.array(model.decode((docs[k] @ model.weights).tolist()), bool)
    return model


def _fit_labels(docs: list[np.ndarray], labels: list[np.ndarray]) -> Chain:
    """Line weights by logistic regression; the bonus from how often neighbours agree."""
    x, y = np.concatenate(docs), np.concatenate(labels).astype(float)
    if y.min() == y.max():
        return NO_MODEL
    weight = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean()))  # both labels count alike
    w = np.zeros(x.shape[1])
    for _ in range(25):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    equal = np.concatenate([own[1:] == own[:-1] for own in labels])
    odds = (equal.sum() + 1) / ((~equal).sum() + 1)
    return Chain(w, float(np.clip(np.log(odds) / 2, 0, MOST_AGREEMENT)))


def judge(docs: DataFrame, model: Chain, text_column: str = "text") -> DataFrame:
    """Add the rule counts, ``base_failed``, ``content_share`` and ``kept``.

    Columns of these names are replaced, others stay.  A null or blank text
    has no words and fails.
    """
    docs = docs.drop(*RULES)
    fields = [T.StructField(f.name, f.dataType) for f in docs.schema]
    added = [T.StructField(k, {"long": T.LongType(), "boolean": T.BooleanType(), "double": T.DoubleType()}[v]) for k, v in RULES.items()]
    at_text = docs.columns.index(text_column)
    names = [*docs.columns, *RULES]

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, t in _parts(batch.column(at_text)):
                failed = (t.n_words < LEAST_WORDS) | (100 * t.n_repeat_words > MOST_REPEATED * t.n_words)
                odds = (t.features @ model.weights).tolist()
                at = t.lines.tolist()
                content = [y for a, b in zip(at[:-1], at[1:]) for y in model.decode(odds[a:b])]
                held = np.bincount(t.text, t.line_words * np.array(content, bool), minlength=j - i)
                share = held / np.maximum(1, t.n_words)
                kept = ~failed & (share >= CONTENT_SHARE)
                new = [t.n_words, t.word_chars, t.n_symbols, t.n_dup_lines, t.n_repeat_words, failed, kept, share]
                yield pa.RecordBatch.from_arrays([*(c.slice(i, j - i) for c in batch.columns), *map(pa.array, new)], names)

    return docs.mapInArrow(judged, T.StructType(fields + added))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").join(labels.select("doc_id", "quality").filter("quality is not null"), "doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    docs = documents(spark, data_dir)
    model = fit(labelled_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return judge(docs.select("doc_id", "text"), model).select("doc_id", *RULES)
