"""Rearrange texts for fill-in-the-middle training, and put them back in order.

A text is cut between lines into prefix, middle and suffix, and the middle
moves to the end, behind markers that name the parts.  Whole batches are
rearranged at once: a scan finds the cuts, an array of differences gives every
byte the distance it moves, and a running sum followed by one scatter writes
all outputs.  Going back, the same distances are gathered in reverse.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwatch.llm import shingles
from loomwatch.llm.common import documents

#: Markers in front of the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Percent of texts that are rearranged, and of these the percent with the suffix first.
RATE, SUFFIX_FIRST = 100, 50

_PLAIN, _PSM, _SPM = "plain", "psm", "spm"
#: Order of prefix (0), middle (1) and suffix (2) in each form.
_ORDER = {_PSM: (0, 2, 1), _SPM: (2, 0, 1)}
_MARKER_OF = (0, 2, 1)


def _check(markers: tuple[str, str, str]) -> list[bytes]:
    """No marker may hide in another or arise where a marker meets text."""
    raw = [m.encode() for m in markers]
    for i, a in enumerate(raw):
        for j, b in enumerate(raw):
            if not a or (i != j and a in b) or any(a.startswith(b[-k:]) for k in range(1, len(b))):
                raise ValueError(f"markers must not overlap: {markers}")
    return raw


def _draw(id_column: str, seed: int) -> list[Column]:
    """Four numbers per document that depend on its id and the seed alone."""
    code = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(code, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def _moves(place: np.ndarray, shift: np.ndarray, size: int) -> np.ndarray:
    """Where each of ``size`` bytes goes: ``shift`` holds from ``place`` to the next place."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, place, np.diff(shift, prepend=0))
    return np.arange(size) + np.cumsum(steps[:size])


def _layout(parts: np.ndarray, forms: np.ndarray, marks: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Output offset of every text, of each of its parts and of each part's marker.

    ``parts`` has the lengths of prefix, middle and suffix, one row per text.
    """
    width = np.array([len(marks[m]) for m in _MARKER_OF])
    moved = forms != _PLAIN
    offsets = np.concatenate([[0], np.cumsum(parts.sum(axis=1) + moved * width.sum())])
    at, marker = np.zeros_like(parts), np.zeros_like(parts)
    plain = ~moved
    at[plain] = offsets[:-1][plain, None] + np.cumsum(parts[plain], axis=1) - parts[plain]
    for form, order in _ORDER.items():
        rows = forms == form
        here = offsets[:-1][rows]
        for part in order:
            marker[rows, part] = here
            at[rows, part] = here + width[part]
            here = here + width[part] + parts[rows, part]
    return offsets, at, marker


def _cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of lines of every text, and the lengths of its three parts."""
    breaks = np.flatnonzero(data == 0x0A)
    first = np.searchsorted(breaks, offsets)
    ended = np.diff(first)
    size = np.diff(offsets)
    open_end = (size > 0) & (data[np.maximum(offsets[1:], 1) - 1] != 0x0A) if len(data) else np.zeros(len(size), bool)
    lines = ended + open_end
    units = np.sort(draws % (lines + 1), axis=0)
    after = np.append(breaks, 0)[np.minimum(first[:-1] + units - 1, len(breaks))] + 1
    cut = np.where(units == 0, offsets[:-1], np.where(units > ended, offsets[1:], after))
    edges = np.vstack([offsets[:-1], cut, offsets[1:]])
    return lines, np.diff(edges, axis=0).T


def _rearranged(text: pa.Array, forms: np.ndarray, draws: np.ndarray, marks: list[bytes]) -> list[pa.Array]:
    data, offsets = shingles.buffers(text)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    lines, parts = _cuts(data, offsets, draws)
    to, at, marker = _layout(parts, forms, marks)
    begin = offsets[:-1, None] + np.cumsum(parts, axis=1) - parts
    out = np.zeros(to[-1], np.uint8)
    out[_moves(begin.ravel(), (at - begin).ravel(), len(data))] = data
    moved = forms != _PLAIN
    for part, m in enumerate(_MARKER_OF):
        for k, byte in enumerate(marks[m]):
            out[marker[moved, part] + k] = byte
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = letters[begin + parts] - letters[begin]
    counts = [pa.array(chars[:, k], pa.int64(), mask=~moved) for k in (0, 1)]
    return [pa.array(lines, pa.int64()), *counts, _texts(out, to)]


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data))


def _restored(text: pa.Array, forms: np.ndarray, marks: list[bytes]) -> pa.Array:
    data, offsets = shingles.buffers(text)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    size, moved = np.diff(offsets), forms != _PLAIN
    parts = np.zeros((len(size), 3), np.int64)
    parts[~moved, 0] = size[~moved]
    found = np.zeros((len(size), 3), np.int64)
    for part, m in enumerate(_MARKER_OF):
        where = np.flatnonzero(_matches(data, marks[m]))
        owner = np.searchsorted(offsets, where, "right") - 1
        own = moved[owner]
        found[owner[own], part] = where[own]
    for form, order in _ORDER.items():
        rows = forms == form
        ends = [*(found[rows, p] for p in order[1:]), offsets[1:][rows]]
        for part, end in zip(order, ends):
            parts[rows, part] = end - found[rows, part] - len(marks[_MARKER_OF[part]])
    total = np.concatenate([[0], np.cumsum(parts.sum(axis=1))])
    _, at, _ = _layout(parts, forms, marks)
    begin = total[:-1, None] + np.cumsum(parts, axis=1) - parts
    return _texts(data[_moves(begin.ravel(), (at - begin).ravel(), int(total[-1]))], total)


def _matches(data: np.ndarray, mark: bytes) -> np.ndarray:
    n = len(data) - len(mark) + 1
    hit = np.ones(max(n, 0), bool)
    for k, byte in enumerate(mark):
        hit &= data[k : k + len(hit)] == byte
    return hit


def rearrange(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 7,
    rate: int = RATE, suffix_first: int = SUFFIX_FIRST, markers: tuple[str, str, str] = MARKERS,
) -> DataFrame:
    """Per row ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    A document's id and ``seed`` decide its cuts and form, so repeated rows and
    reruns give equal outputs; a null id counts as an empty one.  Texts that are
    null or empty or hold a marker stay as they are (``plain``), like those
    beyond ``rate`` percent; their parts have no lengths.  Other columns are ignored.
    """
    marks = _check(markers)
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    one, two, share, order = _draw(id_column, seed)
    holds = text == ""
    for m in markers:
        holds = holds | F.contains(text, F.lit(m))
    form = F.when(holds | (share % 100 >= rate), _PLAIN).when(order % 100 < suffix_first, _SPM).otherwise(_PSM)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in shingles.slices(shingles.buffers(batch.column(1))[1]):
                doc, text, form, one, two = batch.slice(i, j - i).columns
                draws = np.vstack([one.to_numpy(), two.to_numpy()])
                lines, *chars, output = _rearranged(text, form.to_numpy(zero_copy_only=False), draws, marks)
                yield pa.RecordBatch.from_arrays([doc, lines, form, *chars, output], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    rows = docs.select(F.col(id_column).cast("long"), text, form, one, two)
    return rows.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(rearranged: DataFrame, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Add ``restored``, the exact text that ``output`` and ``form`` were made from."""
    marks = _check(markers)
    rows = rearranged.drop("restored")
    names = rows.columns
    at, kind = names.index("output"), names.index("form")
    schema = rows.withColumn("restored", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in shingles.slices(shingles.buffers(batch.column(at))[1]):
                part = batch.slice(i, j - i)
                text = _restored(part.column(at), part.column(kind).to_numpy(zero_copy_only=False), marks)
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*names, "restored"])

    return rows.mapInArrow(run, schema)


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms and cuts of all documents, with digests of the outputs and of the texts restored from them."""
    rows = restore(rearrange(documents(spark, data_dir)))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )
