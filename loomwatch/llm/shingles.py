"""Hashes of words and word n-grams, computed over whole Arrow batches.

A batch's texts lie end to end in one byte buffer.  Words are found and
hashed there with array operations, so no Python object is made per word.
UTF-8 keeps ASCII white space and letters as single bytes, hence splitting
and lower-casing by byte equals doing so by character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.Generator(np.random.PCG64(20240607))
_EXACT = _random.integers(1, 2**63, 256, dtype=np.uint64)
_OTHER = _random.integers(1, 2**63, 256, dtype=np.uint64)


def _folded(table: np.ndarray) -> np.ndarray:
    table = table.copy()
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


#: Values of the bytes as they are, with A-Z as a-z, and the same for an independent hash.
EXACT, FOLDED, FOLDED_AGAIN = _EXACT, _folded(_EXACT), _folded(_OTHER)
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_MASKS = _random.integers(0, 2**63, 256, dtype=np.uint64)
_FACTORS = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), np.uint64)

#: Bytes of text hashed at a time; a longer text is hashed alone.
CHUNK = 1 << 20


def _power_table(n: int) -> np.ndarray:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, max(n, CHUNK)), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
        _powers = np.cumprod(steps, axis=1)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string array's bytes and the offsets of its texts; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), at


def slices(offsets: np.ndarray, limit: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes, or one longer text."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and per text the index of its first word."""
    letter = ~SPACE[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    last = letter.copy()
    last[:-1] &= ~letter[1:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]  # words end with their text
    first[edge] = letter[edge]
    last[edge - 1] = letter[edge - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All lines of a batch of texts in order: text, begin, end, and whether a line break leads it.

    ``begin`` is the line's own break, except for the first line of a text.
    Every text has a line, if only an empty one.
    """
    n = len(offsets) - 1
    breaks = np.flatnonzero(data == 0x0A)
    text = np.concatenate([np.arange(n), np.searchsorted(offsets, breaks, "right") - 1])
    begin = np.concatenate([offsets[:-1], breaks])
    order = np.lexsort((np.arange(len(text)), text))
    end = np.append(begin[order][1:], len(data))[: len(text)]
    return text[order], begin[order], end, order >= n


def word_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """One 64-bit hash per stretch of bytes, the same wherever it stands."""
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, text borders ignored."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n] * _PLACE[0]
    for k in range(1, size):
        total += words[k : k + n] * _PLACE[k]
    return mix(total)


def shingle_sets(
    data: np.ndarray, offsets: np.ndarray, size: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct ``size``-word shingles, sorted, and where each set begins.

    Words are lower-cased (A-Z).  A text of fewer words has its whole word
    sequence as the only shingle; one without words has an empty set.
    """
    starts, ends, first = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends, FOLDED)
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    grams = windows(words, size)
    inside = text[: len(grams)] == text[size - 1 :][: len(grams)]
    grams, text = grams[inside], text[: len(inside)][inside]
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        whole = np.array(
            [
                (words[first[i] : first[i + 1]] * _PLACE[size : size + count[i]]).sum(dtype=np.uint64)
                for i in short
            ],
            np.uint64,
        )
        at = np.searchsorted(text, short)
        grams, text = np.insert(grams, at, mix(whole)), np.insert(text, at, short)
    ptr = np.searchsorted(text, np.arange(len(count) + 1))
    for a, b in zip(ptr[:-1].tolist(), ptr[1:].tolist()):
        grams[a:b].sort()
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def set_hashes(grams: np.ndarray, ptr: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each whole set, 0 for an empty one."""
    out = []
    for k in (0, 1):
        sums = np.zeros(len(grams) + 1, np.uint64)
        np.cumsum(mix(grams ^ _MASKS[-1 - k]), out=sums[1:])
        out.append((sums[ptr[1:]] - sums[ptr[:-1]]).view(np.int64))
    return out[0], out[1]


def leaders(grams: np.ndarray, ptr: np.ndarray, orders: int) -> np.ndarray:
    """The first shingle of every set under each of ``orders`` shingle orders.

    An order ranks all shingles by a keyed hash.  Returned are the upper 32
    bits of the first shingle's rank, one row per set (zeros if empty).
    """
    out = np.zeros((len(ptr) - 1, orders), np.uint32)
    full = np.flatnonzero(np.diff(ptr))
    if len(full):
        begin = ptr[full]
        for k in range(orders):
            ranks = (grams ^ _MASKS[k]) * _FACTORS[k]
            out[full, k] = np.minimum.reduceat(ranks, begin) >> np.uint64(32)
    return out


def joint_keys(lead: np.ndarray, width: int) -> np.ndarray:
    """Join each ``width`` neighbouring columns of ``lead`` into one 64-bit key."""
    groups = lead.shape[1] // width
    parts = lead[:, : groups * width].reshape(-1, groups, width).astype(np.uint64)
    total = np.arange(groups, dtype=np.uint64) * _PLACE[-1] + np.zeros((len(lead), 1), np.uint64)
    for k in range(width):
        total = mix(total + parts[:, :, k] * _PLACE[k])
    return total.view(np.int64)
