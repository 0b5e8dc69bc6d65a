"""Encode texts with a word-level BPE vocabulary, and decode them again.

The ids equal those of the ``tokenizers`` library with the same file.  Byte
pair encoding joins neighbouring parts of a word in the order in which the
joins were learned, which is slow to follow word by word.  Here a greedy
longest match proposes the tokens of all distinct words of a batch at once.  A
proposal is right exactly if each of its tokens is what its own letters encode
to and no join would have crossed the border of two neighbouring tokens.  The
second test runs over all neighbouring pairs as array operations.  Only words
that fail go through the library's exact joining.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from loomwatch.llm import shingles
from loomwatch.llm.common import documents

#: Bytes of text encoded at a time; a longer text is encoded alone.
SLICE = 2 << 20

_NEVER = 1 << 40
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Kinds of ASCII characters: letters and marks form runs, every digit stands alone.
_MARK, _LETTER, _DIGIT = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[ord("a") : ord("z") + 1] = _LETTER
_KIND[ord("0") : ord("9") + 1] = _DIGIT


def _alphabet() -> dict[int, int]:
    """The printable character that byte-level vocabularies write for each byte, to the byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {**{b: b for b in shown}, **{256 + k: b for k, b in enumerate(hidden)}}


def _latin_letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case the letters from U+00C0 to U+00FF; returns the bytes and which belong to such letters."""
    data, latin = data.copy(), np.zeros(len(data), bool)
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[~np.isin(data[lead + 1], [0x97, 0xB7])]  # the signs for times and divided by
    latin[lead] = latin[lead + 1] = True
    data[lead + 1] += np.where(data[lead + 1] < 0x9F, 0x20, 0).astype(np.uint8)
    return data, latin


class _Bytes:
    """Hashes of any stretch of a byte buffer, equal for equal stretches."""

    def __init__(self, data: np.ndarray):
        up, self.down = shingles._power_table(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(shingles.EXACT[data] * up[: len(data)], out=self.sums[1:])

    def hash(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return shingles.mix((self.sums[end] - self.sums[begin]) * self.down[begin])


class _Table:
    """Numbers found by a 64-bit key; -1 where the key is absent."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, first = np.unique(keys, return_index=True)
        self.values = values[first]

    def find(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], -1)


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _joined(values: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The values end to end, and where each begins."""
    ends = np.cumsum([0, *map(len, values)])
    return np.frombuffer(b"".join(values), np.uint8), ends


def _spread(lists: pa.ListArray, which: np.ndarray, groups: np.ndarray) -> pa.ListArray:
    """The lists numbered ``which``, with those of each group run together."""
    taken = lists.take(pa.array(which))
    offsets = taken.offsets.to_numpy()[groups]
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), taken.values)


class Vocabulary:
    """The tokens and joins of a BPE file with an end-of-word suffix."""

    def __init__(self, file: str):
        spec = json.loads(file)
        model, suffix = spec["model"], spec["model"].get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or spec.get("decoder"):
            raise ValueError("expected a BPE vocabulary with an end-of-word suffix and no decoder of its own")
        self.exact = Tokenizer.from_str(file)
        self.exact.encode_special_tokens = True
        self.letters = _alphabet()
        vocab = model["vocab"]
        self._read_joins(vocab, model["merges"])
        self._read_tokens(vocab, suffix)
        self._read_specials(spec["added_tokens"])
        names = {i: t for t, i in vocab.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())

    def _read_joins(self, vocab: dict[str, int], merges: list) -> None:
        """``born`` is a token's place in the order of joins (-1: a single byte), ``left`` and ``right`` its parts."""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        n = max(vocab.values()) + 1
        self.born, self.left, self.right = np.full(n, -1, np.int64), np.arange(n), np.arange(n)
        self.born[made], self.left[made], self.right[made] = np.arange(len(pairs)), left, right
        self.joins = _Table((left << 32 | right).astype(np.uint64), np.arange(len(pairs)))
        # A token is sound if its own letters encode to it.
        self.sound = np.ones(n, bool)
        self.sound[made] = self.apart(left, right, np.arange(len(pairs)))
        before = -1
        while before != (before := int(self.sound.sum())):
            self.sound &= self.sound[self.left] & self.sound[self.right]

    def _read_tokens(self, vocab: dict[str, int], suffix: str) -> None:
        def table(tokens: dict[str, int]) -> tuple[_Bytes, np.ndarray, np.ndarray]:
            data, at = _joined([t.translate(self.letters).encode("latin-1") for t in tokens])
            return _Bytes(data), at, np.fromiter(tokens.values(), np.int64)

        last = {t[: -len(suffix)]: i for t, i in vocab.items() if t.endswith(suffix) and t != suffix}
        inner = {t: i for t, i in vocab.items() if not t.endswith(suffix)}
        data, at, ids = table(last)
        self.last = _Table(data.hash(at[:-1], at[1:]), ids)
        data, at, ids = table(inner)
        size = np.diff(at)
        self.size = np.zeros(len(self.born), np.int64)
        self.size[ids], self.longest = size, int(size.max())
        whole = _Table(data.hash(at[:-1], at[1:]), ids)
        # Every beginning of a token leads to the longest token that starts it.
        begin = np.repeat(at[:-1], size)
        found = whole.find(beginnings := data.hash(begin, np.arange(at[-1]) + 1))
        self.starts = _Table(beginnings, found[np.maximum.accumulate(np.where(found >= 0, np.arange(at[-1]), 0))])

    def _read_specials(self, added: list[dict]) -> None:
        """Special tokens count only as written; a stand-in that no text can hold takes their place."""
        self.specials = {t["content"].encode(): (b" \xff" + bytes([128 + k]), t["id"]) for k, t in enumerate(added)}
        if any(len(t) < 4 for t in self.specials):
            raise ValueError("special tokens of fewer than four bytes are not supported")
        self.special = re.compile(b"|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) or b"(?!)")
        self.stand_ins = {mark.strip(): i for mark, i in self.specials.values()}

    def apart(self, x: np.ndarray, y: np.ndarray, until: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether no join crosses the border between tokens ``x`` and ``y`` before ``until``.

        Going back in time, the token joined last is undone, which brings every
        pair of parts that ever met at the border.  They would have been joined
        if their join came before either was used up; of equal joins, the left
        one goes first.
        """
        x, y = x.copy(), y.copy()
        x_used, y_used = np.full(len(x), until), np.full(len(x), until)
        ok, live = np.ones(len(x), bool), np.arange(len(x))
        while len(live):
            a, b = x[live], y[live]
            join = self.joins.find((a << 32 | b).astype(np.uint64))
            crossed = (join >= 0) & (join < x_used[live]) & (join <= y_used[live])
            ok[live[crossed]] = False
            undo = self.born[a] > self.born[b]
            i, j = live[undo], live[~undo]
            x_used[i], x[i] = self.born[x[i]], self.right[x[i]]
            y_used[j], y[j] = self.born[y[j]], self.left[y[j]]
            live = live[~crossed & (np.maximum(self.born[a], self.born[b]) >= 0)]
        return ok

    def _propose(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest matches from left to right: word and token of each."""
        text, live = _Bytes(data), np.arange(len(at) - 1)
        begin, words, tokens = at[:-1].copy(), [], []
        while len(live):
            a, b = begin[live], at[live + 1]
            token = self.last.find(text.hash(a, b))
            more = np.flatnonzero(token < 0)
            a, low, high = a[more], np.ones(len(more), np.int64), np.minimum(b[more] - a[more] - 1, self.longest)
            while (low < high).any():  # the longest stretch that some token begins with
                middle = (low + high + 1) // 2
                found = self.starts.find(text.hash(a, a + middle)) >= 0
                low, high = np.where(found, middle, low), np.where(found, high, middle - 1)
            token[more] = self.starts.find(text.hash(a, a + low))
            words.append(live)
            tokens.append(token)
            live = live[more]
            begin[live] += self.size[token[more]]
        words, tokens = np.concatenate(words), np.concatenate(tokens)
        order = np.argsort(words, kind="stable")
        return words[order], tokens[order]

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word; words are stretches that joins do not leave."""
        if not len(words):
            return pa.array([], pa.list_(pa.int32()))
        data, at = shingles.buffers(words)
        data, at = data[at[0] : at[-1]], at - at[0]
        word, token = self._propose(data, at)
        good = np.ones(len(words), bool)
        good[word[~self.sound[token]]] = False
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(token[inside] << 32 | token[inside + 1], return_inverse=True)
        good[word[inside[~self.apart(pairs >> 32, pairs & 0xFFFFFFFF)[which]]]] = False
        failed = np.flatnonzero(~good)
        keep = good[word]
        back = {b: chr(c) for c, b in self.letters.items()}
        exact = [[t.id for t in self.exact.model.tokenize("".join(map(back.__getitem__, w)))] for w in words.take(pa.array(failed)).to_pylist()]
        word = np.concatenate([word[keep], np.repeat(failed, [len(x) for x in exact])])
        token = np.concatenate([token[keep], np.array([i for x in exact for i in x], np.int64)])
        order = np.argsort(word, kind="stable")
        offsets = np.searchsorted(word[order], np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(token[order].astype(np.int32)))

    def _split(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Cut words without white space where the tokenizer does; returns the pieces and each word's first."""
        data, at = shingles.buffers(words)
        data, at = data[at[0] : at[-1]], at - at[0]
        data, latin = _latin_letters(data)
        foreign = (data >= 128) & ~latin | (data == ord("'"))
        rare = np.unique(np.searchsorted(at, np.flatnonzero(foreign), "right") - 1)
        kind = np.where(latin, np.uint8(_LETTER), _KIND[data])
        cut = np.ones(len(data), bool)
        cut[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
        cut[at[:-1]] = True
        plain = np.ones(len(words), bool)
        plain[rare] = False
        begin = np.flatnonzero(cut)
        owner = np.searchsorted(at, begin, "right") - 1
        pieces = _strings(data, np.append(begin, len(data))).filter(pa.array(plain[owner]))
        odd = [self._split_one(w) for w in words.take(pa.array(rare)).to_pylist()]
        owner = np.concatenate([owner[plain[owner]], np.repeat(rare, [len(x) for x in odd])])
        pieces = pa.concat_arrays([pieces, pa.array([p for x in odd for p in x], pa.binary())])
        order = np.argsort(owner, kind="stable")
        return pieces.take(pa.array(order)), np.searchsorted(owner[order], np.arange(len(words) + 1))

    def _split_one(self, word: bytes) -> list[bytes]:
        if word in self.stand_ins:
            return [word]
        text = self.exact.normalizer.normalize_str(word.decode("utf-8", "replace"))
        return [p.translate(self.letters).encode("latin-1") for p, _ in self.exact.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text; a null text has none."""
        data, at = shingles.buffers(texts)
        data, at = data[at[0] : at[-1]], at - at[0]
        if found := list(self.special.finditer(data)):
            data = data.copy()
            for m in found:
                mark = self.specials[m.group()][0].ljust(len(m.group()))
                data[m.start() : m.end()] = np.frombuffer(mark, np.uint8)
        data = _LOWER[data]
        begin, end, first = shingles.word_bounds(data, at)
        words = _strings(data[~shingles.SPACE[data]], np.concatenate([[0], np.cumsum(end - begin)])).dictionary_encode()
        pieces, own = self._split(words.dictionary)
        pieces = pieces.dictionary_encode()
        ids = self.encode_words(pieces.dictionary)
        if found:
            ids = pa.array([[self.stand_ins[p]] if p in self.stand_ins else x for p, x in zip(pieces.dictionary.to_pylist(), ids.to_pylist())], ids.type)
        return _spread(_spread(ids, pieces.indices.to_numpy(), own), words.indices.to_numpy(), first)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens' names joined by blanks, special ones included; unknown ids are left out."""
        values, offsets = ids.flatten(), ids.offsets.to_numpy()
        offsets = offsets - offsets[0]
        known = pc.fill_null(pc.and_(pc.greater_equal(values, 0), pc.less(values, len(self.names))), False)
        names = self.names.take(pc.if_else(known, values, None))
        kept = np.concatenate([[0], np.cumsum(names.is_valid().to_numpy(zero_copy_only=False))])[offsets]
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), names.drop_null()), " ")


@functools.lru_cache(maxsize=2)
def vocabulary(file: str) -> Vocabulary:
    return Vocabulary(file)


def _mapped(docs: DataFrame, tokenizer_file: str, column: str, name: str, kind: T.DataType, change) -> DataFrame:
    """``docs`` with ``name`` made from ``column``, a slice of rows at a time."""
    with open(tokenizer_file, encoding="utf-8") as f:
        file = docs.sparkSession.sparkContext.broadcast(f.read())
    docs = docs.drop(name)
    at = docs.columns.index(column)
    schema = T.StructType([*docs.schema.fields, T.StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = vocabulary(file.value)
        for batch in batches:
            sizes = batch.column(at)
            sizes = shingles.buffers(sizes)[1] if pa.types.is_string(sizes.type) else 8 * sizes.offsets.to_numpy().astype(np.int64)
            for i, j in shingles.slices(sizes, SLICE):
                part = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([*part.columns, change(own, part.column(at))], schema.names)

    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of every whole text, replacing a column of that name.

    A null or empty text has no ids.  Special tokens in a text count as such
    when written exactly.  Repeated rows are encoded each; nothing is cut off,
    padded or added.
    """
    docs = docs.withColumn(text_column, F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    return _mapped(docs, tokenizer_file, text_column, "ids", T.ArrayType(T.IntegerType()), Vocabulary.encode)


def decode(encoded: DataFrame, tokenizer_file: str, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids stand for, replacing a column of that name.

    The vocabulary has no decoder, so this is its tokens in a row with blanks
    between; null or no ids give the empty text.
    """
    ids = F.coalesce(F.col(ids_column).cast("array<int>"), F.array().cast("array<int>"))
    return _mapped(encoded.withColumn(ids_column, ids), tokenizer_file, ids_column, "decoded", T.StringType(), Vocabulary.decode)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode(documents(spark, data_dir).select("doc_id", "text"), tokenizer).drop("text")
    return decode(encoded, tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
