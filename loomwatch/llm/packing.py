"""Pack tokenized documents into training sequences without padding.

Each document's token ids are cut into pieces whose lengths are powers of
two: as many pieces of the full sequence length as fit, then the binary
digits of the rest.  A piece is a sequence of its own, so no sequence
crosses documents and none needs padding; sequences of equal length form a
bucket from which a trainer draws its batches.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomwatch.llm.common import documents

LENGTH = 2048
END_OF_DOCUMENT = 1

#: Distinct words whose ids a worker remembers; beyond it, it starts afresh.
REMEMBERED_WORDS = 800_000

_PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def pack(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per sequence.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length`` (a power of two, the bucket), ``ids`` (little-endian unsigned
    32-bit token ids), ``doc_tokens``, ``sequence_id`` and ``offset``, which
    is 0 as no two pieces share a sequence.  Every document ends with one
    end-of-document id; a null or empty text is that id alone.  Other columns
    are ignored, and repeated rows are packed each.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(model.value)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for k in range(0, len(batch), 256):
                yield _cut(batch.column(0).slice(k, 256), encode(texts.slice(k, 256).to_pylist()))

    rows = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    rows = rows.mapInArrow(pieces, "doc_id long, start long, length long, ids binary, doc_tokens long")
    return rows.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def _cut(doc_ids: pa.Array, encoded: list[bytes]) -> pa.RecordBatch:
    which, start, length, ids, total = [], [], [], [], []
    for i, own in enumerate(encoded):
        n, at = len(own) // 4, 0
        while at < n:
            size = min(LENGTH, 1 << ((n - at).bit_length() - 1))
            which.append(i)
            start.append(at)
            length.append(size)
            ids.append(own[4 * at : 4 * (at + size)])
            total.append(n)
            at += size
    columns = [doc_ids.take(pa.array(which, pa.int32())), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary()), pa.array(total, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens"])


@functools.lru_cache(maxsize=2)
def _encoder(model: str):
    """Encode texts (UTF-8 bytes) to id bytes, remembering every word's ids.

    The tokenizer lower-cases, drops white space and never joins ids across
    it, so a text's ids are its words' ids in a row.  Special tokens count only
    as written, so they are replaced by words of their own before lower-casing.
    """
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    added = [(t["content"].encode(), b"\xff%c" % (128 + k), t["id"]) for k, t in enumerate(json.loads(model)["added_tokens"])]
    special = {word: np.array([i], np.uint32).tobytes() for _, word, i in added}
    known: dict[bytes, bytes] = dict(special)

    def whole(word: bytes) -> bytes:
        ids = tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, np.uint32).tobytes()

    def letters(word: bytes) -> bytes:
        found = known.get(word)
        if found is None:
            ids = [t.id for t in tokenizer.model.tokenize(word.decode())]
            found = known[word] = np.array(ids, np.uint32).tobytes()
        return found

    def learn(word: bytes) -> bytes:
        core = word.rstrip(_PUNCTUATION)
        if core.isalpha() and len(core) < len(word) <= len(core) + 8:
            tail = word[len(core) :]
            if tail not in known:
                known[tail] = whole(tail)
            return letters(core) + known[tail]
        return letters(word) if word.isalpha() else whole(word)

    end = np.array([END_OF_DOCUMENT], np.uint32).tobytes()

    def encode(texts: list[bytes | None]) -> list[bytes]:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
            known.update(special)
        out = []
        for text in texts:
            text = text or b""
            for token, word, _ in added:
                if token in text:
                    text = text.replace(token, b" %b " % word)
            words = text.lower().split()
            for word in set(words).difference(known):
                known[word] = learn(word)
            out.append(b"".join([*map(known.__getitem__, words), end]))
        return out

    return encode


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of all documents, with a checksum of their ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(documents(spark, data_dir), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
