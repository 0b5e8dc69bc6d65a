"""Token ids and decoded texts against the tokenizers library, on made-up texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from loomwatch.llm.bpe import decode, encode
from loomwatch.llm.packing import pack

LETTERS = "abcdeéèçÀßİıΣς'’sтЖ漢字0123٣½.,-!?|<> \t\n\x0b\x1c\x85 ́ 😀AEIOUxyzaaaa\x00×÷"
PARTS = ["'s", "'ll", "'re", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|StartOfText|>", "aaaaaaa", "lllll", "the", "tion", "....", "é"]


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = ["".join(rng.choice(PARTS if rng.random() < 0.2 else LETTERS) for _ in range(rng.randint(0, 60))) for _ in range(5000)]
    return [*made, None, "", " \n ", "a" * 20_000, "Ordinary words, written twice.", "Ordinary words, written twice.", "word " * 100_000]


def test_ids_and_decoded_texts(spark, file, texts):
    library = Tokenizer.from_file(file)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, decoded int")
    got = {r.doc_id: r for r in decode(encode(docs, file), file).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == ids, text
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False), text


def test_odd_ids_and_empty_table(spark, file):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [320, None, -1, 10**6, 320])], "doc_id long, ids array<int>")
    name = Tokenizer.from_file(file).id_to_token(320)
    assert {r.doc_id: r.decoded for r in decode(rows, file).collect()} == {1: "", 2: "", 3: f"{name} {name}"}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(empty, file), file).collect() == []


def test_packed_ids_know_special_tokens_only_as_written(spark, file, texts):
    library = Tokenizer.from_file(file)
    chosen = ["<|endoftext|>", "x<|ENDOFTEXT|>y", "A<|startoftext|>b <|StartOfText|>", *texts[:500]]
    docs = spark.createDataFrame(list(enumerate(chosen)), "doc_id long, text string")
    pieces = {}
    for r in pack(docs, file).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
    for i, text in enumerate(chosen):
        raw = b"".join(p for _, p in sorted(pieces[i]))
        ids = [int.from_bytes(raw[k : k + 4], "little") for k in range(0, len(raw), 4)]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1], text
