"""Phrases and their counts against a plain version, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from loomwatch.llm import collocations as c

SCHEMA = "lang string, text string, phrase string, count int, n long"


def _expected(rows: list[tuple], longest: int = 3, least: int = 10, first: int = 2000) -> list[tuple]:
    seen, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for size in range(1, longest + 1):
                seen.update((lang, tuple(own[i : i + size])) for i in range(len(own) - size + 1))
    often = {k: v for k, v in seen.items() if v >= least and len(k[1]) > 1}
    out = {}
    for (lang, p), a in often.items():
        holders = (v for (g, q), v in often.items() if g == lang and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
        if any(100 * v >= 50 * a for v in holders):
            continue
        cuts = [(10**6 * a * a // (seen[lang, p[:k]] * seen[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), seen[lang, p[:k]], seen[lang, p[k:]]))
    return sorted(
        (lang, i + 1, p.decode(), -a, l, r, words[lang], -s)
        for lang, found in out.items()
        for i, (s, a, p, l, r) in enumerate(sorted(found)[:first])
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    vocabulary = ["new", "York", "york", "the", "of", "a", "a", "été", "漢字", "x\x00y", "ends.", "so,", "stop!\n", " ", "-"]
    texts = [(rng.choice(["en", "fr", None]), rng.choice([" ", "\t", "  "]).join(rng.choices(vocabulary, k=rng.randint(0, 80)))) for _ in range(150)]
    return [*texts, ("en", None), ("en", ""), ("de", "rare words"), ("en", "san  Francisco bay " * 3000), *[("fr", "Tour Eiffel de Paris")] * 15]


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_equal_plain_counts(spark, rows, monkeypatch, longest):
    monkeypatch.setattr(c, "RANGE", 5000)  # several ranges even for few texts
    docs = spark.createDataFrame([(g, t, "x", 1, 1) for g, t in rows], SCHEMA)
    got = sorted(map(tuple, c.collocations(docs, longest=longest).collect()))
    assert got == _expected(rows, longest) and len(got) > 30


def test_first_phrases_and_small_shards(spark, rows, monkeypatch):
    monkeypatch.setattr(c, "RANGE", 20_000)
    monkeypatch.setattr(c, "SHARD", 300)
    monkeypatch.setattr(c, "GATHERED", 500)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    assert sorted(map(tuple, c.collocations(docs, first=7).collect())) == _expected(rows, first=7)


def test_counts_united_step_by_step(monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(c, "LONGEST", 2)
    names = pa.array([b"a", b"b"], pa.binary())
    one = [(np.array([0, 0]), np.array([0, 1]), np.array([2, 3])), (np.array([0]), np.array([1]), np.array([2**40]))]
    roots, columns = c._written(names, one)
    row = pa.RecordBatch.from_arrays(columns, [f"{n}_{k}" for k in (1, 2) for n in ("words", "weights", "branches")])
    names, levels = c._read(pa.Table.from_batches([row, row]), 2)
    levels[0] = (np.zeros(4, int), *levels[0][1:])
    assert [w.tolist() for *_, w in c._united(levels, len(names), 1)] == [[4, 6], [2**41]]


def test_empty_table(spark):
    assert c.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
