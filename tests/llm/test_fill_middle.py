"""Fill-in-the-middle texts against a plain version, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from loomwatch.llm.fill_middle import rearrange, restore

SCHEMA = "doc_id long, text string, output string, n string, form long"


def _expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    code = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(code[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    pieces = ["\n", "\n\n", "a", "é漢字", "<", ">", "S>", "<M", "\r", " ", "😀 line", "word"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(400)]
    texts += [None, "", "\n", "one", "one\n", "has <P> in it\nx", "a\n<M>", "<S", "long line\n" * 50_000, "x" * 3_000_000]
    return [*enumerate(texts), (None, "no id\nhere\n"), (5, texts[5]), (5, texts[5])]


def test_outputs_and_way_back(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA)
    got = restore(rearrange(docs)).collect()
    found = sorted((r.doc_id or -1, r.n, r.form, r.prefix_chars or 0, r.middle_chars or 0, r.output) for r in got)
    wanted = [(i or -1, _expected(i, t)) for i, t in rows]
    assert found == sorted((i, n, form, p or 0, m or 0, out) for i, (n, form, p, m, out) in wanted)
    assert all((r.prefix_chars is None) == (r.form == "plain") for r in got)
    assert sorted(r.restored for r in got) == sorted(t or "" for _, t in rows)


def test_shares_markers_and_empty_table(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\n<P>c").alias("text"))
    marks = ("<|pre|>", "<|suf|>", "<|mid|>")
    out = restore(rearrange(docs, rate=40, suffix_first=0, markers=marks), marks)
    forms = {r.form: r["count"] for r in out.groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and 700 < forms["psm"] < 900
    assert out.filter("restored <> 'a\nb\n<P>c'").count() == 0
    assert restore(rearrange(docs.limit(0))).collect() == []
    with pytest.raises(ValueError):
        rearrange(docs, markers=("<a>", "<a><b>", "<c>"))
