"""The stages of the corpus pipeline on real and odd rows, and line counts after removals."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loomwatch.llm.common import stored
from loomwatch.llm.line_dedup import count_lines, drop_common_lines, recount
from loomwatch.llm.ngram_join import ngram_join


@pytest.fixture(scope="module")
def results(spark, data_root):
    """What each stage makes of the documents, with some odd rows (made up) among them."""
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    shown = docs.filter("length(text) > 500").orderBy("doc_id").limit(1)
    odd = [shown, shown, shown.withColumn("doc_id", F.lit(None).cast("long")), shown.withColumn("text", F.lit(None).cast("string"))]
    for rows in odd:
        docs = docs.unionByName(rows)
    out = [stored(docs, "start")]
    for name, stage in corpus_pipeline.STAGES:
        out.append(stored(stage(spark, out[-1], folder), name.replace(" ", "-")))
    return out


def test_stages_return_documents_and_keep_their_promises(results):
    start, good, without_lines, single, mixed, packed = results
    assert all(df.columns == start.columns for df in (good, without_lines, single, mixed))
    assert 0 < good.count() < start.count()
    assert without_lines.count() == good.count()
    lines = Counter()
    for r in without_lines.collect():
        lines.update({x.strip(" \t\n\r\x0b\x0c").lower() for x in (r.text or "").split("\n")} - {""})
    assert max(lines.values()) < 10
    groups = ngram_join(single.withColumn("doc_id", F.monotonically_increasing_id()))
    assert groups.select("component_id").distinct().count() == single.count()
    assert single.count() < without_lines.count()
    sources = {r.source for r in single.select("source").distinct().collect()}
    assert {r.source for r in mixed.select("source").distinct().collect()} == sources
    sizes = packed.groupBy("length").count().collect()
    assert all(r.length & (r.length - 1) == 0 and r.length <= 2048 for r in sizes)


def test_line_counts_after_removals_equal_a_fresh_run(spark):
    rng = random.Random(4)
    pool = ["Share this", " share THIS ", "Read more", "\tfooter", "", "  "] + [f"line {i}" for i in range(40)]
    rows = [(i, None if i % 17 == 0 else "\n".join(rng.choices(pool, k=rng.randint(0, 12)))) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    gone, rest = docs.filter("doc_id % 3 = 0"), docs.filter("doc_id % 3 <> 0")
    counts = recount(count_lines(docs), removed=gone)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_common_lines(rest, counts).collect()}
    assert got == {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_common_lines(rest).collect()}

    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m.group().lower(), line.strip(" \t\n\r\x0b\x0c"))

    kept = {i: (t or "").split("\n") for i, t in rows if i % 3}
    held = Counter(k for lines in kept.values() for k in {key(x) for x in lines} if k)
    want = {i: [x for x in lines if held[key(x)] < 10] for i, lines in kept.items()}
    assert got == {i: ("\n".join(want[i]), len(lines), len(lines) - len(want[i])) for i, lines in kept.items()}
