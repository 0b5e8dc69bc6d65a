"""Corpus operators on small made-up rows, against plain Python versions.

The texts, tokens and card-like numbers here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomwatch.llm import fingerprints, language, line_dedup, linking, mixing, ngram_join, packing, paragraph_dedup, quality, secret_scan, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n long, size string, kept string"


def _prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = _prose(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    passage = " ".join(_prose(2, 60)) + "."
    return {
        1: " ".join(base), 2: " ".join(near), 3: " ".join(base).upper(), 4: None, 5: "", 6: " \t\n ", 7: "Four words are here",
        8: "four words are HERE", 9: " ".join(_prose(3, 40)) + ".\n" + passage + "\n" + " ".join(_prose(4, 50)), 10: passage + "\nend",
        11: "again " * 5000, 12: "été́ ÇA ß 漢字 \x1c x's <|endoftext|>", 13: "\n\na\n\n", 14: " ".join(_prose(5, 30_000)),
        **{k: f"Shared  line \nown line {k}\n\tshared  LINE" for k in range(20, 31)},
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 1, "x", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text: str | None) -> set:
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def _components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set size and component of each text, from comparing all pairs."""
    sets = {i: _shingles(t) for i, t in texts.items()}
    root = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(s), root[i]) for i, s in sets.items()}


def test_ngram_join_equals_all_pairs(docs, texts, empty):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_join(docs).collect()}
    assert found == _components(texts)
    assert found[2][1] == 1 and found[8][1] == 7
    assert ngram_join.ngram_join(empty).count() == 0


def test_ngram_join_of_copies_near_the_threshold(spark):
    """Copies with up to seven edits, some of them edited further from one another."""
    rng = random.Random(8)
    copies = [_prose(9, 150)]
    for k in range(240):
        words = list(copies[0] if k % 3 else rng.choice(copies))
        for _ in range(rng.randint(1, 7)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
        copies.append(words[: len(words) - rng.choice([0, 0, 0, 12])])
    rng.shuffle(copies)
    texts = {i: " ".join(words) for i, words in enumerate(copies)}
    expected = _components(texts)
    assert 10 < len({c for _, c in expected.values()}) < 200
    found = ngram_join.ngram_join(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected


def test_ngram_join_of_copies_without_their_original(spark):
    """Copies in two lengths, all edited: each length is a group of its own."""
    rng = random.Random(21)
    original = _prose(22, 150)
    texts = {}
    for i in range(200):
        words = original[: 90 if i % 3 == 0 else 150]
        for _ in range(rng.randint(2, 5)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(40)}"
        texts[i] = " ".join(words)
    expected = _components(texts)
    assert 10 < len({c for _, c in expected.values()}) < 190
    found = ngram_join.ngram_join(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == expected


def test_one_row_of_each_component_stays(spark):
    """Also among rows that have no id or share one."""
    a, b, c, d = (" ".join(_prose(40 + k, 60)) for k in range(4))
    rows = [(None, a), (None, b), (7, a), (5, a + " end"), (9, c), (9, c), (9, d), (None, b), (None, None), (3, "")]
    found = ngram_join.first_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert Counter(map(tuple, found)) == Counter([(5, a + " end"), (None, b), (9, c), (9, d), (None, None), (3, "")])


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 60)], "a long, b long")
    found = {r.node: r.component for r in linking.components(edges).collect()}
    assert found == {**{k: 1 for k in range(2, 41)}, 60: 50}


def test_packing_round_trip(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack(docs, path).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert all(r.length <= 2048 and r.length & (r.length - 1) == 0 for r in own)
        ids = struct.unpack(f"<{own[0].doc_tokens}I", b"".join(r.ids for r in own))
        assert list(ids) == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert packing.pack(empty, path).count() == 0


def test_common_lines_go(docs, texts, empty):
    found = {r.doc_id: r for r in line_dedup.drop_common_lines(docs).collect()}
    assert all(found[k].text == f"own line {k}" and found[k].n_dropped == 2 for k in range(20, 31))
    assert all(found[i].text == (t or "") and found[i].n_lines == (t or "").count("\n") + 1 for i, t in texts.items() if i < 20)
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_line_counts_are_reversible(docs):
    counts = line_dedup.count_lines(docs)
    gone = docs.filter("doc_id >= 25")
    left = line_dedup.recount(counts, removed=gone).collect()
    assert sorted(left) == sorted(line_dedup.count_lines(docs.filter("doc_id < 25")).collect())


def test_cuckoo_filter_holds_and_forgets():
    keys = np.random.default_rng(1).integers(-(2**62), 2**62, 5000)
    own = line_dedup.CuckooFilter.of(keys)
    assert own.holds(keys).all()
    revised = line_dedup.revise(own.slots.tobytes(), keys[:2500], [])
    own = line_dedup.CuckooFilter(np.frombuffer(revised, np.uint32).reshape(-1, 4))
    assert own.holds(keys[2500:]).all() and own.holds(keys[:2500]).sum() <= 1


def test_quality_counts(docs, texts, empty):
    found = {r.doc_id: r for r in quality.judge(docs, quality.NO_MODEL).collect()}
    for i, text in texts.items():
        words, lines = WORD.findall(text or ""), (text or "").split("\n")
        grams = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        inside = {k + j for k in range(len(words) - 7) if grams[tuple(words[k : k + 8])] > 1 for j in range(8)}
        repeats = sum(bool(WORD.search(x)) and x in lines[:k] for k, x in enumerate(lines))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), repeats, len(inside))
        assert r.kept == (not r.base_failed) == (len(words) >= 20 and 100 * len(inside) <= 30 * len(words))
    assert quality.judge(empty, quality.NO_MODEL).count() == 0


def test_viterbi_equals_enumeration():
    rng = random.Random(5)
    for _ in range(50):
        odds, bonus = [rng.uniform(-2, 2) for _ in range(6)], rng.uniform(0, 1)

        def score(y):
            return sum(o for o, on in zip(odds, y) if on) + bonus * sum(a == b for a, b in zip(y, y[1:]))

        best = max(itertools.product([True, False], repeat=6), key=score)
        assert quality.Chain(np.zeros(1), bonus).decode(odds) == list(best)


def test_quality_model_separates_held_out(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.labelled_documents(docs, labels)
    model = quality.fit(rows.filter("doc_id % 3 > 0"))
    judged = quality.judge(rows.filter("doc_id % 3 = 0"), model).filter("not base_failed").collect()
    assert sum(r.kept == bool(r.quality) for r in judged) >= 0.97 * len(judged)


def test_language_of_held_out_documents(spark, data_root, docs, empty):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    filters = language.fit(rows.filter("doc_id % 3 > 0"))
    found = language.identify(rows.filter("doc_id % 3 = 0"), filters).join(rows.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.98 * len(found)
    odd = {r.doc_id: r for r in language.identify(docs, filters).collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (4, 5, 6))
    assert language.identify(empty, filters).count() == 0


def test_repeated_paragraph_is_found_once(docs, texts, empty):
    rows = [r for r in paragraph_dedup.repeated_paragraphs(docs).collect() if r.doc_id in (9, 10)]
    assert {r.doc_id for r in rows} == {9, 10}
    assert all(r.removed == (r.doc_id == 10) for r in rows)
    assert all(texts[r.doc_id][r.start : r.start + r.length].strip() in texts[10] for r in rows)
    assert paragraph_dedup.repeated_paragraphs(empty).count() == 0


@pytest.mark.parametrize("mark", [".", "!", ""])
def test_passages_inside_lines_are_found_whole(spark, mark):
    """Made-up passages of 51 words, each in the middle of two otherwise different lines."""
    texts, passages = {}, {}
    for k in range(40):
        words = _prose(1000 + k, 51)
        passages[k] = " ".join(w + mark * (i % 9 == 8) for i, w in enumerate(words))
        for copy in (0, 1):
            around = [" ".join(_prose(2000 + 4 * k + 2 * copy + side, 70)) for side in (0, 1)]
            texts[2 * k + copy] = f"é first line\n{around[0]} {passages[k]} {around[1]}"
    rows = paragraph_dedup.repeated_paragraphs(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    found = {r.doc_id: (texts[r.doc_id][r.start : r.start + r.length], r.n_words, r.copies, r.removed) for r in rows}
    assert len(rows) == len(texts)
    assert found == {i: (passages[i // 2], 51, 2, i % 2 == 1) for i in texts}


def test_passages_of_several_origins_and_endless_words(spark):
    """Made-up lines: one that joins passages of two others, and one word over and over."""
    one, two = " ".join(_prose(31, 30)), " ".join(_prose(32, 30))
    texts = {1: f"{one} {' '.join(_prose(33, 60))}", 2: f"{' '.join(_prose(34, 60))} {two}", 3: f"{two} {one}", 4: "again " * 500}
    rows = paragraph_dedup.repeated_paragraphs(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    found = {(r.doc_id, texts[r.doc_id][r.start : r.start + r.length], r.removed) for r in rows if r.doc_id < 4}
    assert found == {(1, one, False), (3, one, True), (2, two, False), (3, two, True)}
    assert {(r.n_words, r.removed) for r in rows if r.doc_id == 4} == {(20, False), (480, True)}


def test_fingerprint_likeness(docs, texts, empty):
    found = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert found[5].fingerprint == found[4].fingerprint == ""
    pair = docs.sparkSession.createDataFrame([(found[1].bins, found[2].bins), (found[1].bins, found[14].bins)], "a array<tinyint>, b array<tinyint>")
    near, far = [r[0] for r in pair.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert near > 0.85 and far < 0.15
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_next_document_wraps_around(spark):
    rows = spark.range(1, 9001).select((F.col("id") * 7).alias("doc_id"))
    found = fingerprints.with_next(rows, "doc_id", ["doc_id"]).collect()
    assert len(found) == 9000 and all(r.next_doc_id == (r.doc_id + 7 if r.doc_id < 63000 else 7) for r in found)


def test_mix_meets_targets(docs, texts, empty):
    rows = mixing.mix(docs).collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= mixing.BLOCK * 2
    cut = mixing.mix(docs).select("taken", mixing.n_words().alias("n"), mixing.mixed_text().alias("text"))
    assert all(r.taken == r.words for r in cut.select("taken", mixing.n_words().alias("words")).collect())
    assert mixing.mix(empty).count() == 0


def test_mix_divides_large_sources_further(spark, monkeypatch):
    """More documents than the least number of slots allows for, a third of them without id."""
    monkeypatch.setattr(mixing, "SLOTS", 2)
    monkeypatch.setattr(mixing, "SHARD_DOCUMENTS", 20)
    rows = [(None if i % 3 == 0 else i, "word " * (1 + i % 50), f"s{i % 2}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mixing.slots_for(900) == 64
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == 900 and all(0 <= r.taken <= 2 * r.size for r in mixed)
    for source in ("s0", "s1"):
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].target


def test_apportionment_gives_seats_to_highest_quotients(spark):
    votes = {"a": 5300.0, "b": 2400.0, "c": 2300.0, "d": 10.0}
    seats = Counter()
    for _ in range(17):
        seats[max(votes, key=lambda k: (votes[k] / (seats[k] + 0.5), -ord(k)))] += 1
    rows = spark.createDataFrame([(k, v, 17) for k, v in votes.items()], "k string, v double, seats long")
    assert {r.k: r.quota for r in mixing.apportion(rows, [], ["k"], "v", "seats").collect()} == {k: seats[k] for k in votes}


def test_archives_round_trip(spark):
    body = "<p>same\r\n\r\nWARC/1.1\r\n</p>" * 9
    pages = [(3, "http://b.example.org/x", body), (1, "https://www.a.example.org/", body), (2, None, None), (4, "http://[bad", "é"), (5, "http://b.example.org/x", "é")]
    rows = warc.capture_history(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows} == {
        i: (len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), "revisit" if i == 3 else "response", 1 if i == 3 else None)
        for i, _, h in pages
    }
    keys = [(r.url_key, r.captured, r.page_id) for r in rows]
    assert keys == sorted(keys)


def test_loser_tree_merges_any_runs():
    rng = random.Random(3)
    for n in range(7):
        runs = [sorted(rng.choices(range(50), k=rng.randint(0, 9))) for _ in range(n)]
        assert list(warc.LoserTree(runs)) == sorted(itertools.chain(*runs))


def test_secret_candidates_have_context(spark):
    text = 'set token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" now 4111111111111111'
    docs = spark.createDataFrame([(1, text), (2, None), (3, "nothing here")], "doc_id long, text string")
    first, second = sorted(secret_scan.candidates(docs).collect(), key=lambda r: r.word)
    assert (first.candidate, first.before, first.after) == ("0a1b2c3d4e5f60718293a4b5c6d7e8f901234567", 'set token = "', "now")
    assert second.candidate == "4111111111111111"


@pytest.mark.parametrize("text, before, candidate", [
    ("api_key=0a1b2c3d4e5f60718293", "api_key=", "0a1b2c3d4e5f60718293"),
    ("AWS_SECRET_ACCESS_KEY=wJa1rXUtnFEMIK7MDENGbPx\n", "AWS_SECRET_ACCESS_KEY=", "wJa1rXUtnFEMIK7MDENGbPx"),
    ("https://example.org/in?token=0a1b2c3d4e5f60718293&x=1", "https://example.org/in?token=", "0a1b2c3d4e5f60718293"),
    ("key=MGExYjJjM2Q0ZTVmNjA3MQ==", "key=", "MGExYjJjM2Q0ZTVmNjA3MQ=="),
])
def test_secrets_after_an_equals_sign(spark, text, before, candidate):
    """Made-up credentials in settings files and addresses."""
    found = secret_scan.candidates(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r.before, r.candidate) for r in found] == [(before, candidate)]


def test_every_secret_of_a_word_is_a_candidate(spark):
    """A made-up credential behind a digest in the same word."""
    code, token = hashlib.sha1(b"id").hexdigest(), hashlib.sha1(b"token").hexdigest()
    docs = spark.createDataFrame([(1, f'see {{"id":"{code}","token":"{token}"}} end')], "doc_id long, text string")
    found = [(r.word, r.candidate, r.before, r.after) for r in secret_scan.candidates(docs).collect()]
    assert sorted(found, key=lambda r: r[1] == token) == [(1, code, 'see {"id":"', '","token":"'), (1, token, '","token":"', "end")]


def test_forest_drops_false_findings(spark):
    rows = []
    for k in range(60):
        code = hashlib.sha1(str(k).encode()).hexdigest()
        rows += [(k, 0, code, None, 'token = "', "x", 1.0), (k, 1, code, None, "in commit ", "x", 0.0), (k, 2, "1234567890123456", None, "card ", "x", 0.0)]
    labelled = spark.createDataFrame(rows, "doc_id long, word long, candidate string, path string, before string, after string, label double")
    model = secret_scan.fit(labelled)
    code = hashlib.sha1(b"new").hexdigest()
    docs = spark.createDataFrame([(1, f'my token = "{code}" x'), (2, f"see commit {code} x")], "doc_id long, text string")
    assert {r.doc_id: r.secret for r in secret_scan.scan(docs, model).collect()} == {1: True, 2: False}
