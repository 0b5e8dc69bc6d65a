"""Find phrases whose words stand together more often than chance has it.

Phrase counts live in weighted acyclic automata: paths are word sequences that
share their beginnings, and a path's weight is its number of occurrences.  Each
shard of texts sorts its word sequences into such automata, one per range of
beginnings.  The automata of a range are then united level by level, which adds
the weights of equal paths.  Phrases that occur often enough are read off the
result, and composing their parts with the automata gives the parts' counts.

A range is chosen by the first two words, so that even the continuations of a
very common word are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwatch.llm import shingles
from loomwatch.llm.common import documents, small, stored

#: Words of the longest phrase, least occurrences of a phrase, and phrases reported per language.
LONGEST, LEAST, FIRST = 3, 10, 2000
#: Percent of its occurrences that a phrase must have inside a longer one to be dropped.
INSIDE = 50
#: Bytes of text whose sequences one shard sorts, and per range of beginnings.
SHARD, RANGE = 4 << 20, 8 << 20
#: Bytes of automata gathered before they are united with those counted so far.
GATHERED = 32 << 20
#: Language of texts without one.
UNKNOWN = "und"

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[[*b".,;:!?", *range(0x0A, 0x0E)]] = 0x0A  # the end of a piece

Level = tuple[np.ndarray, np.ndarray, np.ndarray]  # of each path: its beginning, its last word, its weight


def _united(levels: list[Level], words: int, roots: int) -> list[Level]:
    """Run equal paths together and add their weights.

    ``levels`` holds the paths of one word, of two words and so on, each with
    the number of the path it continues (a root on the first level).
    """
    out, state = [], np.arange(roots)
    for begin, word, weight in levels:
        keys, state = np.unique(state[begin] * words + word, return_inverse=True)
        out.append((keys // words, keys % words, np.bincount(state, weight, len(keys)).astype(np.int64)))
    return out


def _range_of(ranges: int, first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
    """The range of sequences that begin with words of these hashes."""
    code = first if second is None else shingles.mix(first * np.uint64(31) + second)
    return (code % np.uint64(ranges)).astype(np.int64)


def _hashes(words: pa.Array) -> np.ndarray:
    data, at = shingles.buffers(words)
    return shingles.word_hashes(data[at[0] : at[-1]], at[:-1] - at[0], at[1:] - at[0], shingles.EXACT)


def _numbered(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words in order, and the number of each given word."""
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return coded.dictionary.take(pa.array(order)), rank[coded.indices.to_numpy()]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of a batch, the text of each, and whether it goes on with the next word."""
    data = _PLAIN[data]
    begin, end, first = shingles.word_bounds(data, offsets)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    piece = np.cumsum(data == 0x0A)[begin] if len(begin) else begin
    goes_on = np.zeros(len(begin), bool)
    goes_on[:-1] = (piece[1:] == piece[:-1]) & (text[1:] == text[:-1])
    at = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int32)
    solid = np.ascontiguousarray(data[~shingles.SPACE[data]])
    return pa.BinaryArray.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(at), pa.py_buffer(solid)]), text, goes_on


def _shard(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, ranges: int, longest: int) -> tuple[pa.Array, list[Level]]:
    """The automata of a batch of texts: root ``lang * ranges + range`` has the sequences of that range."""
    words, text, goes_on = _words(data, offsets)
    names, code = _numbered(words)
    hashes, lang = _hashes(names), langs[text] * ranges
    start = np.flatnonzero(goes_on)  # of every sequence of two words or more
    root = np.concatenate([lang + _range_of(ranges, hashes[code]), lang[start] + _range_of(ranges, hashes[code[start]], hashes[code[start + 1]])])
    # Words count where they are looked up alone; before a second word they only lead on.
    levels = [(root, np.concatenate([code, code[start]]), np.repeat([1, 0], [len(code), len(start)]))]
    path = np.arange(len(code), len(root))
    for size in range(2, longest + 1):
        levels.append((path, code[start + size - 1], np.ones(len(start), np.int64)))
        more = np.flatnonzero(goes_on[start + size - 1])
        path, start = more, start[more]
    return names, _united(levels, max(len(names), 1), int(root.max(initial=-1)) + 1)


def _columns(longest: int) -> str:
    return ", ".join(f"words_{k} binary, weights_{k} binary, branches_{k} binary" for k in range(1, longest + 1))


def _written(names: pa.Array, levels: list[Level]) -> tuple[np.ndarray, list[pa.Array]]:
    """Roots with paths, and for each its levels: words, weights and how many paths continue each path."""
    names = pc.binary_join_element_wise(names, pa.scalar(b"\n", pa.binary()), pa.scalar(b"", pa.binary()))
    roots, out = np.unique(levels[0][0]), []
    root = levels[0][0]
    for k, (begin, word, weight) in enumerate(levels):
        root = root if k == 0 else root[begin]
        at = np.searchsorted(root, np.append(roots, np.iinfo(np.int64).max))
        onward = levels[k + 1][0] if k + 1 < len(levels) else np.zeros(0, np.int64)
        data, spelled = shingles.buffers(names.take(pa.array(word)))
        out += [_blobs(data, spelled[at]), _blobs(weight, at), _blobs(np.bincount(onward, minlength=len(word)).astype(np.int32), at)]
    return roots, out


def _blobs(values: np.ndarray, at: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer((at * values.itemsize).astype(np.int32))
    return pa.BinaryArray.from_buffers(pa.binary(), len(at) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def _read(batch: pa.RecordBatch | pa.Table, longest: int) -> tuple[pa.Array, list[Level]]:
    """The words and levels of all automata in ``batch``; the first level begins at the row's number."""
    spelled, levels, begin = [], [], None
    for k in range(1, longest + 1):
        column = [batch.column(f"{name}_{k}").to_pylist() for name in ("words", "weights", "branches")]
        data = np.frombuffer(b"".join(column[0]), np.uint8)
        ends = np.flatnonzero(data == 0x0A)
        at = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
        spelled.append(pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(at), pa.py_buffer(data[data != 0x0A])]))
        if begin is None:
            begin = np.repeat(np.arange(len(batch)), [len(w) // 8 for w in column[1]])
        levels.append((begin, np.frombuffer(b"".join(column[1]), np.int64)))
        begin = np.repeat(np.arange(len(begin)), np.frombuffer(b"".join(column[2]), np.int32))
    names, code = _numbered(pa.concat_arrays(spelled))
    cuts = np.cumsum([len(s) for s in spelled])[:-1]
    return names, [(b, c, w) for (b, w), c in zip(levels, np.split(code, cuts))]


def _frequent(levels: list[Level], least: int) -> list[Level]:
    """Without paths of a lower weight, but for words that only lead on."""
    keep = [np.flatnonzero(w >= least) for _, _, w in levels[1:]]
    lead = np.zeros(len(levels[0][0]), bool)
    if keep:
        lead[levels[1][0][keep[0]]] = True
    keep.insert(0, np.flatnonzero(lead | (levels[0][2] >= least)))
    out, number = [], None
    for (begin, word, weight), own in zip(levels, keep):
        out.append((begin[own] if number is None else number[begin[own]], word[own], weight[own]))
        number = np.zeros(len(begin), np.int64)
        number[own] = np.arange(len(own))
    return out


def count_phrases(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """Automata with the counts of all word sequences that occur ``least`` times or more.

    One row per language and range, with ``occurrences``, the range's words of
    any count.  Sequences do not cross the marks ``.,;:!?`` or line ends; A-Z
    count as a-z.  A null text has no words, a null language is ``und``, and
    repeated rows count each.
    """
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN))
    rows = docs.select(lang.alias("lang"), F.col(text_column).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // RANGE

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = shingles.buffers(batch.column(1))
            for i, j in shingles.slices(at, SHARD):
                langs = batch.column(0).slice(i, j - i).dictionary_encode()
                own = _shard(data[at[i] : at[j]], at[i : j + 1] - at[i], langs.indices.to_numpy().astype(np.int64), ranges, longest)
                roots, columns = _written(*own)
                names = langs.dictionary.take(pa.array(roots // ranges))
                columns = [names, pa.array(roots % ranges), pa.array(np.full(len(roots), ranges)), *columns]
                for k in range(0, len(roots), 1000):
                    yield pa.RecordBatch.from_arrays([c.slice(k, 1000) for c in columns], columns_of)

    schema = f"lang string, range long, ranges long, {_columns(longest)}"
    columns_of = [part.split()[0] for part in schema.split(", ")]

    def unite(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def together() -> tuple[pa.Array, list[Level]]:
            names, levels = _read(pa.Table.from_batches(held), longest)
            levels[0] = (np.zeros_like(levels[0][0]), *levels[0][1:])  # one root for all
            return names, _united(levels, max(len(names), 1), 1)

        held, gathered = [], 0
        for batch in batches:
            held.append(batch.select(columns_of[3:]))
            gathered += batch.nbytes
            if gathered > GATHERED:
                held = [pa.RecordBatch.from_arrays(_written(*together())[1], columns_of[3:])]
                gathered = held[0].nbytes // 2  # more is gathered as the union grows
        names, levels = together()
        occurrences = int(levels[0][2].sum())
        columns = _written(names, _frequent(levels, least))[1]
        if not len(columns[0]):
            columns = [pa.array([b""], pa.binary())] * len(columns)
        yield pa.RecordBatch.from_arrays([*(pa.array([k.as_py()], k.type) for k in key), pa.array([occurrences]), *columns], [*columns_of[:3], "occurrences", *columns_of[3:]])

    united = schema.replace("ranges long", "ranges long, occurrences long")
    return rows.mapInArrow(shards, schema).groupBy("lang", "range", "ranges").applyInArrow(unite, united)


def phrases(counts: DataFrame, longest: int = LONGEST) -> DataFrame:
    """The phrases of two words or more in the automata: ``lang``, ``phrase``, ``count``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                names, levels = _read(row, longest)
                spelled = names.take(pa.array(levels[0][1]))
                for begin, word, weight in levels[1:]:
                    spelled = pc.binary_join_element_wise(spelled.take(pa.array(begin)), names.take(pa.array(word)), pa.scalar(b" ", pa.binary()))
                    lang = pa.array([row.column("lang")[0].as_py()] * len(word), pa.string())
                    yield pa.RecordBatch.from_arrays([lang, spelled.cast(pa.string()), pa.array(weight)], ["lang", "phrase", "count"])

    return counts.mapInArrow(read, "lang string, phrase string, count long")


def look_up(counts: DataFrame, parts: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Compose ``parts`` (``lang``, ``part``) with the automata: adds ``count`` to those found in them."""
    ranges = counts.agg(F.max("ranges")).first()[0] or 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern(batch.column(1).cast(pa.binary()), b" ", max_splits=2)
            values, at = words.values, words.offsets.to_numpy()
            codes = np.append(_hashes(values), np.uint64(0))
            alone = np.diff(at) == 1
            of = np.where(alone, _range_of(ranges, codes[at[:-1]]), _range_of(ranges, codes[at[:-1]], codes[at[:-1] + 1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(of)], ["lang", "part", "range"])

    def compose(key: tuple[pa.Scalar, ...], automaton: pa.Table, parts: pa.Table) -> pa.Table:
        if not len(automaton) or not len(parts):
            return pa.table({"lang": pa.array([], pa.string()), "part": pa.array([], pa.string()), "count": pa.array([], pa.int64())})
        names, levels = _read(automaton, longest)
        asked = parts.column("part").combine_chunks()
        words = pc.split_pattern(asked.cast(pa.binary()), b" ")
        at = words.offsets.to_numpy()
        codes = pc.fill_null(pc.index_in(words.values, value_set=names), -1).to_numpy().astype(np.int64)
        state, found = np.zeros(len(asked), np.int64), np.full(len(asked), -1, np.int64)
        live = np.arange(len(asked))
        for k, (begin, word, weight) in enumerate(levels):
            keys = begin * len(names) + word
            code = codes[at[live] + k]
            wanted = state[live] * len(names) + code
            where = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            hit = (code >= 0) & (keys[where] == wanted) if len(keys) else np.zeros(len(live), bool)
            live, where = live[hit], where[hit]
            state[live] = where
            ended = at[live + 1] - at[live] == k + 1
            found[live[ended]] = weight[where[ended]]
            live = live[~ended]
        kept = np.flatnonzero(found > 0)
        return pa.table({"lang": parts.column("lang").take(kept), "part": asked.take(pa.array(kept)), "count": pa.array(found[kept])})

    placed = parts.select("lang", "part").mapInArrow(place, "lang string, part string, range long")
    pairs = counts.groupBy("lang", "range").cogroup(placed.groupBy("lang", "range"))
    return pairs.applyInArrow(compose, "lang string, part string, count long")


def _run(words: Column, start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", longest: int = LONGEST, least: int = LEAST, first: int = FIRST, inside: int = INSIDE) -> DataFrame:
    """Each language's ``first`` phrases by how firmly their words belong together.

    ``score`` is a million times a * a / (l * r), rounded down: ``a`` counts the
    phrase, ``l`` and ``r`` the two parts of the cut that scores lowest (of equal
    cuts the first).  A phrase of which ``inside`` percent of the occurrences lie
    in one longer phrase is left out.  ``n`` counts the language's words.
    """
    counts = stored(count_phrases(docs, lang_column, text_column, longest, least), "phrase-automata")
    found = stored(phrases(counts, longest), "phrases")
    words = F.split("phrase", " ")
    cut = F.col("k")
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
    cuts = cuts.withColumns({"left": _run(words, 1, cut), "right": _run(words, cut + 1, F.size(words) - cut)})
    parts = cuts.select("lang", F.explode(F.array("left", "right")).alias("part")).distinct()
    weights = small(stored(look_up(counts, parts, longest), "phrase-parts"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(weights.select("lang", F.col("part").alias(side), F.col("count").alias(name)), ["lang", side])
    # Products pass 64 bits, so they are decimals without a fraction.
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in ("count", "l", "r"))
    cuts = cuts.withColumns({"over": F.lit(1_000_000).cast("decimal(7,0)") * a * a, "under": l * r})
    cuts = cuts.withColumn("score", F.expr("over div under"))
    scored = cuts.groupBy("lang", "phrase", F.col("count").alias("a")).agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))

    n = F.size(words)
    starts = F.sequence(F.lit(1), n - 1)
    within = F.flatten(F.transform(starts, lambda i: F.transform(F.sequence(F.lit(2), F.least(n - 1, n + 1 - i)), lambda size: _run(words, i, size))))
    longer = found.filter(n > 2).select("lang", F.explode(F.filter(within, lambda p: F.size(F.split(p, " ")) < n)).alias("phrase"), "count")
    longer = longer.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))
    totals = F.broadcast(counts.groupBy("lang").agg(F.sum("occurrences").alias("n")))  # one row per language
    top = kept.withColumn("rank", place).filter(F.col("rank") <= first).join(totals, "lang")
    return top.select("lang", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of every language of the documents."""
    return collocations(documents(spark, data_dir))
