"""Connect similar texts without listing all pairs of a group.

Items that share a key are candidates.  A first round compares every item
with one leader per key only, which joins most of a group of near copies.  A second
round does so with the key's least edited item, its hub.  Items that are still
apart are then compared with each other, unless their differences from the hub
and the shingles that only they have rule out a link.  So each link either lies
within a component already or is compared itself, and a group of thousands of
near copies costs thousands of comparisons, not millions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomwatch.llm import shingles
from loomwatch.llm.common import small, stored

#: Two sets link if 100 * intersection >= SIMILAR * union.
SIMILAR = 80


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of ``edges`` (columns ``a``, ``b``).

    Edges are turned towards ever smaller neighbours, first from each node's
    larger neighbours, then from its smaller ones, until every edge points at
    its component's smallest node.  The number of passes grows with the
    logarithm of the nodes.  Returns ``node``, ``component``; smallest nodes
    themselves are left out.
    """
    edges = edges.filter("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    )
    edges = stored(edges.distinct(), "edges")
    while not _is_settled(edges):
        both = edges.union(edges.select("v", "u")).toDF("x", "y")
        least = both.groupBy("x").agg(F.least("x", F.min("y")).alias("m"))
        large = both.filter("y > x").join(least, "x").select(F.col("y").alias("u"), F.col("m").alias("v"))
        large = large.filter("u != v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        rest = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(rest.union(least).distinct(), "edges")
    return edges.toDF("node", "component")


def _is_settled(edges: DataFrame) -> bool:
    """Whether each node has one edge at most and none leads on."""
    ends = edges.select("u", F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        edges.select("v", F.lit(0), F.lit(1))
    )
    ends = ends.groupBy("u").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return ends.filter("out > 1 or out + into > 1").isEmpty()


def link_similar(items: DataFrame, texts: DataFrame, least_agreeing: int) -> DataFrame:
    """Components of texts whose shingle sets are at least 80 % alike.

    ``items``: ``id``, ``n`` (set size), ``keys`` (array of candidate keys)
    and, unless ``least_agreeing`` is 0, ``lead`` (array of the set's first
    shingles by order).  ``texts``: ``id``, ``text``; may hold more ids, and ids
    repeatedly.  Pairs that agree in fewer than ``least_agreeing`` orders are
    not compared.
    Returns ``node``, ``component`` as :func:`components` does.
    """
    rows = items.select(F.explode("keys").alias("key"), "id", "n")
    common = rows.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    common = common.filter("first < last").drop("last")
    hits = stored(rows.join(common, "key").distinct(), "hits")
    ids = small(stored(hits.select("id").distinct(), "ids"))
    leads = items.select("id", "lead").join(ids, "id", "left_semi") if least_agreeing else None
    texts = stored(texts.join(ids, "id", "left_semi").dropDuplicates(["id"]), "texts")

    pairs = hits.filter("id != first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    near = stored(_verified(pairs.distinct(), leads, texts, least_agreeing), "links")
    found = components(near)

    placed = hits.join(found, hits.id == found.node, "left").select(
        F.explode(F.transform(_bands(F.col("n")), lambda band: F.xxhash64("key", band))).alias("key"),
        "id", "n", "first", F.coalesce("component", "id").alias("part"),
    )
    placed = stored(placed, "placed")
    parts = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.min("n").alias("least"))
    apart = _able(placed.join(parts.filter("low < high").drop("low", "high"), "key"), texts).filter("id != first")

    hubs = apart.groupBy("key", "part").agg(
        F.count("*").alias("size"), F.min(F.struct(F.col("own") / F.col("n"), "id", "n")).alias("hub")
    )
    hubs = hubs.groupBy("key").agg(F.max(F.struct("size", "part", "hub")).getField("hub").alias("hub"))
    apart = apart.join(hubs.select("key", F.col("hub.id").alias("hub"), F.col("hub.n").alias("hub_n")), "key")
    apart = stored(apart.filter("id != hub").select("hub", "hub_n", "id", "n", "own").distinct(), "hubs")
    measured = stored(_measured(apart.select("hub", "id").toDF("a", "b"), texts), "measured")
    near = measured.filter("similar").select("a", "b")
    found = stored(components(found.toDF("a", "b").union(near)), "found")

    late = stored(_verified(_still_apart(apart, measured, found, texts), leads, texts, least_agreeing), "links")
    if late.isEmpty():
        return found
    return components(found.toDF("a", "b").union(late))


def _bands(n: Column) -> Column:
    """Two size bands, of which similar sets have at least one in common.

    Their sizes differ by a quarter at most, which is less than a band's width.
    A group whose texts come in several lengths so gets a hub for each.
    """
    band = F.floor(F.log(1.26, n))
    return F.array(band, band + 1)


def _able(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Rows whose text can still be similar to another one of its key.

    A link needs 4/9 of both sizes in common.  Shingles that no other text of
    ``rows`` has (counted in ``own``) cannot be common, so a text with many of
    its own, such as a heavily edited copy, is out without being compared to
    the whole group.
    """
    grams = texts.join(rows.select("id").distinct(), "id", "left_semi").select("id", "text")
    grams = grams.mapInArrow(_each_shingle, "id long, gram long")
    own = grams.groupBy("gram").agg(F.min("id").alias("one"), F.max("id").alias("other")).filter("one = other")
    own = own.groupBy("one").agg(F.count("*").alias("own"))
    partner = F.greatest(F.col("least"), F.col("n") * SIMILAR / 100)
    rows = rows.join(own, rows.id == own.one, "left").withColumn("own", F.coalesce("own", F.lit(0)))
    shared = F.col("n") - F.col("own")
    return stored(rows.filter((100 + SIMILAR) * shared >= SIMILAR * (F.col("n") + partner)).drop("one", "least"), "able")


def _still_apart(rows: DataFrame, measured: DataFrame, found: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of a hub that are in different components and may yet be similar.

    Items of one key have the same hub, and most keys of a large group share
    theirs, so pairing by hub meets a pair less often than pairing by key.
    A hub's core is the set of shingles that more than half of its items have,
    and D(x) the shingles in which x differs from it.  Then a and b differ in
    |D(a)| + |D(b)| - 2 |D(a) & D(b)| shingles, and similar sets differ in
    at most a ninth of both sizes.  ``excess`` is what |D(x)| has above a ninth
    of x's own size, scaled to whole numbers.

    Where two excesses add up to nothing, the pair is similar, and so is each of
    the two to the item of least excess: comparing all with that one links them.
    Every other link needs an edit in common.  All edits are listed in one
    order.  What a and b list before their first common one is in only one of
    them, so these places add up to no more than the difference allowed, and what
    is left of the shorter list must be enough for a link.  So copies edited in
    different places never meet.
    """
    rows = rows.join(found, rows.id == found.node, "left").withColumn("part", F.coalesce("component", "id"))
    rows = stored(rows.select("hub", "id", "n", "own", "part"), "apart")
    groups = rows.groupBy("hub").agg(F.count("*").alias("size"), F.min("part").alias("low"), F.max("part").alias("high"))
    groups = stored(groups.filter("low < high").select("hub", "size"), "hub-sizes")
    rows = rows.join(groups.select("hub"), "hub").join(texts.select("id", "text"), "id")

    grams = rows.select("hub", "text").mapInArrow(_each_shingle, "hub long, gram long")
    grams = grams.groupBy("hub", "gram").agg(F.count("*").alias("holders")).filter("holders > 1")
    core = grams.join(groups, "hub").filter("2 * holders > size").groupBy("hub").agg(F.collect_list("gram").alias("core"))
    rows = rows.join(core, "hub", "left").select("hub", "id", "n", "own", "part", "text", "core")
    rows = rows.mapInArrow(_edits, "hub long, id long, n long, own long, part long, differ long, edits array<long>")
    excess = (100 + SIMILAR) * F.col("differ") - (100 - SIMILAR) * F.col("n")
    rows = stored(rows.withColumn("excess", excess), "edits")

    closest = rows.groupBy("hub").agg(F.min(F.struct("excess", "id", "part")).alias("m"))
    near = rows.join(closest, "hub").filter("excess + m.excess <= 0 and part != m.part")
    near = near.select(F.col("m.id").alias("a"), F.col("id").alias("b"))

    rows = rows.select("*", F.posexplode("edits").alias("at", "edit")).drop("edits")
    # The earlier place is the left one's: at most half of the sum, which is a quarter of either size.
    left, right = rows.filter("8 * at <= n").alias("l"), rows.alias("r")
    sizes = F.col("l.n") + F.col("r.n")
    shared = F.least(F.col("l.n") - F.col("l.own"), F.col("r.n") - F.col("r.own"))
    remaining = F.least(
        F.col("l.differ") - F.greatest("l.at", "l.own"), F.col("r.differ") - F.greatest("r.at", "r.own")
    )
    met = left.join(
        right,
        (F.col("l.hub") == F.col("r.hub"))
        & (F.col("l.edit") == F.col("r.edit"))
        & (F.col("l.part") != F.col("r.part"))
        & (F.col("l.at") <= F.col("r.at"))
        & ((100 + SIMILAR) * (F.col("l.at") + F.col("r.at")) <= (100 - SIMILAR) * sizes)
        & (2 * (100 + SIMILAR) * remaining >= F.col("l.excess") + F.col("r.excess"))
        & ((100 + SIMILAR) * shared >= SIMILAR * sizes),
    ).select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
    return near.union(met).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many shingles each text differs from its core, and the first of them.

    Those that only the text has come first, each kind by hash.  Places beyond
    a quarter of the text's size cannot hold a link's first common edit.
    """
    for batch in batches:
        differ, edits = [], []
        for own, core in zip(_sets(batch.column("text")), batch.column("core")):
            core = np.sort(np.array(core.as_py() or [], np.int64).view(np.uint64))
            both = np.concatenate([np.setdiff1d(own, core, True), np.setdiff1d(core, own, True)])
            differ.append(len(both))
            edits.append(both[: len(own) // 4 + 1].view(np.int64))
        kept = ["hub", "id", "n", "own", "part"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in kept), pa.array(differ, pa.int64()), pa.array(edits, pa.list_(pa.int64()))],
            [*kept, "differ", "edits"],
        )


def _each_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, at = shingles.buffers(batch.column(1))
        for i, j in shingles.slices(at):
            grams, ptr = shingles.shingle_sets(data[at[i] : at[j]], at[i : j + 1] - at[i])
            ids = batch.column(0).slice(i, j - i).take(pa.array(np.repeat(np.arange(j - i), np.diff(ptr))))
            yield pa.RecordBatch.from_arrays([ids, pa.array(grams.view(np.int64))], ["id", "gram"])


def _verified(pairs: DataFrame, leads: DataFrame | None, texts: DataFrame, least_agreeing: int) -> DataFrame:
    """The pairs (``a``, ``b``) that are similar by their exact shingle sets."""
    if leads is not None:
        agreeing = F.size(F.filter(F.zip_with("lead_a", "lead_b", lambda x, y: x == y), lambda x: x))
        pairs = pairs.join(leads.toDF("b", "lead_b"), "b").join(leads.toDF("a", "lead_a"), "a")
        pairs = pairs.filter(agreeing >= least_agreeing).select("a", "b")
    return _measured(pairs, texts).filter("similar").select("a", "b")


def _measured(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """For each pair the number of common shingles, and whether its sets are similar."""
    pairs = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_compare, "a long, b long, common long, similar boolean")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left = batch.column(0).to_numpy(zero_copy_only=False)
        _, first, which = np.unique(left, return_index=True, return_inverse=True)
        groups = _sets(batch.column(2).take(pa.array(first)))
        common, total = np.zeros((2, len(batch)), np.int64)
        for i, (own, g) in enumerate(zip(_sets(batch.column(3)), which.tolist())):
            common[i] = len(np.intersect1d(own, groups[g], assume_unique=True))
            total[i] = len(own) + len(groups[g])
        similar = (common > 0) & (100 * common >= SIMILAR * (total - common))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(common), pa.array(similar)], ["a", "b", "common", "similar"]
        )


def _sets(column: pa.Array) -> list[np.ndarray]:
    data, at = shingles.buffers(column)
    out = []
    for i, j in shingles.slices(at):
        grams, ptr = shingles.shingle_sets(data[at[i] : at[j]], at[i : j + 1] - at[i])
        out += np.split(grams, ptr[1:-1])
    return out
