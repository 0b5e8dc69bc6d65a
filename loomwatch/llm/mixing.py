"""Mix document sources to target weights.

Targets are counted in words.  They become whole blocks of equal length,
which the Sainte-Lague method gives to the sources: the next block goes to
the highest quotient of target and 0.5, 1.5, 2.5, ...  The same method
divides a source's blocks among its shards.  A shard lays its documents end
to end in a seeded random order and takes its quota of blocks from there,
going round again where the quota exceeds the shard.

Everything is a DataFrame expression.  Only sums per source and per shard
meet in one place; a source of any size is spread over its shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwatch.llm.common import WORD, documents, small, stored

#: Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix per word of the input, and most uses of a document.
SHARE = 1.5
MOST_USES = 2
BLOCK = 16
SHARD_DOCUMENTS = 2000
SEED = 17
#: Least number of slots that a source is divided into; its shards are made of whole slots.
SLOTS = 1 << 12

_OWN = {"_size", "_source", "_key", "_slot", "_origin", "_shards", "_shard", "_blocks", "_own_blocks", "_before", "_of", "_in", "_shard_size", "_quota"}


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def slots_for(n_docs: int) -> int:
    """Slots for a corpus of ``n_docs``: a power of two, so that no shard outgrows its size."""
    return max(SLOTS, 1 << (n_docs // SHARD_DOCUMENTS).bit_length())


def apportion(rows: DataFrame, within: list[str], key: list[str], weight: str, seats: str) -> DataFrame:
    """Add ``quota``: each group's ``seats`` divided by the Sainte-Lague method.

    The highest quotients are found without handing out seats one by one.  A
    divisor that is surely too large gives most seats at once; only the few
    that a surely small enough divisor would add are ranked.  Ties go to the
    smaller ``key``; a group without weight gets no seats.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    half = F.count("*").over(group) / 2
    total = F.sum(weight).over(group)

    def by_divisor(given: Column) -> Column:
        exact = F.try_divide(F.col(weight) * given, F.lit(1.0) * total)
        return F.coalesce(F.floor(exact + 0.5), F.lit(0)).cast("long")

    rows = rows.withColumns({"_low": by_divisor(F.greatest(F.col(seats) - half, F.lit(0.0))), "_high": by_divisor(F.col(seats) + half)})
    rows = rows.withColumn("_open", F.col(seats) - F.sum("_low").over(group))
    more = rows.filter("_high > _low").select(*within, *key, weight, "_open", F.explode(F.sequence(F.col("_low") + 1, F.col("_high"))).alias("_seat"))
    best = group.orderBy((F.col(weight) / (F.col("_seat") - 0.5)).desc(), *[F.col(k).asc_nulls_last() for k in key], "_seat")
    more = more.withColumn("_rank", F.row_number().over(best)).filter("_rank <= _open")
    same = [*within, *key]
    more = more.groupBy(*same).agg(F.count("*").alias("_more")).withColumnsRenamed({c: f"_of_{c}" for c in same})
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in same]
    joined = rows.join(more, same, "left").withColumn("quota", F.col("_low") + F.coalesce("_more", F.lit(0)))
    return joined.select(*[c for c in rows.columns if c not in ("_low", "_high", "_open")], "quota")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words per source from ``_source``, ``_size`` and ``_docs`` sums.

    A source above its most uses is held there, and what it leaves goes to
    the others by weight.  Sorted by the share at which they reach that
    bound, the sources held are the first ones.
    """
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("_source").asc_nulls_last())
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    rows = sizes.withColumn("_weight", F.element_at(weights, (F.pmod(F.row_number().over(order) - 1, F.lit(len(WEIGHTS))) + 1).cast("int")))
    rows = rows.withColumns({"_bound": F.col("_size") * float(MOST_USES), "_all": F.sum("_size").over(Window.partitionBy(F.lit(0))) * SHARE})
    rows = rows.withColumn("_reach", F.col("_bound") / F.col("_weight"))
    by_reach = Window.partitionBy(F.lit(0)).orderBy("_reach", F.col("_source").asc_nulls_last())
    before = F.coalesce(F.sum("_bound").over(by_reach.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("_weight").over(by_reach.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("_level", (F.col("_all") - before) / left)
    level = F.max(F.when(F.col("_level") <= F.col("_reach"), F.col("_level"))).over(Window.partitionBy(F.lit(0)))
    return rows.withColumn("_target", F.least("_bound", F.col("_weight") * F.coalesce(level, F.lit(0.0))))


def mix(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", size: Column | None = None) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to every document.

    ``taken`` is how many words the mix takes of the document, between 0 and
    twice its size: up to ``size`` they are its first words, beyond that the
    whole text and its first words again.  The null source is a source like
    others, ordered last.  Columns of the same names are replaced, other
    columns are kept, and the choice depends on ids and sizes only.
    """
    added = ["size", "source_size", "target", "taken"]
    size = n_words() if size is None else size
    # Rows without id are told apart by their size, lest they all share one slot.
    key = F.xxhash64(F.lit(SEED), F.col(id_column), F.when(F.col(id_column).isNull(), size))
    slots_each = slots_for(docs.count())
    docs = docs.withColumns({"_size": size, "_source": F.col(source_column), "_key": key}).drop(*added)
    docs = docs.withColumn("_slot", F.pmod("_key", F.lit(slots_each)))

    slots = docs.groupBy("_source", "_slot").agg(F.sum("_size").alias("_size"), F.count("*").alias("_docs"))
    slots = stored(slots, "slot-sizes")
    sources = slots.groupBy("_source").agg(F.sum("_size").alias("_size"), F.sum("_docs").alias("_docs"))
    sources = source_targets(sources).select(
        F.col("_source").alias("_origin"),
        F.col("_size").alias("source_size"),
        F.col("_target").alias("target"),
        F.least(F.lit(slots_each), F.ceil(F.col("_docs") / SHARD_DOCUMENTS)).alias("_shards"),
        F.round(F.sum("_target").over(Window.partitionBy(F.lit(0))) / BLOCK).cast("long").alias("_blocks"),
    )
    sources = apportion(sources, [], ["_origin"], "target", "_blocks").withColumnRenamed("quota", "_own_blocks")
    sources = small(stored(sources, "source-targets"))

    def placed(rows: DataFrame) -> DataFrame:
        rows = rows.join(sources, F.col("_source").eqNullSafe(F.col("_origin")))
        return rows.withColumn("_shard", F.pmod("_slot", "_shards"))

    shards = placed(slots).groupBy("_origin", "_shard")
    shards = shards.agg(F.sum("_size").alias("_shard_size"), F.first("_own_blocks").alias("_own_blocks"))
    shards = apportion(shards, ["_origin"], ["_shard"], "_shard_size", "_own_blocks")
    shards = shards.select(F.col("_origin").alias("_of"), F.col("_shard").alias("_in"), "_shard_size", (F.col("quota") * BLOCK).alias("_quota"))
    shards = small(stored(shards, "shard-quotas"))

    docs = placed(docs)
    order = Window.partitionBy("_origin", "_shard").orderBy("_key", id_column, "_size")
    docs = docs.withColumn("_before", F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_size"))
    docs = docs.join(shards, F.col("_origin").eqNullSafe(F.col("_of")) & (F.col("_shard") == F.col("_in")))
    rounds = F.coalesce(F.floor(F.try_divide("_quota", "_shard_size")), F.lit(0))
    rest = F.col("_quota") - rounds * F.col("_shard_size") - F.col("_before")
    taken = rounds * F.col("_size") + F.greatest(F.lit(0), F.least("_size", rest))
    docs = docs.withColumns({"size": F.col("_size"), "taken": F.least(taken, MOST_USES * F.col("_size")).cast("long")})
    return docs.drop(*[c for c in docs.columns if c in _OWN])


def mixed_text(text: str = "text") -> Column:
    """The words that ``taken`` asks for, as one text with its white space."""
    bare = F.regexp_replace(F.col(text), r"^[\x20\x09-\x0D]+", "")
    pieces = F.split(bare, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    begin = F.array_join(F.slice(pieces, 1, (F.col("taken") % F.greatest("size", F.lit(1))).cast("int")), "")
    begin = F.when(F.col("taken") % F.greatest("size", F.lit(1)) > 0, begin)
    uses = F.floor(F.try_divide("taken", "size")).cast("int")
    return F.concat_ws("\n", F.when(uses > 0, F.col(text)), F.when(uses > 1, F.col(text)), begin)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    docs = stored(documents(spark, data_dir).select("doc_id", "source", n_words().alias("words")), "words")
    return mix(docs, size=F.col("words")).select("doc_id", "size", "source_size", "target", "taken")
