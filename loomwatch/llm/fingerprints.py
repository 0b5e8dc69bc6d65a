"""Fingerprint documents with one-permutation MinHash.

Every five-word shingle is hashed once and falls into one of ``BINS`` bins by
its upper bits; a bin keeps its smallest hash.  An empty bin probes other bins
in a random order of its own, the same in every document, and borrows from the
first filled one (optimal densification), hashing the value anew.  The fingerprint stores the lowest
four bits of each bin, one hexadecimal digit per bin.

The likeness of two fingerprints is the share of equal digits, corrected for
the one in sixteen that agree by chance.

All of it is built from SQL functions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomwatch.llm.common import documents

BINS = 128
SHINGLE = 5
#: Documents of one id range, within which a document finds its successor.
RANGE_DOCUMENTS = 2000
MOST_RANGES = 1000

#: An empty bin ``b`` looks at bins ``a * b + c`` in this order, then at all filled ones.
PROBES = [(2 * ((37 * t * t + 11 * t) % 64) + 1, (53 * t + 29) % BINS) for t in range(12)]

_DIGIT = 16
#: Width of a bin in the space of 64-bit hashes, of which the sign is dropped.
_WIDTH = 2**63 // BINS
_SPACES = r"[\x20\x09-\x0D]+"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for all its uses."""
    return F.element_at(F.transform(F.array(value), body), 1)


def bins(text: Column) -> Column:
    """A text's bins as an array of digits 0 to 15; empty if it has no words.

    Words are split at ASCII white space and keep their case.  A text of
    fewer than five words has its whole word sequence as the only shingle.
    """
    def hashed(words: Column, i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + k if k else i) for k in range(SHINGLE)]).bitwiseAND(2**63 - 1)

    words = F.filter(F.split(text, _SPACES), lambda w: w != "")
    shingles = _let(words, lambda w: F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0))), lambda i: hashed(w, i)))

    # A bin's largest value, put in for every bin, ends it in sorted order: what follows is the
    # next bin's smallest hash, or that bin's own end if it is empty.
    ends = F.array(*[F.lit(b * _WIDTH - 1) for b in range(BINS + 1)])
    ordered = F.sort_array(F.concat(shingles, ends))
    firsts = _let(ordered, lambda all_: F.filter(all_, lambda h, i: F.get(all_, i - 1).bitwiseAND(_WIDTH - 1) == _WIDTH - 1))

    def bin_of(h: Column) -> Column:
        return F.shiftright(h, 56)

    def is_full(h: Column) -> Column:
        return h.bitwiseAND(_WIDTH - 1) != _WIDTH - 1

    def fill(first: Column) -> Column:
        return F.transform(first, lambda h: F.when(is_full(h), h).otherwise(borrowed(h, first)))

    def borrowed(h: Column, first: Column) -> Column:
        probes = [F.get(first, (bin_of(h) * a + c).bitwiseAND(BINS - 1).cast("int")) for a, c in PROBES]
        ranked = F.transform(F.filter(first, is_full), lambda g: F.struct(F.xxhash64(bin_of(h), bin_of(g)), g.alias("g")))
        found = F.coalesce(*[F.when(is_full(p), p) for p in probes], F.array_min(ranked)["g"])
        return F.xxhash64(bin_of(h), found).bitwiseAND(2**63 - 1)

    digits = F.transform(_let(firsts, fill), lambda h: (h % _DIGIT).cast("tinyint"))
    return F.when(F.rlike(text, F.lit(r"[^\x20\x09-\x0D]")), digits).otherwise(F.array().cast("array<tinyint>"))


def fingerprint(bins_: Column) -> Column:
    """The digits packed into one string."""
    return F.array_join(F.transform(bins_, lambda d: F.hex(d.cast("long"))), "")


def likeness(one: Column, two: Column) -> Column:
    """Estimated Jaccard similarity of two documents from their bins, 0 to 1.

    Two texts without words are alike (1); one without words is like no other.
    """
    equal = F.size(F.filter(F.zip_with(one, two, lambda a, b: a == b), lambda e: e)) / BINS
    corrected = F.greatest(F.lit(0.0), (equal - 1 / _DIGIT) / (1 - 1 / _DIGIT))
    return F.when((F.size(one) == 0) | (F.size(two) == 0), (F.size(one) == F.size(two)).cast("double")).otherwise(corrected)


def with_next(docs: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values of the document with the next larger id.

    The last document is followed by the first.  Ids are cut into ranges of a
    few thousand documents, each sorted by itself; the first document of a
    range is also sent to the range before it.  Rows of equal ids follow each
    other by their hash, rows without id come first.
    """
    position = F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))
    ids = docs.select(position.alias("p"))
    total = ids.agg(F.count("*").alias("n"), F.min("p").alias("least")).first()
    ranges = min(MOST_RANGES, max(1, total["n"] // RANGE_DOCUMENTS))
    cuts = []
    if ranges > 1:
        shares = [k / ranges for k in range(1, ranges)]
        cuts = ids.agg(F.percentile_approx("p", shares, 20 * ranges).alias("c")).first()["c"]
        cuts = sorted({c for c in cuts if c > total["least"]})
    borders = F.array(*[F.lit(c).cast("long") for c in cuts]).cast("array<long>")
    own = F.size(F.filter(borders, lambda c: c <= F.col("_at")))
    docs = docs.withColumns({"_at": position, "_tie": F.xxhash64(*columns)}).withColumn("_range", own)
    guest = F.when(F.col("_at") == F.lit(total["least"]), F.lit(len(cuts))).when(F.array_contains(borders, F.col("_at")), F.col("_range") - 1)
    places = F.filter(F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("guest")), F.struct(guest.alias("r"), F.lit(True).alias("guest"))), lambda p: p["r"].isNotNull())
    docs = docs.withColumn("_place", F.explode(places))
    order = Window.partitionBy(F.col("_place.r")).orderBy("_place.guest", "_at", "_tie")
    docs = docs.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return docs.filter(~F.col("_place.guest")).drop("_at", "_tie", "_range", "_place")


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``text`` (null as empty), its ``bins`` and ``fingerprint``; other columns are ignored."""
    docs = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("bins", bins(F.col("text")))
    return docs.withColumn("fingerprint", fingerprint(F.col("bins")))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints react to an edit: the text's second half is replaced.

    The replacement is the beginning of the next document, which is also
    compared as it stands.
    """
    docs = fingerprint_documents(documents(spark, data_dir)).drop("fingerprint")
    docs = with_next(docs, "doc_id", ["text", "bins"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half), F.substring(F.col("next_text"), F.lit(1), half))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "bins", "next_bins")
    docs = docs.withColumn("edited_bins", bins(F.col("edited")))
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("bins")).alias("fingerprint"),
        fingerprint(F.col("edited_bins")).alias("edited_fingerprint"),
        likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
        likeness(F.col("bins"), F.col("next_bins")).alias("near_next"),
    )
