"""Stored complaints that take in each delivery without a full reload.

The store keeps the complaints themselves and, per source, customer and issue,
how many there are.  A delivery adds its rows and counts; the counts alone tell
which stored complaints became repeats, so earlier complaints are not read
again.  Each delivery is logged with what it changed.  Jobs can start from the
stored complaints, whose flags are derived for any time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomwatch.functions import to_ntz
from loomwatch.operators.enrich import age, enrich, normalize_decision
from loomwatch.plans.complaints import CANONICAL, feeds_canonical, register_canonical
from loomwatch.session import checkpoint_dir, work_dir
from loomwatch.settings import PERIOD_END
from loomwatch.sources import versions
from loomwatch.sources.tables import read_table

_S, _L, _B = T.StringType(), T.LongType(), T.BooleanType()

# Complaints, counts per customer and issue, and log rows, told apart by ``kind``.
STORED = T.StructType([T.StructField(name, kind) for name, kind in (
    ("delivery", T.DateType()), ("source_id", _S), ("source_ord", T.IntegerType()), ("source_kind", _S),
    ("file_path", _S), ("line_no", _L), ("row_seq", _L), ("sr_no", _S), ("registered_at", T.TimestampNTZType()),
    ("customer", _S), ("issue", _S), ("dept", _S), ("decision_raw", _S), ("root_cause", _S),
    ("corrective_action", _S), ("has_action_col", _B),
    ("rows", _L), ("critical_alone", _L),
    ("added", _L), ("total", _L), ("repeats", _L), ("critical", _L), ("turned_critical", _L),
    ("kind", _S),
)])
COMPLAINT, COUNT, LOG = "complaint", "count", "log"
LOG_COLUMNS = ["delivery", "added", "total", "repeats", "critical", "turned_critical"]

#: Marks the key accounts' rows, which the store starts with.
FIRST = _dt.date(1900, 1, 1)


def _kind(stored: DataFrame, kind: str) -> DataFrame:
    return stored.filter(F.col("kind") == kind)


def _as_stored(df: DataFrame, kind: str, delivery: _dt.date) -> DataFrame:
    given = {**{c: F.col(c) for c in df.columns}, "kind": F.lit(kind), "delivery": F.lit(delivery)}
    return df.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in STORED])


def stored_complaints(spark: SparkSession, store: str, as_of=PERIOD_END) -> DataFrame:
    """All complaints taken in so far, enriched at ``as_of``."""
    return enrich(_kind(versions.read(spark, store, STORED), COMPLAINT).select(*CANONICAL), as_of)


def delivery_log(spark: SparkSession, store: str) -> DataFrame:
    """What each delivery changed, in the columns of :func:`incremental_load`."""
    return _kind(versions.read(spark, store, STORED), LOG).select(*LOG_COLUMNS)


def _effect(before: DataFrame, added: DataFrame) -> DataFrame:
    """One row: the complaints after a delivery, and how many older ones it turned critical.

    Both tables count complaints, and those critical without being repeats, per
    source, customer and issue.  Complaints without a customer form pairs only
    while their whole source has no names.
    """
    keys = ["source_id", "customer", "issue"]
    both = before.select(*keys, "rows", "critical_alone", F.lit(0).alias("new")).unionByName(
        added.select(*keys, "rows", "critical_alone", F.lit(1).alias("new"))
    )
    old = F.col("new") == 0
    counts = both.groupBy(*keys).agg(
        F.sum("rows").alias("n"), F.sum("critical_alone").alias("c"),
        *[F.coalesce(F.sum(F.when(old, F.col(x))), F.lit(0)).alias(f"{y}_then") for x, y in (("rows", "n"), ("critical_alone", "c"))],
    )
    has_name = F.col("customer").isNotNull()
    # One row per source: bounded by the feed registry plus the register.
    named = F.broadcast(both.groupBy(F.col("source_id").alias("_source")).agg(
        F.max(has_name).alias("named"), F.coalesce(F.max(F.when(old, has_name)), F.lit(False)).alias("named_then")
    ))
    counts = counts.join(named, F.col("source_id") == F.col("_source"))

    def repeated(n: str, names: str) -> Column:
        return F.col("issue").isNotNull() & (has_name | ~F.col(names)) & (F.col(n) > 1)

    counts = counts.withColumns({"now": repeated("n", "named"), "then": repeated("n_then", "named_then")})
    total = {
        "added": F.col("n") - F.col("n_then"),
        "total": F.col("n"),
        "repeats": F.when(F.col("now"), F.col("n")),
        "critical": F.when(F.col("now"), F.col("n")).otherwise(F.col("c")),
        "turned_critical": F.when(F.col("now") & ~F.col("then"), F.col("n_then") - F.col("c_then")),
    }
    return counts.agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(k) for k, v in total.items()])


def take_delivery(spark: SparkSession, store: str, rows: DataFrame, delivery: _dt.date, as_of=PERIOD_END) -> None:
    """Add canonical complaint ``rows`` to the stored ones, once per ``delivery``."""
    checkpoint_dir(spark)
    alone = rows.withColumns({"decision": normalize_decision("decision_raw"), "repeat_count": F.lit(0)})
    counts = age(alone, as_of).groupBy("source_id", "customer", "issue").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_critical").alias("critical_alone")
    ).checkpoint(eager=True)
    done = False
    while not done:
        version = versions.current(spark, store)
        stored = versions.read(spark, store, STORED, version)
        if not _kind(stored, LOG).filter(F.col("delivery") == F.lit(delivery)).isEmpty():
            return
        effect = _effect(_kind(stored, COUNT), counts)
        new = _as_stored(rows, COMPLAINT, delivery).unionByName(_as_stored(counts, COUNT, delivery))
        done = versions.commit(spark, store, version, new.unionByName(_as_stored(effect, LOG, delivery)), "kind")


def incremental_load(spark: SparkSession, data_dir: str, as_of=PERIOD_END, store: str | None = None) -> DataFrame:
    """Take in the register month by month of arrival and log what each delivery changed.

    The store starts with the key accounts' complaints.  Deliveries taken in
    before, also in another session, are skipped.
    """
    base = store or work_dir(spark, "incremental_load", data_dir)
    register = read_table(spark, data_dir, "register_rows")
    month = F.trunc("received_at", "month")
    # One row per calendar month.
    months = [r.month for r in register.select(month.alias("month")).distinct().orderBy("month").collect()]
    taken = {r.delivery for r in delivery_log(spark, base).select("delivery").collect()}
    if FIRST not in taken:
        feeds = feeds_canonical(read_table(spark, data_dir, "feed_lines"), read_table(spark, data_dir, "feed_registry"))
        take_delivery(spark, base, feeds, FIRST, as_of)
    for start in months:
        if start not in taken:
            end = (start.replace(day=1) + _dt.timedelta(days=32)).replace(day=1)
            arrived = register.filter((F.col("received_at") >= to_ntz(f"{start} 00:00:00")) & (F.col("received_at") < to_ntz(f"{end} 00:00:00")))
            take_delivery(spark, base, register_canonical(arrived), start, as_of)
    return delivery_log(spark, base).filter(F.col("delivery") > F.lit(FIRST))
