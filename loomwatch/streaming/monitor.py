"""The overdue monitor: de-duplicated department alarms on a schedule.

Complaints arrive as a stream; alarms are due at fixed check times whether
or not new rows came in.  Each micro-batch of the arrival query keeps those of
its complaints that can become overdue (one folder per micro-batch, rewritten
on replay) and then runs every scheduled check that the clock has passed and
that is not complete yet, in order.  A second, timer-driven query
(:func:`start_scheduler`) runs due checks when no complaints arrive.

A check reads the open complaints received up to its time and old enough to be
overdue, and records its result in one step (see :mod:`loomwatch.plans.alarms`).
So a stop and restart neither repeats nor loses a check, several monitors may
work on one store, and any of them finishes what another left undone.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loomwatch.functions import parse_register_date
from loomwatch.functions.dates import as_datetime
from loomwatch.operators.enrich import fill_value, normalize_decision
from loomwatch.plans.alarms import alarms_at, is_open, run_checks
from loomwatch.settings import COMMON, OVERDUE_AFTER_DAYS
from loomwatch.sources.tables import read_optional

Clock = Callable[[SparkSession, str], _dt.datetime]


def wall_clock(spark: SparkSession, store: str) -> _dt.datetime:
    """The current time: checks run when their time has come."""
    return _dt.datetime.now()


def arrival_clock(spark: SparkSession, store: str) -> _dt.datetime | None:
    """The latest arrival time received so far.

    For replaying recorded arrivals, delivered in arrival order: a check is
    run once rows from after its time have arrived.
    """
    return read_optional(spark, f"{store}/arrivals", ARRIVALS).agg(F.max("latest")).first()[0]


# What the monitor keeps of an open complaint.  ``due_on`` is the first day on
# which it can be overdue; rows are stored in its order, so that a check skips
# the files' parts that are not due yet.
OPEN = T.StructType([T.StructField(name, kind) for name, kind in (
    ("source_id", T.StringType()), ("sr_no", T.StringType()), ("customer", T.StringType()), ("issue", T.StringType()),
    ("dept", T.StringType()), ("registered_at", T.TimestampNTZType()), ("received_at", T.TimestampNTZType()),
    ("due_on", T.DateType()),
)])

# Per micro-batch: the latest arrival, and the first one with a customer name.
ARRIVALS = T.StructType([T.StructField(name, T.TimestampNTZType()) for name in ("latest", "first_named")])


def _keep(batch: DataFrame, store: str, epoch_id: int) -> None:
    rows = batch.select(
        F.lit(COMMON).alias("source_id"), F.col("sr_no").cast("string").alias("sr_no"), "customer", "issue", "dept",
        parse_register_date("register_date").alias("registered_at"), "received_at",
        normalize_decision("qa_decision").alias("decision"), "corrective_action",
    )
    waiting = rows.filter(is_open()).withColumn("due_on", F.date_add("registered_at", OVERDUE_AFTER_DAYS))
    waiting.select(*OPEN.names).sortWithinPartitions("due_on").write.mode("overwrite").parquet(f"{store}/open/batch={epoch_id}")
    named = F.when(F.col("customer").isNotNull(), F.col("received_at"))
    batch.agg(F.max("received_at").alias("latest"), F.min(named).alias("first_named")).write.mode(
        "overwrite"
    ).parquet(f"{store}/arrivals/batch={epoch_id}")


def open_complaints(spark: SparkSession, store: str, tick: _dt.datetime) -> DataFrame:
    """The complaints received up to ``tick`` that can be overdue by then."""
    return read_optional(spark, f"{store}/open", OPEN).filter(
        (F.col("received_at") <= F.lit(tick)) & (F.col("due_on") <= F.lit(tick.date()))
    )


def run_due_checks(
    spark: SparkSession, store: str, ticks: Iterable, now: _dt.datetime | None,
    initial_state: DataFrame, routes: DataFrame,
) -> None:
    """Run, in order, every check at or before ``now`` not yet complete."""
    due = [] if now is None else sorted(t for t in map(as_datetime, ticks) if t <= now)
    if not due:
        return
    first_named = read_optional(spark, f"{store}/arrivals", ARRIVALS).agg(F.min("first_named")).first()[0]
    # Until a complaint carries a name, all names are filled.
    unnamed = [t for t in due if first_named is None or t < first_named]
    for part in (unnamed, due[len(unnamed) :]):
        if part:
            rows = open_complaints(spark, store, part[-1]).withColumn("complaints", F.lit(1))
            if part is unnamed:
                rows = rows.withColumn("customer", fill_value(F.col("source_id")))
            run_checks(spark, lambda: rows, initial_state, routes, f"{store}/alarms", part)


def start_monitor(
    register_stream: DataFrame, store: str, checkpoint: str, ticks: Iterable,
    initial_state: DataFrame, routes: DataFrame, clock: Clock = wall_clock,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Watch ``register_stream`` and raise alarms at the scheduled ``ticks``."""
    schedule = [as_datetime(t) for t in ticks]

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        _keep(batch, store, epoch_id)
        run_due_checks(spark, store, schedule, clock(spark, store), initial_state, routes)

    w = register_stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "10 minutes"})).start()


def start_scheduler(
    spark: SparkSession, store: str, checkpoint: str, ticks: Iterable,
    initial_state: DataFrame, routes: DataFrame, clock: Clock = wall_clock,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run due checks on a timer, whether or not complaints arrive.

    A file stream runs no micro-batch while no file arrives, so the arrival
    query alone cannot keep a schedule.  This query streams one tick row
    per trigger from the ``rate-micro-batch`` source and runs, against the
    same store, every check that ``clock`` has passed.  A check is recorded
    only once, so this query and the arrival query never send an alarm twice.
    """
    schedule = [as_datetime(t) for t in ticks]
    timer = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def on_tick(batch: DataFrame, epoch_id: int) -> None:
        run_due_checks(spark, store, schedule, clock(spark, store), initial_state, routes)

    w = timer.writeStream.foreachBatch(on_tick).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "10 minutes"})).start()


def alarms_sent(spark: SparkSession, store: str, ticks: Iterable) -> DataFrame:
    """The outbox rows of the given checks: one row per check and alarming
    department."""
    return alarms_at(spark, f"{store}/alarms", [as_datetime(t) for t in ticks])
