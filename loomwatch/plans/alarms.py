"""Alarm jobs: one overdue check, runs of several checks, and log views.

An alarm check records three things in one step: the alarms of its departments
(outbox and alarm log at once), the newly alerted keys, and that the run is
complete.  The state a check reads is the initial alert state plus the keys of
other runs up to its own clock time, so rerunning a run id rewrites the same
rows, even after later runs, and a second run with a new id at the same time
alarms nothing new.  A check that stops midway leaves nothing, and of two
runners of one check only one records it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomwatch.functions import to_ntz
from loomwatch.functions.dates import as_datetime
from loomwatch.operators import alarms
from loomwatch.operators.enrich import fill_names_from, normalize_decision, overdue_rows, resolved
from loomwatch.plans.complaints import read_canonical
from loomwatch.session import checkpoint_dir, work_dir
from loomwatch.settings import PERIOD_END
from loomwatch.sources import versions
from loomwatch.sources.sinks import stamp
from loomwatch.sources.tables import ALARM_HISTORY, ALERT_KEYS, read_optional, read_table, table_path

# What checks record: alarms (department, complaints, recipient), alerted keys
# and completed runs, told apart by ``kind``.
CHECKS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("checked_at", T.TimestampNTZType()),
        T.StructField("dept", T.StringType()),
        T.StructField("complaints", T.LongType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("alert_key", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)
ALARM, KEY, RUN = "alarm", "key", "run"

# Scheduled checks that are computed and recorded together.  More of them read
# the earlier keys less often; fewer lose less work when a series is stopped.
CHECKS_AT_ONCE = 10

# First and last daily check of the standard replay month, and the hour.
REPLAY_FIRST_DAY = _dt.date(2026, 6, 1)
REPLAY_LAST_DAY = _dt.date(2026, 6, 30)
CHECK_TIME = _dt.time(12, 0, 0)


def _candidates(spark: SparkSession, data_dir: str, as_of, key_mode: str = "content") -> DataFrame:
    """Keyed overdue complaints of every source; alarms need no repeat counts."""
    return alarms.alert_key(overdue_rows(read_canonical(spark, data_dir), as_of), key_mode)


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_keys")


def route_alarms(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Recipient of every department with overdue complaints."""
    depts = _candidates(spark, data_dir, as_of).select("dept").distinct()
    return alarms.route_alarms(depts, read_table(spark, data_dir, "dept_routes")).select(
        "dept", "recipient", "by_default"
    )


def unalerted_groups(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """Per department: overdue rows, keys, new keys and whether it alarms."""
    return alarms.unalerted_groups(_candidates(spark, data_dir, as_of), _state(spark, data_dir))


def alarm_digest(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """The complaints each alarm message covers."""
    cand = _candidates(spark, data_dir, as_of)
    groups = alarms.unalerted_groups(cand, _state(spark, data_dir))
    return alarms.alarm_digest(cand, groups)


def merge_alert_state(spark: SparkSession, data_dir: str, as_of=PERIOD_END, store: str | None = None) -> DataFrame:
    """The alert state after a check: old keys plus the alarmed departments' keys.

    The check is recorded in ``store``, where later checks find its keys; a
    rerun leaves the state unchanged.
    """
    base = store or work_dir(spark, "merge_alert_state", data_dir)
    alarm_check(spark, data_dir, as_of, store=base)
    return alarms.merge_alert_state(_state(spark, data_dir), alerted_keys(spark, base))


def read_alarm_log(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The history of alarms already sent, with those recorded in ``store``; an
    absent log reads as empty."""
    history = read_optional(spark, table_path(data_dir, "alarm_history"), ALARM_HISTORY)
    return history if store is None else history.unionByName(alarm_log(spark, store))


def read_alert_state(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Keys already alerted, also by the checks recorded in ``store``, once per
    key, with the first alert time."""
    state = read_optional(spark, table_path(data_dir, "alert_keys"), ALERT_KEYS)
    return alarms.alert_state_summary(state if store is None else state.unionByName(alerted_keys(spark, store)))


def alarm_log_summary(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Alarms sent, departments alarmed and complaints covered."""
    return alarms.alarm_log_summary(read_alarm_log(spark, data_dir, store))


def department_alarm_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Per department: runs, complaints, first and last alarm, recipients."""
    return alarms.department_alarm_history(read_alarm_log(spark, data_dir, store))


def escalate_unanswered(spark: SparkSession, data_dir: str, as_of=PERIOD_END, store: str | None = None) -> DataFrame:
    """Complaints still without action 72 hours after their department was first
    alarmed, by the alarm history and the checks recorded in ``store``."""
    aged = overdue_rows(read_canonical(spark, data_dir), as_of)
    return alarms.escalated(aged, read_alarm_log(spark, data_dir, store), as_of).select(
        "source_id", "sr_no", "customer", "issue", "dept", "registered_at", "days_open", "first_alarm", "alarms"
    )


def _recorded(spark: SparkSession, store: str, kind: str) -> DataFrame:
    return versions.read(spark, store, CHECKS).filter(F.col("kind") == kind)


def alarm_log(spark: SparkSession, store: str) -> DataFrame:
    """The alarms recorded in ``store``, in the columns of the alarm history."""
    return _recorded(spark, store, ALARM).select(
        F.col("checked_at").alias("logged_at"), "dept", "complaints", "recipient", "run_id"
    )


def alerted_keys(spark: SparkSession, store: str) -> DataFrame:
    """The keys alerted by the checks in ``store``, in the columns of the alert state."""
    return _recorded(spark, store, KEY).select("alert_key", "run_id", F.col("checked_at").alias("alerted_at"))


def completed_runs(spark: SparkSession, store: str) -> set[str]:
    """The ids of the checks recorded in ``store``: one small row per check."""
    return {r.run_id for r in _recorded(spark, store, RUN).select("run_id").collect()}


def run_check(
    spark: SparkSession,
    candidates: DataFrame,
    initial_state: DataFrame,
    routes: DataFrame,
    store: str,
    run_id: str,
    as_of,
    repeat: bool = True,
) -> DataFrame:
    """One alarm check over keyed overdue ``candidates``; returns the outbox.

    Records the check in ``store`` under ``run_id``, replacing what that run
    recorded before; with ``repeat`` off, a run that is complete stays as it is
    and alarms nothing.
    """
    checkpoint_dir(spark)
    # Counts per (department, key) serve both the department test and the
    # keys to record; computing them once spares a second pass over the
    # complaints.
    per_key = alarms.key_counts(candidates).checkpoint(eager=True)
    own = F.col("run_id") == run_id
    when = to_ntz(as_of)
    done = False
    while not done:
        version = versions.current(spark, store)
        before = versions.read(spark, store, CHECKS, version)
        if not repeat and not before.filter((F.col("kind") == RUN) & own).isEmpty():
            return alarms.alarm_outbox(alarms.groups_from_keys(per_key, per_key), routes)  # every key is known
        earlier = before.filter((F.col("kind") == KEY) & ~own & (F.col("checked_at") <= when))
        state = initial_state.select("alert_key").unionByName(earlier.select("alert_key"))
        # One row per alarming department.
        outbox = alarms.alarm_outbox(alarms.groups_from_keys(per_key, state), routes).checkpoint(eager=True)
        keys = per_key.join(outbox.select("dept"), "dept", "left_semi").select("alert_key").distinct()
        parts = [(outbox, ALARM), (keys, KEY), (spark.range(1).select(), RUN)]
        rows = [_as_checks(df, run_id, when, kind) for df, kind in parts]
        done = versions.commit(
            spark, store, version, rows[0].unionByName(rows[1]).unionByName(rows[2]), "kind", own if repeat else None
        )
    return outbox


def _as_checks(df: DataFrame, run_id: str | None, when: Column | None, kind: str) -> DataFrame:
    """Rows to record; without ``run_id`` and ``when``, ``df`` names its checks itself."""
    check = {} if run_id is None else {"run_id": F.lit(run_id), "checked_at": when}
    given = {**check, "kind": F.lit(kind), **{c: F.col(c) for c in df.columns}}
    return df.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in CHECKS])


def run_checks(
    spark: SparkSession, candidates: Callable[[], DataFrame], initial_state: DataFrame, routes: DataFrame,
    store: str, ticks,
) -> None:
    """Run the scheduled checks at ``ticks`` that ``store`` lacks, in order, each
    knowing the keys of earlier ones.

    ``candidates`` gives the complaints that can become overdue, with their number
    in ``complaints``; it is called if a check is to be run.  With a column
    ``received_at``, a check sees those received by then.  A few checks at a time are then computed together and recorded in one
    step, so a stopped series resumes at the first check that is not recorded.
    """
    checkpoint_dir(spark)
    ticks = sorted({as_datetime(t) for t in ticks})
    counts = None
    while True:
        version = versions.current(spark, store)
        before = versions.read(spark, store, CHECKS, version)
        complete = {r.run_id for r in before.filter(F.col("kind") == RUN).select("run_id").collect()}
        todo = [t for t in ticks if run_id_at(t) not in complete][:CHECKS_AT_ONCE]
        if not todo:
            return
        if counts is None:
            counts = alarms.subject_counts(_seen_since(candidates(), ticks)).checkpoint(eager=True)
        checks = F.array(*[F.struct(F.lit(run_id_at(t)).alias("run_id"), to_ntz(t).alias("checked_at")) for t in todo])
        earlier = before.filter((F.col("kind") == KEY) & (F.col("checked_at") <= to_ntz(todo[-1])))
        state = initial_state.select("alert_key", to_ntz(todo[0]).alias("checked_at")).unionByName(
            earlier.select("alert_key", "checked_at")
        )
        groups = alarms.groups_by_check(alarms.keys_by_check(counts, checks, state=state))
        # One row per check and alarming department.
        outbox = alarms.alarm_outbox(groups, routes, "run_id", "checked_at").checkpoint(eager=True)
        keys = alarms.keys_by_check(counts, checks).join(F.broadcast(outbox), ["run_id", "checked_at", "dept"], "left_semi")
        keys = keys.select("run_id", "checked_at", "subject", "alert_key").distinct()
        runs = spark.range(1).select(F.inline(checks))
        alarm, key, run = (_as_checks(df, None, None, kind) for df, kind in ((outbox, ALARM), (keys, KEY), (runs, RUN)))
        versions.commit(spark, store, version, alarm.unionByName(key).unionByName(run), "kind")


def _seen_since(candidates: DataFrame, ticks: list[_dt.datetime]) -> DataFrame:
    """Add ``since``, the first of ``ticks`` that sees a complaint; those that none sees are left out."""
    if "received_at" not in candidates.columns:
        return candidates.withColumn("since", to_ntz(ticks[0]))
    later = F.filter(F.array(*[to_ntz(t) for t in ticks]), lambda t: t >= F.col("received_at"))
    return candidates.withColumn("since", F.array_min(later)).filter(F.col("since").isNotNull())


def alarm_check(
    spark: SparkSession, data_dir: str, as_of=PERIOD_END, run_id: str | None = None,
    store: str | None = None, key_mode: str = "content",
) -> DataFrame:
    """Run one overdue-alarm check and record outbox, log and alert state.

    ``run_id`` defaults to one derived from ``as_of``, so repeating the
    standard check rewrites the same run; pass a new id for a further run.
    ``key_mode`` chooses content keys (customer, issue, age; the default)
    or record keys (source, serial, department, age); a store should keep
    to one mode.
    """
    base = store or work_dir(spark, f"alarm_check_{key_mode}", data_dir)
    rid = run_id or f"check-{stamp(as_of)}"
    candidates = _candidates(spark, data_dir, as_of, key_mode)
    return run_check(
        spark, candidates, _state(spark, data_dir),
        read_table(spark, data_dir, "dept_routes"), base, rid, as_of,
    )


def alarm_check_by_record(spark: SparkSession, data_dir: str, as_of=PERIOD_END) -> DataFrame:
    """One alarm check keyed by record (source, serial, department, age), so
    that a newer complaint never reuses an older one's key."""
    return alarm_check(spark, data_dir, as_of, key_mode="record")


def daily_ticks(first: _dt.date = REPLAY_FIRST_DAY, last: _dt.date = REPLAY_LAST_DAY, at: _dt.time = CHECK_TIME):
    """Check times at ``at`` on every day from ``first`` to ``last``."""
    day = first
    while day <= last:
        yield _dt.datetime.combine(day, at)
        day += _dt.timedelta(days=1)


def is_open() -> Column:
    """Whether a complaint becomes overdue once old enough: no action, not
    closed or accepted, with a date and a department."""
    return (
        F.col("corrective_action").isNull()
        & ~resolved("decision")
        & F.col("dept").isNotNull()
        & F.col("registered_at").isNotNull()
    )


def open_candidates(canonical: DataFrame) -> DataFrame:
    """The complaints that can become overdue, with their names filled; equal
    ones are one row with their number in ``complaints``.

    Whether names are filled depends on all complaints of a source.  One name of
    its other complaints is kept for that, so the sources are read once only.
    """
    facts = ["customer", "issue", "dept", "registered_at"]
    decided = canonical.withColumn("decision", normalize_decision("decision_raw"))
    counted = decided.groupBy("source_id", F.when(is_open(), F.struct(*facts)).alias("open")).agg(
        F.count(F.lit(1)).alias("complaints"), F.max("customer").alias("customer")
    ).checkpoint(eager=True)
    rows = fill_names_from(counted.filter(F.col("open").isNotNull()), counted)
    return rows.select("source_id", "customer", *[f"open.{c}" for c in facts[1:]], "complaints")


def run_id_at(tick) -> str:
    """The run id of a scheduled check."""
    return f"tick-{stamp(tick)}"


def _run_checks(spark: SparkSession, data_dir: str, ticks, store: str) -> None:
    """Run the checks at ``ticks`` that ``store`` lacks over the complaints of every source."""
    checkpoint_dir(spark)
    routes = read_table(spark, data_dir, "dept_routes")
    run_checks(
        spark, lambda: open_candidates(read_canonical(spark, data_dir)), _state(spark, data_dir), routes, store, ticks
    )


def alarms_at(spark: SparkSession, store: str, ticks) -> DataFrame:
    """The alarms of the scheduled checks at ``ticks``: one row per check and department."""
    own = alarm_log(spark, store).filter(F.col("run_id").isin([run_id_at(t) for t in ticks]))
    return own.select(F.col("logged_at").alias("tick"), "dept", "complaints", "recipient")


def alarm_replay(
    spark: SparkSession, data_dir: str, ticks=None, store: str | None = None
) -> DataFrame:
    """Replay daily alarm checks, each run's state feeding the next; a
    restarted replay resumes at the first check that is not complete."""
    base = store or work_dir(spark, "alarm_replay", data_dir)
    todo = [as_datetime(t) for t in (ticks or daily_ticks())]
    _run_checks(spark, data_dir, todo, base)
    return alarms_at(spark, base, todo)


# Two checks ten minutes apart and one on the next day.
CONSECUTIVE_CHECKS = ("2026-06-29 12:00:00", "2026-06-29 12:10:00", PERIOD_END)


def alarm_log_after_checks(
    spark: SparkSession, data_dir: str, ticks=CONSECUTIVE_CHECKS, store: str | None = None
) -> DataFrame:
    """Run several checks in a row and show the whole alarm log.

    Alarms of the history come first in time and have ``is_new`` false; those
    of the checks have it true.
    """
    base = store or work_dir(spark, "alarm_log_after_checks", data_dir)
    todo = [as_datetime(t) for t in ticks]
    _run_checks(spark, data_dir, todo, base)
    columns = ["logged_at", "dept", "complaints", "recipient"]
    old = read_alarm_log(spark, data_dir).select(*columns, F.lit(False).alias("is_new"))
    new = alarms_at(spark, base, todo).withColumnRenamed("tick", "logged_at")
    return old.unionByName(new.select(*columns, F.lit(True).alias("is_new")))
