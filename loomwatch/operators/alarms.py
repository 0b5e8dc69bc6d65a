"""Overdue alarms: keys, routing, the new-key test and the alert state.

A department is alarmed when at least one of its overdue complaints has a
key that was never alerted; the alarm then covers all of the department's
overdue complaints.  Keys are de-duplicated per (department, key) before
they meet the alert state, so the join shuffles one row per key rather
than one per complaint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomwatch.functions import day_label, days_between, to_ntz
from loomwatch.settings import ACTION_WITHIN_HOURS, DEFAULT_ROUTE, ESCALATE_AFTER_HOURS, OVERDUE_AFTER_DAYS

MISSING_PART = "nan"


def subject_expr() -> Column:
    """``customer|issue``, the part of an alert key that stays the same as a
    complaint ages; a missing part is written ``nan``.

    ``concat_ws`` alone would silently skip null parts.
    """
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit(MISSING_PART)) for c in ("customer", "issue")])


def alert_key_expr() -> Column:
    """``customer|issue|age``; a missing part is written ``nan``."""
    age = F.coalesce(F.col("days_open").cast("string"), F.lit(MISSING_PART))
    return F.concat_ws("|", subject_expr(), age)


def record_key_expr() -> Column:
    """``source|serial|department|age``; a missing part is written ``nan``.

    Unlike the content key, it names the complaint itself, so a newer
    complaint of the same customer and issue can never reuse an older one's
    key and stay silent, in its own department or another.
    """
    return F.concat_ws(
        "|",
        *[
            F.coalesce(F.col(c).cast("string"), F.lit(MISSING_PART))
            for c in ("source_id", "sr_no", "dept", "days_open")
        ],
    )


KEY_MODES = ("content", "record")


def alert_key(df: DataFrame, key_mode: str = "content") -> DataFrame:
    """Add the de-duplication key of each complaint.

    ``content`` keys on customer, issue and age; ``record`` on source,
    serial, department and age.
    """
    if key_mode not in KEY_MODES:
        raise ValueError(f"unknown key mode {key_mode!r}; expected one of {KEY_MODES}")
    key = alert_key_expr() if key_mode == "content" else record_key_expr()
    return df.withColumn("alert_key", key)


def alarm_candidates(df: DataFrame, key_mode: str = "content") -> DataFrame:
    """Overdue complaints with a department, keyed; others never alarm."""
    return alert_key(df.filter(F.col("is_overdue") & F.col("dept").isNotNull()), key_mode)


def known_keys(state: DataFrame) -> DataFrame:
    """Distinct keys of an alert state table."""
    return state.select("alert_key").distinct()


def key_counts(candidates: DataFrame) -> DataFrame:
    """Overdue complaints per (department, key): all an alarm check needs."""
    return candidates.groupBy("dept", "alert_key").agg(F.count(F.lit(1)).alias("_rows"))


def groups_from_keys(per_key: DataFrame, state: DataFrame) -> DataFrame:
    """Per department, from :func:`key_counts`: overdue rows, distinct keys,
    keys never alerted and whether it alarms.  A key alerted from any
    department counts as known."""
    known = known_keys(state).withColumn("_known", F.lit(True))
    j = per_key.join(known, "alert_key", "left")
    g = j.groupBy("dept").agg(
        F.sum("_rows").cast("bigint").alias("overdue_rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("_known").isNull()).alias("new_keys"),
    )
    return g.withColumn("alarm", F.col("new_keys") > 0)


def subject_counts(candidates: DataFrame) -> DataFrame:
    """Complaints per department, subject, registration time and first check
    that sees them (``since``): all that a series of checks needs."""
    keys = ["dept", subject_expr().alias("subject"), "registered_at", "since"]
    return candidates.groupBy(*keys).agg(F.sum("complaints").alias("_rows"))


def keys_by_check(
    counts: DataFrame, checks: Column, overdue_after: int = OVERDUE_AFTER_DAYS, state: DataFrame | None = None
) -> DataFrame:
    """Keys of the overdue complaints of :func:`subject_counts` at each of ``checks``.

    ``checks`` is an array of (``run_id``, ``checked_at``).  Returns both with
    ``subject``, ``dept``, ``alert_key`` and ``_rows``.  Keys of ``state``
    (``alert_key``, ``checked_at``) come along without a department.

    Rows are dealt out by subject before they are multiplied by the checks, so
    what follows can group by subject and key without moving the keys.
    """
    known = "struct<run_id: string, checked_at: timestamp_ntz>"
    rows = counts.withColumns({"alert_key": F.lit(None).cast("string"), "_known": F.lit(None).cast(known)})
    if state is not None:
        rows = rows.unionByName(state.select(
            F.regexp_extract("alert_key", r"(?s)^(.*)\|", 1).alias("subject"), "alert_key",
            F.struct(F.lit(None).cast("string").alias("run_id"), "checked_at").alias("_known"),
        ), allowMissingColumns=True)

    def is_due(check: Column) -> Column:
        at = check["checked_at"]
        return (at >= F.col("since")) & (days_between("registered_at", at) >= overdue_after)

    due = F.when(F.col("_known").isNull(), F.filter(checks, is_due)).otherwise(F.array("_known"))
    # A fixed number of partitions: small ones would be joined before they grow.
    n = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(n, "subject").withColumn("check", F.explode(due)).select("*", "check.*")
    key = F.concat_ws("|", "subject", days_between("registered_at", F.col("checked_at")).cast("string"))
    return rows.select("run_id", "checked_at", "subject", "dept", F.coalesce("alert_key", key).alias("alert_key"), "_rows")


def groups_by_check(keys: DataFrame) -> DataFrame:
    """Per check and department, from :func:`keys_by_check` with the alert state:
    overdue rows and whether it alarms.

    The first check that meets an unknown key alarms every department that has
    it, which makes the key known to all later checks.  So a key is new at its
    first check only, unless the state has it by then.
    """
    seen = F.struct("checked_at", F.col("dept").isNotNull())  # at one time, the state comes first
    first = F.min(seen).over(Window.partitionBy("subject", "alert_key"))
    own = keys.withColumn("_new", seen == first).filter(F.col("dept").isNotNull())
    return own.groupBy("run_id", "checked_at", "dept").agg(
        F.sum("_rows").cast("bigint").alias("overdue_rows"), F.max("_new").alias("alarm")
    )


def unalerted_groups(candidates: DataFrame, state: DataFrame) -> DataFrame:
    """Per department: overdue rows, distinct keys, keys never alerted and
    whether it alarms."""
    return groups_from_keys(key_counts(candidates), state)


def route_alarms(depts: DataFrame, routes: DataFrame, default_route: str = DEFAULT_ROUTE) -> DataFrame:
    """Recipient per department: its own route, else the default route.

    The own route is an equi-join against the small routing table; the
    default recipient is a single value, read as a scalar subquery.
    """
    own = F.broadcast(routes.select(F.col("dept"), F.col("recipient").alias("_own")))
    fallback = routes.filter(F.col("dept") == default_route).agg(F.min("recipient")).scalar()
    j = depts.join(own, "dept", "left")
    return j.select(
        "*",
        F.coalesce(F.col("_own"), fallback).alias("recipient"),
        F.col("_own").isNull().alias("by_default"),
    ).drop("_own")


def alarm_outbox(groups: DataFrame, routes: DataFrame, *check: str) -> DataFrame:
    """One message per alarming department: complaints covered and recipient.

    ``check`` names the columns that tell the checks of ``groups`` apart, if
    there are several."""
    alarming = groups.filter("alarm").select(*check, "dept", F.col("overdue_rows").alias("complaints"))
    return route_alarms(alarming, routes).select(*check, "dept", "complaints", "recipient")


def alarm_subjects(outbox: DataFrame, organisation: str = "Quality") -> DataFrame:
    """A message subject per outbox row, such as ``Quality - 3 overdue
    complaints in QA`` (singular for one)."""
    noun = F.when(F.col("complaints") == 1, "complaint").otherwise("complaints")
    subject = F.format_string(
        "%s - %d overdue %s in %s", F.lit(organisation), F.col("complaints"), noun, F.col("dept")
    )
    return outbox.withColumn("subject", subject)


def alarm_digest(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Every overdue complaint of each alarming department, for the message."""
    alarming = groups.filter("alarm").select("dept")
    rows = candidates.join(alarming, "dept", "left_semi")
    return rows.select(
        "dept", "source_id", "sr_no", "customer", "issue",
        day_label("registered_at").alias("registered"), "days_open",
    )


def alarmed_keys(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Distinct keys of every overdue complaint of the alarming departments."""
    alarming = groups.filter("alarm").select("dept")
    return candidates.join(alarming, "dept", "left_semi").select("alert_key").distinct()


def merge_alert_state(state: DataFrame, new_keys: DataFrame) -> DataFrame:
    """Old keys plus newly alerted keys, each once, marking the new ones."""
    old = known_keys(state).withColumn("_old", F.lit(True))
    merged = old.join(new_keys.select("alert_key").distinct(), "alert_key", "full")
    return merged.select("alert_key", F.col("_old").isNull().alias("is_new"))


def alert_state_summary(state: DataFrame) -> DataFrame:
    """Per key: when it was first alerted and in how many runs."""
    return state.groupBy("alert_key").agg(
        F.min("alerted_at").alias("first_alerted_at"),
        F.count_distinct("run_id").alias("runs"),
    )


def alarm_log_summary(log: DataFrame) -> DataFrame:
    """Alarms sent, departments alarmed and complaints covered."""
    return log.agg(
        F.count(F.lit(1)).alias("alarms"),
        F.count_distinct("dept").alias("departments"),
        F.coalesce(F.sum("complaints"), F.lit(0)).cast("bigint").alias("complaints"),
    )


def department_alarm_history(log: DataFrame) -> DataFrame:
    """Per department: runs, complaints covered, first and last alarm and
    recipients; a row logged twice counts once."""
    return log.distinct().groupBy("dept").agg(
        F.count_distinct("run_id").alias("runs"),
        F.coalesce(F.sum("complaints"), F.lit(0)).cast("bigint").alias("complaints"),
        F.min("logged_at").alias("first_logged"),
        F.max("logged_at").alias("last_logged"),
        F.count_distinct("recipient").alias("recipients"),
    )


def escalated(overdue: DataFrame, log: DataFrame, as_of) -> DataFrame:
    """Overdue complaints whose first alarm is 72 hours old, with ``first_alarm`` and ``alarms``.

    An alarm covers the complaints of its department that were overdue then; a
    department alarmed twice by one run was alarmed once.  Alarms are matched to
    the distinct registration times of a department, not to its complaints, so
    the window sees few rows however many complaints a department has.
    """
    rows = overdue.filter(F.col("registered_at").isNotNull() & F.col("dept").isNotNull())
    due = F.col("registered_at") + F.expr(f"INTERVAL {ACTION_WITHIN_HOURS} HOURS")
    alarms = log.filter(F.col("logged_at") <= to_ntz(as_of)).groupBy("run_id", "dept").agg(F.min("logged_at").alias("at"))
    times = rows.select("dept", "registered_at").distinct().withColumn("at", due).unionByName(
        alarms.select("dept", F.lit(None).cast("timestamp_ntz").alias("registered_at"), "at")
    )
    is_alarm = F.col("registered_at").isNull()
    # From the latest time back: what a row has seen are the alarms at its time or later.
    later = Window.partitionBy("dept").orderBy(F.desc("at"), F.desc(is_alarm)).rowsBetween(Window.unboundedPreceding, 0)
    covered = times.withColumns({
        "first_alarm": F.min(F.when(is_alarm, F.col("at"))).over(later), "alarms": F.count_if(is_alarm).over(later)
    })
    patience = to_ntz(as_of) - F.expr(f"INTERVAL {ESCALATE_AFTER_HOURS} HOURS")
    covered = covered.filter(~is_alarm & (F.col("first_alarm") <= patience)).drop("at")
    return rows.join(covered, ["dept", "registered_at"])
