"""The alarm replay equals checks computed one at a time in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from loomwatch.plans import alarms
from loomwatch.sources import versions
from tests.compare import alarm_sequence, duck


def test_replay_matches_checks_run_one_at_a_time(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    ticks = list(alarms.daily_ticks())
    got = Counter(
        (r.tick.isoformat(), r.dept, r.complaints, r.recipient)
        for r in alarms.alarm_replay(spark, folder, ticks=ticks, store=str(tmp_path / "r")).collect()
    )
    assert got == alarm_sequence(duck(folder), ticks)
    assert got  # the month does raise alarms


def test_a_series_of_checks_counts_complaints_and_commits_a_few_times_only(spark, data_root, tmp_path):
    store = str(tmp_path / "r")
    ticks = list(alarms.daily_ticks())
    alarms.alarm_replay(spark, f"{data_root}/sf0.001", ticks=ticks, store=store)
    assert alarms.completed_runs(spark, store) == {alarms.run_id_at(t) for t in ticks}
    assert versions.current(spark, store).number == len(ticks) / alarms.CHECKS_AT_ONCE


def test_checks_computed_together_equal_checks_run_singly(spark, tmp_path, monkeypatch):
    day = [dt.datetime(2026, 6, d) for d in range(1, 5)]
    # Made-up complaints: keys shared by departments, parts with bars, missing parts, late arrivals.
    rows = [
        ("a", "x", "QA", day[0], day[0], 2), ("a", "x", "Yarn", day[1], day[1], 1), ("a", "x", "Packing", day[0], day[3], 1),
        ("a|x", None, "QA", day[1], day[1], 1), ("a", "x|nan", "Yarn", day[0], day[3], 1), (None, "y\nz", "Dyeing", day[2], day[2], 3),
    ]
    names = "customer string, issue string, dept string, registered_at timestamp_ntz, received_at timestamp_ntz, complaints int"
    cand = spark.createDataFrame(rows, names)
    state = spark.createDataFrame([("nan|y\nz|3",), ("no bars",), ("a|x|2",), (None,)], "alert_key string")
    routes = spark.createDataFrame([("QA", "qa@example.com"), ("Other", "office@example.com")], "dept string, recipient string")
    ticks = [dt.datetime(2026, 6, d, 12) for d in range(2, 9)]

    known, want = {r.alert_key for r in state.collect()}, Counter()
    for t in ticks:
        keys = {}
        for customer, issue, dept, since, received, n in rows:
            age = (t - since).days
            if received <= t and age >= 2:
                keys.setdefault(dept, Counter())[f"{customer or 'nan'}|{issue or 'nan'}|{age}"] += n
        alarmed = {d: k for d, k in keys.items() if set(k) - known}
        want.update((t, d, sum(k.values())) for d, k in alarmed.items())
        known.update(*alarmed.values())
    for at_once in (1, 3, 10):
        monkeypatch.setattr(alarms, "CHECKS_AT_ONCE", at_once)
        store = str(tmp_path / str(at_once))
        alarms.run_checks(spark, lambda: cand, state, routes, store, ticks)
        got = alarms.alarms_at(spark, store, ticks).collect()
        assert Counter((r.tick, r.dept, r.complaints) for r in got) == want
        raised = {r.alert_key for r in alarms.alerted_keys(spark, store).collect()}
        assert raised | {r.alert_key for r in state.collect()} == known
