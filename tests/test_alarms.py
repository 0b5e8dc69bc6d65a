"""Alarm runs: the new-key test, routing, idempotent reruns and replay."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from loomwatch.functions.dates import as_datetime
from loomwatch.operators import alarms
from loomwatch.operators.enrich import enrich
from loomwatch.plans import alarms as alarm_jobs
from loomwatch.plans.complaints import canonical_complaints
from loomwatch.sources import versions
from loomwatch.sources.tables import SCHEMAS
from tests.builders import feed, register, registry, table
from tests.compare import alarm_sequence, duck
from tests.test_enrichment import EDGE_FEED, EDGE_REGISTER

# Invented routing table; addresses use the reserved example domain.
ROUTES = [
    ("QA", "qa@example.com"), ("Packing", "packing@example.com"),
    ("Yarn", "yarn@example.com"), ("Other", "office@example.com"),
]


def _routes(spark):
    return table(spark, "dept_routes", [{"dept": d, "recipient": r} for d, r in ROUTES])


def _outbox(rows):
    return sorted((r.dept, r.complaints) for r in rows)


def test_three_runs_from_empty_state(spark, tmp_path):
    canon = canonical_complaints(
        register(spark, EDGE_REGISTER), feed(spark, EDGE_FEED), registry(spark, [("Acme", "feeds/acme/")])
    )
    empty = spark.createDataFrame([], SCHEMAS["alert_keys"])
    store = str(tmp_path / "alarms")

    def run(as_of, rid):
        cand = alarms.alarm_candidates(enrich(canon, as_of))
        return alarm_jobs.run_check(spark, cand, empty, _routes(spark), store, rid, as_of).collect()

    first = run("2026-06-10 12:00:00", "r1")
    assert _outbox(first) == [("QA", 2), ("Yarn", 1)]
    assert run("2026-06-10 12:10:00", "r2") == []
    # Ages moved on: QA and Yarn have new keys.  Packing's one overdue row
    # reuses the key row 1 raised yesterday, so Packing stays silent.
    assert _outbox(run("2026-06-11 12:00:00", "r3")) == [("QA", 2), ("Yarn", 1)]
    # Rerunning a run id rewrites that run and gives the same outbox.
    assert _outbox(run("2026-06-10 12:00:00", "r1")) == [("QA", 2), ("Yarn", 1)]
    log = alarm_jobs.alarm_log(spark, store).collect()
    assert sorted((r.run_id, r.dept) for r in log) == [
        ("r1", "QA"), ("r1", "Yarn"), ("r3", "QA"), ("r3", "Yarn"),
    ]


def test_rerun_of_an_older_run_ignores_later_runs(spark, tmp_path):
    cand = spark.createDataFrame([("QA", "a|x|3")], "dept string, alert_key string")
    empty = spark.createDataFrame([], SCHEMAS["alert_keys"])

    def run(rid, as_of):
        return _outbox(alarm_jobs.run_check(spark, cand, empty, _routes(spark), str(tmp_path), rid, as_of).collect())

    assert run("later", "2026-06-11 12:00:00") == [("QA", 1)]
    assert run("older", "2026-06-10 12:00:00") == [("QA", 1)]
    assert run("latest", "2026-06-12 12:00:00") == []


def test_record_keys_let_the_newer_complaint_alarm(spark, tmp_path):
    canon = canonical_complaints(
        register(spark, EDGE_REGISTER), feed(spark, EDGE_FEED), registry(spark, [("Acme", "feeds/acme/")])
    )
    empty = spark.createDataFrame([], SCHEMAS["alert_keys"])
    store = str(tmp_path / "alarms")

    def run(as_of, rid):
        cand = alarms.alarm_candidates(enrich(canon, as_of), "record")
        return alarm_jobs.run_check(spark, cand, empty, _routes(spark), store, rid, as_of).collect()

    assert _outbox(run("2026-06-10 12:00:00", "r1")) == [("QA", 2), ("Yarn", 1)]
    assert run("2026-06-10 12:10:00", "r2") == []
    assert _outbox(run("2026-06-11 12:00:00", "r3")) == [("Packing", 1), ("QA", 2), ("Yarn", 1)]


def test_department_without_route_uses_default(spark):
    depts = spark.createDataFrame([("QA",), ("Dyeing",)], "dept string")
    got = {r.dept: (r.recipient, r.by_default) for r in alarms.route_alarms(depts, _routes(spark)).collect()}
    assert got == {"QA": ("qa@example.com", False), "Dyeing": ("office@example.com", True)}


def test_one_new_key_resends_the_whole_department(spark):
    cand = spark.createDataFrame(
        [("QA", "a|x|3"), ("QA", "b|y|4"), ("QA", "b|y|4"), ("Yarn", "a|x|3")], "dept string, alert_key string"
    )
    state = spark.createDataFrame([("a|x|3",)], "alert_key string")
    got = {
        r.dept: (r.overdue_rows, r.keys, r.new_keys, r.alarm)
        for r in alarms.unalerted_groups(cand, state).collect()
    }
    assert got == {"QA": (3, 2, 1, True), "Yarn": (1, 1, 0, False)}


def test_alarm_check_reruns_and_second_run(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    store = str(tmp_path / "check")
    first = _outbox(alarm_jobs.alarm_check(spark, folder, store=store).collect())
    again = _outbox(alarm_jobs.alarm_check(spark, folder, store=store).collect())
    assert first == again and first
    assert alarm_jobs.alarm_check(spark, folder, run_id="second", store=store).collect() == []
    state = alarm_jobs.alerted_keys(spark, store)
    assert state.count() == state.select("alert_key").distinct().count()


def test_replay_resumes_where_it_stopped(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    ticks = list(alarm_jobs.daily_ticks())[:6]
    whole = alarm_jobs.alarm_replay(spark, folder, ticks=ticks, store=str(tmp_path / "a")).collect()
    part = str(tmp_path / "b")
    alarm_jobs.alarm_replay(spark, folder, ticks=ticks[:2], store=part)
    resumed = alarm_jobs.alarm_replay(spark, folder, ticks=ticks, store=part).collect()
    assert sorted(whole) == sorted(resumed)


def test_runners_of_one_check_alarm_once(spark, tmp_path):
    cand = spark.createDataFrame([("QA", "a|x|3")], "dept string, alert_key string")
    empty = spark.createDataFrame([], SCHEMAS["alert_keys"])
    when = "2026-06-10 12:00:00"

    def run(_):
        return alarm_jobs.run_check(spark, cand, empty, _routes(spark), str(tmp_path), "r", when, repeat=False).collect()

    with ThreadPoolExecutor(3) as pool:
        sent = [r for rows in pool.map(run, range(3)) for r in rows]
    assert [(r.dept, r.complaints) for r in sent] == [("QA", 1)]
    assert len(alarm_jobs.alarm_log(spark, str(tmp_path)).collect()) == 1


def test_log_after_three_checks(spark, data_root, tmp_path):
    for name in ("sf0.001", "odd"):
        folder, store = f"{data_root}/{name}", str(tmp_path / name)
        rows = alarm_jobs.alarm_log_after_checks(spark, folder, store=store).collect()
        ticks = [as_datetime(t) for t in alarm_jobs.CONSECUTIVE_CHECKS]
        new = Counter((r.logged_at.isoformat(), r.dept, r.complaints, r.recipient) for r in rows if r.is_new)
        assert new == alarm_sequence(duck(folder), ticks) and new
        assert not any(r.logged_at == ticks[1] for r in rows if r.is_new)
        old = Counter(tuple(r)[:4] for r in rows if not r.is_new)
        history = duck(folder).sql("SELECT logged_at, dept, complaints, recipient FROM alarm_history").fetchall()
        assert old == Counter(history)
        assert alarm_jobs.alarm_log_summary(spark, folder, store).first().alarms == len(rows)
        assert sorted(alarm_jobs.alarm_log_after_checks(spark, folder, store=store).collect(), key=str) == sorted(rows, key=str)


def test_many_runs_are_kept_in_few_parts(spark, tmp_path):
    cand = spark.createDataFrame([("QA", "a|x|3")], "dept string, alert_key string")
    empty = spark.createDataFrame([], SCHEMAS["alert_keys"])
    for i in range(12):
        alarm_jobs.run_check(spark, cand, empty, _routes(spark), str(tmp_path), f"r{i}", f"2026-06-{10 + i} 12:00:00")
    assert alarm_jobs.completed_runs(spark, str(tmp_path)) == {f"r{i}" for i in range(12)}
    assert len(versions.current(spark, str(tmp_path)).parts) < 8
    assert len(alarm_jobs.alarm_log(spark, str(tmp_path)).collect()) == 1
