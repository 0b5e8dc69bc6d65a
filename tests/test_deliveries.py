"""Deliveries taken in one by one equal full loads."""

from __future__ import annotations

import datetime as dt

from loomwatch.operators.metrics import overview_kpis
from loomwatch.plans import deliveries
from loomwatch.plans.complaints import LOADED_COLUMNS, register_canonical
from loomwatch.plans.statements import LOADED_COMPLAINTS_SQL, OVERVIEW_KPIS_SQL, enriched_at
from tests.builders import register
from tests.compare import diff, duck


def test_every_month_equals_a_full_load(spark, data_root, tmp_path):
    folder, store = f"{data_root}/odd", str(tmp_path / "store")
    rows = {r.delivery: r for r in deliveries.incremental_load(spark, folder, store=store).collect()}
    con = duck(folder)
    months = con.sql("SELECT date_trunc('month', received_at)::DATE, count(*) FROM register_rows GROUP BY 1 ORDER BY 1").fetchall()
    assert [(r.delivery, r.added) for r in sorted(rows.values())] == months
    for month, _ in months[::6] + months[-1:]:
        end = f"(TIMESTAMP '{month}' + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND)"
        sql = enriched_at("TIMESTAMP '2026-06-30 12:00:00'", True, end)
        want = con.sql(sql + "SELECT count(*), count(*) FILTER (is_repeat), count(*) FILTER (is_critical) FROM enriched").fetchall()[0]
        assert (rows[month].total, rows[month].repeats, rows[month].critical) == want
    assert sorted(deliveries.incremental_load(spark, folder, store=store).collect()) == sorted(rows.values())

    stored = deliveries.stored_complaints(spark, store)
    problem = diff(stored.select(*LOADED_COLUMNS), con, LOADED_COMPLAINTS_SQL) or diff(overview_kpis(stored), con, OVERVIEW_KPIS_SQL)
    assert not problem, problem
    plan = overview_kpis(stored)._jdf.queryExecution().optimizedPlan().toString()
    assert "feed_lines" not in plan and "register_rows" not in plan


def test_older_complaints_turn_critical(spark, tmp_path):
    def rows(*given):
        return register_canonical(register(spark, [(i, "06/29/2026", name, issue, "QA", None, None) for i, name, issue in given]))

    def log():
        return [tuple(r)[1:] for r in sorted(deliveries.delivery_log(spark, str(tmp_path)).collect())]

    first, second, third = (dt.date(2026, m, 1) for m in (1, 2, 3))
    # Without any name, complaints of one issue are repeats; the first name undoes that.
    deliveries.take_delivery(spark, str(tmp_path), rows((1, None, "Holes"), (2, None, "Shade")), first)
    deliveries.take_delivery(spark, str(tmp_path), rows((3, None, "Holes"), (4, None, None)), second)
    assert log() == [(2, 2, 0, 0, 0), (2, 4, 2, 2, 1)]
    deliveries.take_delivery(spark, str(tmp_path), rows((5, "Elm", "Holes"), (6, "Elm", "Holes")), third)
    deliveries.take_delivery(spark, str(tmp_path), rows((7, "Elm", "Holes")), third)
    assert log()[2:] == [(2, 6, 2, 2, 0)]
