"""Report headlines of every kind, attachments and exports."""

from __future__ import annotations

from pyspark.sql.readwriter import DataFrameWriter

from loomwatch.operators.enrich import enrich
from loomwatch.operators.reports import REPORT_TITLES, source_reports
from loomwatch.plans import exports, reports
from loomwatch.plans.complaints import register_canonical
from loomwatch.plans.statements import COMMON_ONLY
from loomwatch.sources.sinks import write_table
from tests.builders import register
from tests.compare import duck

KIND_FILTERS = {
    "weekly": "true", "critical": "is_critical", "rejected": "is_rejected", "overdue": "is_overdue",
    "repeat": "is_repeat", "department": "true", "customer": "true", "issue": "true",
}


def test_headlines_of_every_kind(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    con = duck(folder)
    got = {r.kind: r for r in reports.build_report(spark, folder, out_dir=str(tmp_path)).collect()}
    assert set(got) == set(KIND_FILTERS)
    for kind, cond in KIND_FILTERS.items():
        total, critical, rejected, overdue = con.sql(COMMON_ONLY + f"""
            SELECT count(*), count(*) FILTER (is_critical), count(*) FILTER (is_rejected),
              count(*) FILTER (is_overdue) FROM enriched WHERE {cond}""").fetchall()[0]
        r = got[kind]
        assert (r.total, r.critical, r.rejected, r.overdue) == (total, critical, rejected, overdue)
        assert (r.shown, r.more) == (min(total, 12), max(total - 12, 0))
        assert r.title == REPORT_TITLES[kind] and r.subject == f"Quality - {r.title} - 30 June 2026"
    attached = spark.read.parquet(str(tmp_path / "attachments"))
    per_kind = {r.kind: r["count"] for r in attached.groupBy("kind").count().collect()}
    assert {k: per_kind.get(k, 0) for k in KIND_FILTERS} == {k: got[k].total for k in KIND_FILTERS}


def test_exports_read_back_whole(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    rows = exports.export_table(spark, folder, out_dir=str(tmp_path)).collect()
    assert len(rows) == 15
    by_result = {}
    for r in rows:
        by_result.setdefault(r.result, set()).add((r.rows, r.columns))
    assert all(len(v) == 1 for v in by_result.values()), by_result


def test_rows_of_several_folders_are_written_unsorted(spark, tmp_path, monkeypatch):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before, seen, write = spark.conf.get(name), [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda w, path: (seen.append(int(spark.conf.get(name))), write(w, path)))
    write_table(spark.range(50).selectExpr("id", "id % 5 AS kind"), str(tmp_path / "t"), partition_by=["kind"])
    assert seen[0] > 5 and spark.conf.get(name) == before
    assert spark.read.parquet(str(tmp_path / "t")).where("id % 5 = kind").count() == 50


def test_details_sort_only_the_first_stretches(spark, capsys):
    rows = [(i * 7, "6/1/2026", f"c{i}", "Holes", "QA", "Rejected" if i % 500 == 499 else "Closed", "done") for i in range(6000)]
    made = source_reports(enrich(register_canonical(register(spark, rows[::-1])), "2026-06-30 12:00:00"))
    got = {r.kind: r for r in made.collect()}
    assert [d.customer for d in got["weekly"].details] == [f"c{i}" for i in range(12)]
    assert [d.customer for d in got["rejected"].details] == [f"c{i}" for i in range(499, 6000, 500)]
    assert (got["weekly"].more, got["rejected"].more, got["overdue"].details) == (5988, 0, [])
    made.explain()
    assert "LeftSemi" in capsys.readouterr().out
