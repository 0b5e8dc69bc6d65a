"""Expected values written by hand for cases that once went wrong."""

from __future__ import annotations

from loomwatch.functions.text import csv_fields
from loomwatch.plans import browse, dashboard
from loomwatch.session import checkpoint_dir
from tests.builders import feed, register, registry


def test_csv_fields_keep_long_and_mixed_quoting(spark):
    long = "a," * 50_000
    lines = {
        f'1,"{long}",2': ["1", long, "2"],
        '"x"y,z': ["xy", "z"],
        'a "b,c" d,e': ['a "b,c" d', "e"],
        '"say ""hi""",': ['say "hi"', ""],
        '"open,end': ['"open', "end"],
        "": [""],
    }
    rows = spark.createDataFrame([(k,) for k in lines], "line string")
    assert {r.line: r.fields for r in rows.select("line", csv_fields("line").alias("fields")).collect()} == lines


def test_state_folder_is_the_configured_one(spark):
    assert checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def _folder(tmp_path, **tables):
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_register_without_names_has_no_repeated_pairs(spark, tmp_path):
    rows = [(i, "06/01/2026", None, "Holes", "QA", None, None) for i in (1, 2)]
    folder = _folder(tmp_path, register_rows=register(spark, rows))
    assert browse.distinct_repeats(spark, folder).collect() == []
    feed(spark, {}).write.parquet(str(tmp_path / "feed_lines.parquet"))
    registry(spark, []).write.parquet(str(tmp_path / "feed_registry.parquet"))
    sections = {r.section for r in browse.active_alarm_feed(spark, folder).collect()}
    assert sections == {"overdue_common"}


def test_an_account_can_be_browsed_by_name(spark, tmp_path):
    # Invented complaints of one register customer and two accounts.
    header = "SRNO,Complaint reference no.,CTG RECD DATE,Name,Complaint Description,Dept,QA decision,Corrective action"
    files = {
        "feeds/acme/a.csv": [header, "B1,r,06/08/2026,,Holes,QA,Rejected,", "B2,r,06/08/2026,,Holes,Yarn,,"],
        "feeds/birch/b.csv": [header, "B1,r,06/08/2026,,Holes,QA,Rejected,"],
    }
    folder = _folder(
        tmp_path,
        register_rows=register(spark, [(1, "06/01/2026", "Elm", "Shade", "QA", "rejected", None)]),
        feed_lines=feed(spark, files),
        feed_registry=registry(spark, [("Acme", "feeds/acme/"), ("Birch", "feeds/birch/")]),
    )
    found = browse.filter_complaints(spark, folder, source="Acme", depts=[], decisions=[]).collect()
    assert sorted((r.sr_no, r.customer, r.decision) for r in found) == [
        ("B1", "Acme", "Rejected"), ("B2", "Acme", "Pending"),
    ]
    assert [r.sr_no for r in browse.filter_complaints(spark, folder).collect()] == ["1"]
    assert dashboard.selection_kpis(spark, folder, source="Acme").first()[0] == 1
