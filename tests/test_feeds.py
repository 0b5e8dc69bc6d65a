"""Account feeds: header variants, broken files and CSV field splitting."""

from __future__ import annotations

from pyspark.sql import functions as F

from loomwatch.functions import csv_fields
from loomwatch.operators.enrich import enrich
from loomwatch.plans.complaints import canonical_complaints
from loomwatch.sources import feeds
from tests.builders import feed, register, registry


def test_csv_fields_keep_quoted_commas_and_empty_fields(spark):
    lines = ['a,"b, c",,"say ""hi""",', ",x", "", 'one']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r.f for r in df.select(csv_fields("line").alias("f")).collect()]
    assert got == [["a", "b, c", "", 'say "hi"', ""], ["", "x"], [""], ["one"]]


def test_minimal_header_uses_fallbacks(spark):
    lines = feed(spark, {"feeds/k/e.csv": ["id,ref,when,Complian", "851,r,05/17/2025,Holes"]})
    reg = registry(spark, [("KEY ACCOUNT", "feeds/k/")])
    (row,) = enrich(canonical_complaints(register(spark, []), lines, reg), "2025-06-01").collect()
    assert (row.sr_no, str(row.registered_at), row.issue) == ("851", "2025-05-17 00:00:00", "Holes")
    assert (row.decision, row.dept, row.customer, row.has_action_col) == ("Pending", "Unknown", "KEY ACCOUNT", False)


def test_header_matching_ignores_case_where_allowed(spark):
    header = "SRNO,x,CTG RECD DATE,qa DECISION,complaint desc,Corrective steps"
    lines = feed(spark, {"feeds/o/e.csv": [header, "B1,0,01/02/2026,rejected,Holes,done"]})
    (lay,) = feeds.feed_layouts(lines, registry(spark, [("O", "feeds/o/")])).collect()
    assert (lay.decision_header, lay.issue_header, lay.action_header) == ("qa DECISION", "complaint desc", "Corrective steps")
    (row,) = feeds.read_account_feed(lines, registry(spark, [("O", "feeds/o/")])).collect()
    assert (row.decision_raw, row.issue, row.corrective_action) == ("rejected", "Holes", "done")


def test_rows_without_issue_column_are_repeats(spark):
    lines = feed(spark, {"feeds/n/e.csv": ["SRNO,ref,CTG RECD DATE", "B1,a,01/02/2026", "B2,b,01/03/2026"]})
    rows = enrich(canonical_complaints(register(spark, []), lines, registry(spark, [("N", "feeds/n/")])), "2026-02-01").collect()
    assert [(r.issue, r.customer, r.repeat_count) for r in rows] == [("", "N", 2), ("", "N", 2)]


def test_broken_feeds_add_no_rows_and_do_not_stop_others(spark):
    files = {
        "feeds/good/e.csv": ["Sr no,Ref,Date,Name,Complaint desc,Dept\r", "B1,r,01/02/2026,Acme,Holes,QA\r", "\r", "B2,r\r"],
        "feeds/two/e.csv": ["Sr no,Remarks", "B1,x"],
        "feeds/stray/e.csv": ["Sr no,Ref,Date", "B1,r,01/02/2026"],
    }
    reg = registry(spark, [("GOOD", "feeds/good/"), ("TWO", "feeds/two/"), ("GONE", "feeds/gone/")])
    lines = feed(spark, files)
    rows = feeds.read_account_feed(lines, reg).orderBy("line_no").collect()
    assert [(r.source_id, r.sr_no, r.dept) for r in rows] == [("GOOD", "B1", "QA"), ("GOOD", "B2", None)]
    status = {r.source_id: (r.files, r.rows, r.status) for r in feeds.feed_status(lines, reg).collect()}
    assert status == {"GOOD": (1, 2, "found"), "TWO": (1, 0, "unusable"), "GONE": (0, 0, "missing")}
    checks = {r.file_path: (r.data_lines, r.blank, r.short, r.repeated) for r in feeds.feed_line_checks(lines, reg).collect()}
    assert checks == {"feeds/good/e.csv": (3, 1, 1, 0), "feeds/two/e.csv": (1, 0, 0, 0)}


def test_longest_registry_prefix_wins(spark):
    lines = feed(spark, {"feeds/a/b/e.csv": ["id,ref,when", "1,r,01/02/2026"]})
    reg = registry(spark, [("OUTER", "feeds/a/"), ("INNER", "feeds/a/b/")])
    (lay,) = feeds.feed_layouts(lines, reg).collect()
    assert lay.source_id == "INNER"
    assert feeds.feed_status(lines, reg).filter(F.col("files") == 1).count() == 2


def test_timeline_falls_back_to_root_cause_without_action_column(spark):
    from loomwatch.operators.browse import complaint_timeline

    files = {
        "feeds/c/e.csv": ["SRNO,ref,CTG RECD DATE,Route Cause Analysis", "B1,r,01/02/2026,Loose tension"],
        "feeds/d/e.csv": ["SRNO,ref,CTG RECD DATE,Route Cause Analysis,Corrective action", "B2,r,01/02/2026,Loose tension,"],
    }
    reg = registry(spark, [("C", "feeds/c/"), ("D", "feeds/d/")])
    rows = enrich(canonical_complaints(register(spark, []), feed(spark, files), reg), "2026-02-01")
    stage2 = {r.sr_no: (r.detail, r.done) for r in complaint_timeline(rows).filter("stage_no = 2").collect()}
    assert stage2 == {"B1": ("Loose tension", True), "B2": ("Pending", False)}
