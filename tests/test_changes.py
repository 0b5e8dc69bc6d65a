"""Complaints that turned critical, and columns that feeds carry along, by hand."""

from __future__ import annotations

import datetime as dt

from loomwatch.operators.changes import newly_critical
from loomwatch.sources.feeds import feed_extras
from tests.builders import feed, registry, table

BEFORE, AFTER = dt.datetime(2026, 6, 20), dt.datetime(2026, 6, 25)
SINCE, NOW = "2026-06-23 12:00:00", "2026-06-30 12:00:00"


def _register(spark, rows):
    keys = ("sr_no", "received_at", "register_date", "customer", "issue", "qa_decision", "corrective_action")
    return table(spark, "register_rows", [{**dict(zip(keys, r)), "dept": "QA"} for r in rows])


def test_reasons_of_turned_complaints(spark):
    rows = [
        (1, BEFORE, "06/22/2026", "Elm", "Holes", None, None),  # one day old then
        (2, BEFORE, "06/01/2026", "Elm", "Shade", "Closed", "done"),  # repeated by row 3
        (3, AFTER, "06/24/2026", "Elm", "Shade", "rejected", None),
        (4, BEFORE, "06/01/2026", "Oak", "Holes", "rejected", None),  # critical all along
        (5, AFTER, "06/29/2026", "Oak", "Stain", None, None),  # not critical yet
        (6, dt.datetime(2026, 7, 1), "06/01/2026", "Oak", "Stain", "rejected", None),  # not received yet
        (7, BEFORE, None, None, "Holes", None, None),
    ]
    got = {r.sr_no: (r.is_new, r.reasons) for r in newly_critical(_register(spark, rows), SINCE, NOW).collect()}
    assert got == {"1": (False, ["overdue"]), "2": (False, ["repeat"]), "3": (True, ["rejected", "overdue", "repeat"])}


def test_names_missing_at_first_only(spark):
    # Without any name all complaints count as one customer's; row 3 brings the first name.
    rows = [(i, BEFORE, None, None, "Holes", "Closed", None) for i in (1, 2)] + [(3, AFTER, None, "Elm", "Holes", None, None)]
    assert newly_critical(_register(spark, rows), SINCE, NOW).collect() == []
    got = newly_critical(_register(spark, [*rows[:1], (2, AFTER, None, None, "Holes", None, None)]), SINCE, NOW).collect()
    assert sorted((r.sr_no, r.customer, r.is_new, r.reasons) for r in got) == [("1", "", False, ["repeat"]), ("2", "", True, ["repeat"])]


def test_extra_columns_of_feeds(spark):
    files = {
        "feeds/acme/a.csv": ["SRNO,Note,CTG RECD DATE,Dept,Note,Note.1,Dept", 'B1,"a, b",06/01/2026,QA, x ,,Yarn,beyond', "B2"],
        "feeds/acme/b.csv": ["id,x,date", "1,2,3"],
        "feeds/acme/c.csv": ["id,date", "1,2"],
        "feeds/acme/d.csv": ["id,Dept,date", "1,QA,3", ""],
    }
    got = {(r.file_path[-5:], r.line_no): (r.source_id, r.sr_no, r.extras) for r in
           feed_extras(feed(spark, files), registry(spark, [("Acme", "feeds/acme/")])).collect()}
    assert got == {
        ("a.csv", 1): ("Acme", "B1", {"Note": "a, b", "Note.2": " x ", "Note.1": None, "Dept.1": "Yarn"}),
        ("a.csv", 2): ("Acme", "B2", {"Note": None, "Note.2": None, "Note.1": None, "Dept.1": None}),
        ("b.csv", 1): ("Acme", "1", {"x": "2"}),
        ("d.csv", 1): ("Acme", "1", {}),
    }
