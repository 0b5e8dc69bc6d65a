"""Enrichment rules on an invented edge fixture, checked by hand."""

from __future__ import annotations

import pytest

from loomwatch.operators import metrics
from loomwatch.operators.enrich import enrich, fill_customer
from loomwatch.plans.complaints import canonical_complaints
from tests.builders import feed, register, registry

AS_OF = "2026-06-10 12:00:00"

# Invented complaints covering decisions, ages, name fill and repeats.
EDGE_REGISTER = [
    (1, "06/08/2026", "Acme", "Holes", "QA", None, None),
    (2, "06/09/2026", "Acme", "Holes", "Packing", None, None),
    (3, "06/01/2026", "Acme", "holes", "QA", " accepted ", None),
    (4, "06/01/2026", "Birch", "Pilling", "QA", "REJECTED", "fixed"),
    (5, "junk", "Cedar", "Creases", "Packing", None, None),
    (6, "06/11/2026", "Dune", "Shade", "Packing", "closed", None),
    (7, "06/01/2026", None, "Shade", "Yarn", "re-opened", None),
    (8, "06/01/2026", None, "Shade", "Yarn", " ", " "),
    (9, "06/01/2026", "Elm", None, None, "rejected", None),
]
EDGE_FEED = {
    "feeds/acme/export_1.csv": [
        "SRNO,Complaint reference no.,CTG RECD DATE,Name,Complaint Description,Dept,QA decision,Corrective action",
        "B1,ref,06/08/2026,,Holes,QA,,",
    ]
}

# serial -> (decision, days_open, is_overdue, repeat_count, is_critical)
EXPECTED = {
    "1": ("Pending", 2, True, 2, True),
    "2": ("Pending", 1, False, 2, True),
    "3": ("Accepted", 9, False, 1, False),
    "4": ("Rejected", 9, False, 1, True),
    "5": ("Pending", 0, False, 1, False),
    "6": ("Closed", -1, False, 1, False),
    "7": ("Re-Opened", 9, True, None, True),
    "8": ("", 9, False, None, False),
    "9": ("Rejected", 9, True, None, True),
    "B1": ("Pending", 2, True, 1, True),
}


@pytest.fixture(scope="module")
def edge(spark):
    return canonical_complaints(
        register(spark, EDGE_REGISTER),
        feed(spark, EDGE_FEED),
        registry(spark, [("Acme", "feeds/acme/")]),
    )


def test_derived_columns(edge):
    rows = enrich(edge, AS_OF).collect()
    got = {
        r.sr_no: (r.decision, r.days_open, r.is_overdue, r.repeat_count, r.is_critical)
        for r in rows
    }
    assert got == EXPECTED


def test_account_without_names_takes_account_name(edge):
    rows = {r.sr_no: r.customer for r in enrich(edge, AS_OF).collect()}
    assert rows["B1"] == "Acme"
    assert rows["7"] is None  # partial nulls in the register stay null
    fills = {r.source_id: (r.named, r.filled, r.fill_value) for r in fill_customer(edge).collect()}
    assert fills == {"common": (7, False, None), "Acme": (0, True, "Acme")}


def test_scorecard_rounds_half_to_even_and_breaks_ties_by_file_order(edge):
    card = metrics.department_scorecard(enrich(edge, AS_OF)).collect()
    got = [(r.dept, r.score, r.band, r.top_issue) for r in card]
    assert got == [
        ("Yarn", 35, "Poor", "Shade"),
        ("QA", 42, "Poor", "Holes"),
        ("Packing", 43, "Poor", "Holes"),
    ]


def test_flags_do_not_change_when_filtering(edge):
    full = {r.sr_no: r.is_repeat for r in enrich(edge, AS_OF).collect()}
    some = enrich(edge, AS_OF).filter("dept = 'Packing'").collect()
    assert all(full[r.sr_no] == r.is_repeat for r in some)


def test_results_survive_repartitioning(edge):
    a = metrics.department_scorecard(enrich(edge, AS_OF)).collect()
    b = metrics.department_scorecard(enrich(edge.repartition(7), AS_OF)).collect()
    c = metrics.department_scorecard(enrich(edge.coalesce(1), AS_OF)).collect()
    assert a == b == c
