"""Repeat chains and hidden repeats on invented complaints, checked by hand."""

from __future__ import annotations

import datetime as dt

from loomwatch.operators import repeats
from loomwatch.operators.enrich import enrich
from loomwatch.plans.complaints import register_canonical
from tests.builders import register, table


def test_chain_links_days_and_remembers_actions(spark):
    rows = [
        (1, "06/01/2026", "Acme", "Holes", "QA", None, "loom cleaned"),
        (2, "06/01/2026", "Acme", "Holes", "QA", None, None),
        (3, "06/05/2026", "Acme", "Holes", "QA", None, " nan "),
        (4, "06/09/2026", "Acme", "Holes", "QA", None, None),
        (5, "junk", "Acme", "Holes", "QA", None, None),
        (6, "06/09/2026", "Acme", "Shade", "QA", None, None),
    ]
    df = enrich(register_canonical(register(spark, rows)), "2026-06-30 12:00:00", single_source=True)
    got = sorted(tuple(r)[3:] for r in repeats.repeat_chains(df).collect())
    first, second, third = dt.date(2026, 6, 1), dt.date(2026, 6, 5), dt.date(2026, 6, 9)
    assert got == [(first, 2, None, None, None), (second, 1, first, 4, True), (third, 1, second, 4, False)]


def test_spellings_hide_repeats(spark):
    rows = [
        ("C1", "Acme", "Holes"), ("C1", "ACME", "Holes"), ("C1", None, "Shade"), ("C1", "Acme", "Slub"),
        ("C2", "Birch", "Holes"), ("C2", "Birch", "Holes"), ("C3", None, "Holes"), (None, "Elm", "Holes"),
    ]
    df = table(spark, "register_rows", [dict(zip(("customer_code", "customer", "issue"), r)) for r in rows])
    got = [tuple(r) for r in repeats.customer_spellings(df).collect()]
    assert got == [("C1", 4, "Acme", ["ACME"], 1, 2)]
