"""A day's work: registrations, scores and alarms in one run."""

from __future__ import annotations

from loomwatch.plans.operations import daily_operations
from loomwatch.plans.statements import DAILY_OPERATIONS_SQL
from tests.compare import diff, duck


def test_day_equals_the_statement_and_repeats(spark, data_root, tmp_path):
    for name in ("sf0.001", "odd"):
        folder = f"{data_root}/{name}"
        stores = {"registered": str(tmp_path / name / "r"), "checks": str(tmp_path / name / "c")}
        for _ in range(2):
            problem = diff(daily_operations(spark, folder, **stores), duck(folder), DAILY_OPERATIONS_SQL)
            assert not problem, problem
