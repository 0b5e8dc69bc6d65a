"""Plan shape: no Python on the data path, no cartesian joins, pruned scans."""

from __future__ import annotations

import pytest

from loomwatch.plans.catalog import JOBS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scorecard_reads_only_needed_columns_and_uses_no_window(spark, data_root):
    from loomwatch.operators.metrics import department_scorecard
    from loomwatch.plans.complaints import complaints

    # The job exports its result and returns it read back; the plan that
    # matters is the one computing the scorecard.
    plan = _plan(department_scorecard(complaints(spark, f"{data_root}/sf0.001")))
    register_scans = [line for line in plan.splitlines() if "register_rows" in line and "FileScan" in line]
    assert register_scans
    for line in register_scans:
        for unused in ("root_cause", "amount", "reference_no", "product_hierarchy"):
            assert unused not in line
    assert "Window" not in plan
