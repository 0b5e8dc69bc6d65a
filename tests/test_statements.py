"""Every job agrees with its independent SQL statement, run in DuckDB."""

from __future__ import annotations

import pytest

from loomwatch.plans.catalog import JOBS
from loomwatch.plans.statements import STATEMENTS
from tests.compare import diff, duck

# Batch jobs with a statement; streaming results are checked with their runs.
BATCH = sorted(name for name in STATEMENTS if name in JOBS)


@pytest.fixture(scope="module")
def cons(data_root):
    return {}


def _check(spark, cons, folder, name):
    if folder not in cons:
        cons[folder] = duck(folder)
    result = JOBS[name](spark, folder)
    problem = diff(result, cons[folder], STATEMENTS[name])
    assert not problem, f"{name} at {folder}:\n{problem}"


@pytest.mark.parametrize("name", BATCH)
def test_smallest_scale(spark, cons, data_root, name):
    _check(spark, cons, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", BATCH)
def test_odd_rows(spark, cons, data_root, name):
    """Nulls, repeated rows and repeated keys."""
    _check(spark, cons, f"{data_root}/odd", name)
