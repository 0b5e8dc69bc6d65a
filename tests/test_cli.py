"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

from loomwatch.__main__ import main
from loomwatch.plans.catalog import JOBS


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_writes_a_result(spark, data_root, tmp_path):
    out = str(tmp_path / "rates")
    assert main(["quality_rates", f"{data_root}/sf0.001", "--out", out, "--format", "json"]) == 0
    (row,) = spark.read.json(out).collect()
    assert row.total > 0
