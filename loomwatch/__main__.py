"""Run one job from the command line and print or save its result.

    python -m loomwatch JOB DATA_DIR [--out PATH] [--format parquet|csv|json]

With ``--out`` the result is written with the job's columns; otherwise the
first rows are shown.  ``python -m loomwatch --list`` names every job.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from loomwatch.plans.catalog import JOBS
from loomwatch.session import RECOMMENDED_CONF
from loomwatch.sources.sinks import write_table


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="loomwatch", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?", choices=sorted(JOBS))
    p.add_argument("data_dir", nargs="?")
    p.add_argument("--out")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    p.add_argument("--rows", type=int, default=20)
    p.add_argument("--list", action="store_true")
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if not a.data_dir:
        p.error("DATA_DIR is required")
    b = SparkSession.builder.appName(f"loomwatch {a.job}")
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    df = JOBS[a.job](spark, a.data_dir)
    if a.out:
        write_table(df, a.out, a.format)
    else:
        df.show(a.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
