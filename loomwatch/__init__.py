"""Complaint and product-quality analytics on Apache Spark.

The package turns raw complaint registers and key-account CSV exports into
one enriched complaints table, and computes the scorecards, summaries,
reports, intake registration and overdue alarms that a quality team works
from.  Every job is a DataFrame plan: Catalyst decides the physical strategy,
so the same code runs on a laptop and on a large cluster.

Layout:

* ``functions``  column expressions shared by all jobs (text, dates, CSV fields)
* ``sources``    typed readers for the input tables and the writers for outputs
* ``operators``  DataFrame-to-DataFrame building blocks (enrichment, metrics,
                 browsing, reports, intake, alarms, estimates, checks)
* ``plans``      complete jobs of ``(spark, data_dir)`` that read the tables,
                 run the operators and, where the job persists state, write it
* ``streaming``  Structured Streaming versions of the live jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
