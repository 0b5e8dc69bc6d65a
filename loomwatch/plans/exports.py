"""Export jobs: results written as files for download and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomwatch.operators import browse, metrics
from loomwatch.plans.alarms import read_alarm_log
from loomwatch.plans.complaints import complaints, register_complaints_view
from loomwatch.session import checkpoint_dir, work_dir
from loomwatch.settings import PERIOD_END
from loomwatch.sources.sinks import FORMATS, export_table as write_export, read_back, stamp, write_table


def export_critical_list(spark: SparkSession, data_dir: str, as_of=PERIOD_END, out_dir: str | None = None) -> DataFrame:
    """Write the critical list as CSV with a header under a dated folder.

    The folder is rewritten on rerun.  Each task writes its own part file,
    so the export never funnels the list through one task; the result is
    the list as read back from the files.
    """
    rows = browse.critical_list(complaints(spark, data_dir, as_of))
    base = out_dir or work_dir(spark, "export_critical_list", data_dir)
    path = f"{base}/critical_list_{stamp(as_of)[:8]}"
    write_table(rows, path, "csv")
    return read_back(spark, path, "csv", rows)


def export_table(spark: SparkSession, data_dir: str, as_of=PERIOD_END, out_dir: str | None = None) -> DataFrame:
    """Export five results in CSV, JSON and Parquet; report what reads back.

    One row per result and format with the rows and columns read back from
    the written files.
    """
    enriched = complaints(spark, data_dir, as_of)
    overdue = browse.select_report_rows(register_complaints_view(spark, data_dir, as_of), "overdue")
    results = {
        "department_scorecard": metrics.department_scorecard(enriched),
        "customer_summary": metrics.customer_summary(enriched),
        "issue_risk": metrics.issue_risk(enriched),
        "report_attachment": browse.report_attachment(overdue),
        "read_alarm_log": read_alarm_log(spark, data_dir),
    }
    base = out_dir or work_dir(spark, "export_table", data_dir)
    checkpoint_dir(spark)
    counted = None
    widths = []
    for name, df in results.items():
        df = df.checkpoint(eager=True)  # computed once for all formats, in its order
        for fmt in FORMATS:
            path = write_export(df, base, name, as_of, fmt)
            back = read_back(spark, path, fmt, df)
            widths.append((name, fmt, len(back.columns)))
            labelled = back.select(F.lit(name).alias("result"), F.lit(fmt).alias("format"))
            counted = labelled if counted is None else counted.unionByName(labelled)
    # Every read-back is counted in one job rather than one action each.
    rows = counted.groupBy("result", "format").agg(F.count(F.lit(1)).alias("rows"))
    schema = T.StructType(
        [
            T.StructField("result", T.StringType()),
            T.StructField("format", T.StringType()),
            T.StructField("columns", T.IntegerType()),
        ]
    )
    # One row per exported file set: fifteen rows of metadata.
    width_df = F.broadcast(spark.createDataFrame(widths, schema))
    return width_df.join(rows, ["result", "format"], "left").select(
        "result", "format", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "columns"
    )
