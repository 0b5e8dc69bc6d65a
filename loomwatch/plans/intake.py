"""Intake jobs: shape, validate, number and register submitted complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwatch.functions.text import csv_field, drop_trailing_cr
from loomwatch.operators import intake
from loomwatch.plans.complaints import complaints
from loomwatch.session import checkpoint_dir, work_dir
from loomwatch.settings import COMMON, PERIOD_END
from loomwatch.sources import registrations
from loomwatch.sources.feeds import feed_layouts, file_sources
from loomwatch.sources.tables import read_table

RESULT_COLUMNS = [
    "submission_id", "source_id", "accepted", "errors", "sr_no", "reference_no",
    "customer", "issue", "dept",
]


def registrations_store(spark: SparkSession, data_dir: str) -> str:
    """Where the registrations for the complaints of ``data_dir`` are kept by default."""
    return work_dir(spark, "registrations", data_dir)


def _inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "intake_forms"),
        read_table(spark, data_dir, "register_rows"),
        read_table(spark, data_dir, "feed_lines"),
        read_table(spark, data_dir, "feed_registry"),
    )


def accounts_with_files(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered accounts with at least one file."""
    return file_sources(lines, registry).select("source_id").distinct()


def account_serials(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """The serial field of every data line of every account's files.

    The field is the one resolved as the serial in the file's layout, or the
    first field of files without a usable header.
    """
    layouts = feed_layouts(lines, registry).select("file_path", "source_id", "sr_no_idx")
    data = lines.filter(F.col("line_no") > 0).select("file_path", drop_trailing_cr("line").alias("text"))
    j = data.join(layouts, "file_path")
    pos = F.coalesce(F.col("sr_no_idx"), F.lit(1))
    return j.select("source_id", csv_field("text", pos).alias("serial"))


def existing_serials(register: DataFrame, serials: DataFrame) -> DataFrame:
    """Per source, the largest serial number that its delivered complaints use."""
    return intake.serial_bases(register.agg(F.max("sr_no")).scalar(), intake.account_serial_base(serials))


def validated_forms(forms: DataFrame, lines: DataFrame, registry: DataFrame) -> DataFrame:
    return intake.validate_intake(intake.shape_intake(forms), accounts_with_files(lines, registry))


def shape_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted forms shaped into register rows, one per submission."""
    forms = read_table(spark, data_dir, "intake_forms")
    return intake.shape_intake(forms).select(*intake.SHAPED_COLUMNS)


def validate_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reason each submission cannot be registered."""
    forms, _, lines, registry = _inputs(spark, data_dir)
    return validated_forms(forms, lines, registry).select("submission_id", "source_id", "errors", "accepted")


def intake_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused submissions per source and reason."""
    forms, _, lines, registry = _inputs(spark, data_dir)
    return intake.intake_error_summary(validated_forms(forms, lines, registry))


def _numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted submissions of every source with their new serials."""
    forms, register, lines, registry = _inputs(spark, data_dir)
    checkpoint_dir(spark)
    accepted = validated_forms(forms, lines, registry).filter("accepted")
    return intake.assign_serials(accepted, existing_serials(register, account_serials(lines, registry)))


def assign_common_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serials of accepted register submissions, after the largest one."""
    rows = _numbered(spark, data_dir).filter(F.col("source_id") == COMMON)
    return rows.select("submission_id", F.col("sr_no").cast("bigint").alias("sr_no"))


def assign_account_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serials of accepted account submissions: ``B`` + the next numbers."""
    rows = _numbered(spark, data_dir).filter(F.col("source_id") != COMMON)
    return rows.select("submission_id", "source_id", "sr_no")


def reference_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference numbers of the accepted submissions."""
    return intake.reference_number(_numbered(spark, data_dir)).select("submission_id", "reference_no")


def register_complaints(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Register a batch of submissions in bulk.

    Every submission is shaped and validated; the accepted ones are numbered
    per source after the largest serial in use, get reference numbers and join
    the store of registrations with all their fields, from which later loads
    read them.  Refused ones are kept apart with their errors.  Submissions
    that any earlier run handled are skipped.
    """
    forms, register, lines, registry = _inputs(spark, data_dir)
    base = store or registrations_store(spark, data_dir)
    registrations.register_forms(
        forms, base, existing_serials(register, account_serials(lines, registry)),
        accounts_with_files(lines, registry),
    )
    handled = registrations.submissions(spark, base)
    return handled.join(forms.select("submission_id").distinct(), "submission_id", "left_semi").select(*RESULT_COLUMNS)


def complaints_after_intake(
    spark: SparkSession, data_dir: str, as_of=PERIOD_END, store: str | None = None
) -> DataFrame:
    """Register all waiting submissions, then load every complaint again.

    ``submission_id`` is null for delivered complaints.  New complaints carry
    their flags and count towards repeats, also of older ones.
    """
    base = store or registrations_store(spark, data_dir)
    register_complaints(spark, data_dir, base)
    return complaints(spark, data_dir, as_of, registered=base).select(
        "submission_id", "source_id", "sr_no", "registered_at", "customer", "issue", "dept", "decision",
        "days_open", "repeat_count", "is_overdue", "is_rejected", "is_repeat", "is_critical",
    )
