"""The store of registered submissions, shared by bulk and streaming intake.

Every submission that was ever handled is here once: accepted ones as
complaints with all their fields, refused ones apart with their errors.  One
run's rows appear together (see :mod:`loomwatch.sources.versions`), and a run
numbers its complaints after everything registered before it, so several
intake jobs on one store share a gap-free sequence of serials per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomwatch.operators import intake
from loomwatch.settings import ACCOUNT_KIND, COMMON, COMMON_KIND
from loomwatch.sources import versions

_S = T.StringType()
_MONEY = T.DecimalType(18, 2)

REGISTRATIONS = T.StructType([T.StructField(name, kind) for name, kind in (
    ("submission_id", T.LongType()), ("submitted_at", T.TimestampNTZType()), ("accepted", T.BooleanType()),
    ("errors", T.ArrayType(_S)), ("source_id", _S), ("source_kind", _S), ("sr_no", _S), ("reference_no", _S),
    ("registered_at", T.TimestampNTZType()), ("country", _S), ("customer_code", _S), ("customer", _S),
    ("product_hierarchy", _S), ("billing_date", T.DateType()), ("item", _S), ("order_no", _S),
    ("invoice_no", _S), ("quantity", T.LongType()), ("net_price", _MONEY), ("amount", _MONEY), ("issue", _S),
    ("dept", _S), ("decision_raw", _S), ("root_cause", _S), ("corrective_action", _S), ("material", _S),
    ("batch", _S), ("grey_lot", _S), ("outcome", _S),
)])


def submissions(spark: SparkSession, store: str) -> DataFrame:
    """Every submission handled so far, accepted or refused."""
    return versions.read(spark, store, REGISTRATIONS)


def accepted(spark: SparkSession, store: str) -> DataFrame:
    """The registered complaints."""
    return submissions(spark, store).filter(F.col("outcome") == "accepted")


def refused(spark: SparkSession, store: str) -> DataFrame:
    """Submissions that could not be registered, with the reasons."""
    return submissions(spark, store).filter(F.col("outcome") == "refused")


def register_forms(forms: DataFrame, store: str, serials: DataFrame, accounts: DataFrame) -> None:
    """Register the submissions among ``forms`` that the store does not know yet.

    ``serials`` gives per source the largest number in use outside the store
    (see :func:`loomwatch.operators.intake.serial_bases`), ``accounts`` the
    accounts that can receive complaints.
    """
    spark = forms.sparkSession
    done = False
    while not done:
        version = versions.current(spark, store)
        known = versions.read(spark, store, REGISTRATIONS, version)
        fresh = intake.shape_intake(forms).join(known.select("submission_id"), "submission_id", "left_anti")
        checked = intake.validate_intake(fresh, accounts)
        own = known.filter(F.col("outcome") == "accepted").select("source_id", F.col("sr_no").alias("serial"))
        bases = serials.unionByName(intake.account_serial_base(own)).groupBy("source_id").agg(F.max("_base").alias("_base"))
        numbered = intake.reference_number(intake.assign_serials(checked.filter("accepted"), bases))
        rows = numbered.unionByName(checked.filter(~F.col("accepted")), allowMissingColumns=True)
        done = versions.commit(spark, store, version, _complete(rows), "outcome")


def _complete(rows: DataFrame) -> DataFrame:
    """Rows in the columns of the store; what a form does not ask for is null."""
    rows = rows.withColumns({
        "source_kind": F.when(F.col("source_id") == COMMON, COMMON_KIND).otherwise(ACCOUNT_KIND),
        "outcome": F.when(F.col("accepted"), "accepted").otherwise("refused"),
    })
    own = set(rows.columns)
    return rows.select(*[
        (F.col(f.name) if f.name in own else F.lit(None)).cast(f.dataType).alias(f.name) for f in REGISTRATIONS
    ])
