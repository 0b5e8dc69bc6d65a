"""Continuous registration of complaint submissions as they arrive.

Each micro-batch is registered like a bulk batch, into the same kind of store:
shaped, validated, numbered after the largest serial in use and added to its
source.  The submissions already seen are those in the store, not in streaming
state, so a re-delivered submission or a replayed micro-batch registers nothing
again, and bulk jobs or further streams may work on the same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loomwatch.plans.intake import existing_serials
from loomwatch.session import checkpoint_dir
from loomwatch.sources import registrations


def intake_targets(
    register: DataFrame, account_serials: DataFrame, accounts_with_files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The largest serial in use per source, and the accounts that can receive complaints.

    Both are computed here, once, from the common ``register``, the existing
    ``account_serials`` and the valid ``accounts_with_files``.  They have one row
    per source each and serve every start of the stream on the same deliveries.
    """
    checkpoint_dir(register.sparkSession)
    serials = existing_serials(register, account_serials).checkpoint(eager=True)
    return serials, accounts_with_files.checkpoint(eager=True)


def start_intake(
    forms_stream: DataFrame, store: str, checkpoint: str, serials: DataFrame, accounts: DataFrame,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Register ``forms_stream`` continuously into ``store``.

    ``serials`` and ``accounts`` come from :func:`intake_targets`.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        registrations.register_forms(batch, store, serials, accounts)

    w = forms_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def registered(spark: SparkSession, store: str) -> DataFrame:
    """Every submission handled so far, once each, with its outcome."""
    return registrations.submissions(spark, store).select(
        "submission_id", "source_id", "accepted", "errors", "sr_no"
    )
