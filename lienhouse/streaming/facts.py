"""Append streaming records to the fact table with stable lender surrogate keys.

Each micro-batch publishes its facts and any new lenders atomically in one release, so every visible
fact has a matching lender. Small parts of both tables are compacted as they accumulate, so readers
open few directories no matter how long the stream has run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lienhouse.operators.joins import lookup_join
from lienhouse.plans.warehouse.dimensions import LENDER, extend_dimension
from lienhouse.sources.releases import Release, compact_small_parts
from lienhouse.streaming.running import start

FACTS = "facts"

_PASSTHROUGH_COLUMNS = (
    "record_id",
    "activity_year",
    "action_taken",
    "loan_amount",
    "income",
    "received_at",
)


def follow_facts(
    records: DataFrame,
    output: str,
    lenders: DataFrame | None = None,
    poll: str | None = None,
) -> StreamingQuery:
    """Append one fact per incoming record. `lenders` seeds the dimension of a new output."""
    # Select columns here because column pruning inside foreachBatch cannot reach the scan.
    writer = records.select("lei", *_PASSTHROUGH_COLUMNS).writeStream.foreachBatch(
        lambda batch, batch_id: append_batch(batch, batch_id, output, lenders)
    )
    return start(writer, output, poll)


def append_batch(
    batch: DataFrame, batch_id: int, output: str, lenders: DataFrame | None
) -> None:
    """Publish a micro-batch's facts, unless they were already published before a restart."""
    release = Release.draft(batch.sparkSession, output)
    source = f"batch {batch_id}"
    if release.source_of(FACTS) != source:
        lender_keys_df = extend_dimension(release, LENDER, batch, lenders).select(
            "lei", "lei_key"
        )
        facts_df = lookup_join(
            batch, lender_keys_df, ["lei"], salt_by=["record_id"]
        ).drop("lei")
        release.append(
            FACTS, facts_df.withColumnRenamed("activity_year", "application_year")
        )
        release.publish(source)
    for table in (FACTS, LENDER.table):
        compact_small_parts(batch.sparkSession, output, table)


def read_facts(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """Return all published facts and the lender dimension from the same release."""
    release = Release.open(spark, output)
    return release.read(FACTS), release.read(LENDER.table)
