"""Streaming validation of raw extract rows.

Clean and rejected rows are two partitions of one file sink, whose log commits both atomically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lienhouse.plans.ingest.rules import validate_rows
from lienhouse.schema import RECORD_FIELDS
from lienhouse.session import enable_concurrent_writers
from lienhouse.sources.tables import TYPED_RECORD_SCHEMA
from lienhouse.streaming.running import start

_VALIDATED_ROWS_SCHEMA = f"row_id bigint, file_id bigint, {TYPED_RECORD_SCHEMA}, rejection_reason string, verdict string"


def follow_extracts(
    rows: DataFrame, output: str, poll: str | None = None
) -> StreamingQuery:
    """Cast and validate raw rows, appending each exactly once to the clean or rejected table."""
    enable_concurrent_writers(rows.sparkSession)
    writer = (
        validate_rows(rows, RECORD_FIELDS)
        .writeStream.format("parquet")
        .partitionBy("verdict")
    )
    return start(writer.option("path", f"{output}/rows"), output, poll)


def read_validated_rows(spark: SparkSession, output: str) -> DataFrame:
    """Read all committed rows. The `verdict` column marks each as clean or rejected."""
    return spark.read.schema(_VALIDATED_ROWS_SCHEMA).parquet(f"{output}/rows")


def clean_table(spark: SparkSession, output: str) -> DataFrame:
    """Return the committed valid rows with typed columns."""
    return (
        read_validated_rows(spark, output)
        .filter("verdict = 'clean'")
        .drop("verdict", "rejection_reason")
    )


def rejected_table(spark: SparkSession, output: str) -> DataFrame:
    """Return the committed rejected rows with their `rejection_reason`."""
    return (
        read_validated_rows(spark, output)
        .filter("verdict = 'rejected'")
        .drop("verdict")
    )
