"""Helpers for reading file streams and starting checkpointed streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lienhouse.sources import files
from lienhouse.sources.tables import SCHEMAS


def read_table_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with the schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    entry = files.describe(spark, path)
    if not entry.is_file:
        return reader.parquet(files.escape_glob(entry.path))
    # The file source requires a directory or glob, so pass a single file as a glob of its name.
    parent_dir, _, file_name = files.escape_glob(entry.path).rpartition("/")
    return reader.parquet(f"{parent_dir}/{{{file_name}}}")


def start(writer: DataStreamWriter, output: str, poll: str | None) -> StreamingQuery:
    """Start or resume the query for `output`. `poll` is a trigger interval such as `1 minute`."""
    trigger = {"processingTime": poll} if poll else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
