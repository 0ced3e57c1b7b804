"""Build the staging table: clean records with a row ID, load timestamp and profile hash."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lienhouse.errors import EmptyInputError
from lienhouse.functions.records import profile_hash
from lienhouse.operators.joins import lookup_join
from lienhouse.operators.numbering import number_by_id, number_rows
from lienhouse.operators.parallel import spread
from lienhouse.plans.ingest.job import read_valid_records
from lienhouse.schema import NUMERIC_FIELDS, STAGED_FIELDS
from lienhouse.sources import files
from lienhouse.sources.columns import conform_to_schema, normal_column_name
from lienhouse.sources.releases import Release
from lienhouse.sources.slices import RECORDS, read_latest_slices

STAGING = "staging"

_STAGED_TYPES = {
    "record_id": "bigint",
    **dict.fromkeys(STAGED_FIELDS, "string"),
    **NUMERIC_FIELDS,
}


def read_clean_records(spark: SparkSession, path: str) -> DataFrame:
    """Read clean records from ingest output, stored slices or a plain Parquet dataset.

    If the Parquet input has no `record_id`, generate one ordered by file name and row index.
    """
    if release := Release.latest(spark, path):
        return (
            read_latest_slices(release)
            if release.find(RECORDS)
            else read_valid_records(release)
        )
    records_df = spark.read.parquet(files.describe(spark, path).path)
    if "record_id" in map(normal_column_name, records_df.columns):
        return conform_to_staging_schema(records_df)
    indexed_df = records_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    file_numbers_df = number_rows(
        indexed_df.select("_file").distinct(), ["_file"], "_file_no"
    )
    numbered_df = lookup_join(
        indexed_df, file_numbers_df, ["_file"], salt_by=["_row"]
    ).selectExpr(
        "shiftleft(_file_no, 36) + _row AS record_id",
        "* EXCEPT (_file, _row, _file_no)",
    )
    return conform_to_staging_schema(numbered_df)


def conform_to_staging_schema(records_df: DataFrame) -> DataFrame:
    """Rename and cast columns to the staging schema, raising on duplicate or missing columns."""
    return conform_to_schema("The clean input", records_df, _STAGED_TYPES)


def build_staging_rows(
    records_df: DataFrame, loaded_at: datetime | None = None, keep_ids: bool = False
) -> DataFrame:
    """Build staging rows from conformed records, numbered 1..n in `record_id` order.

    Numbering sorts the IDs and, for large inputs, shuffles records that are not stored in ID order.
    If gaps are acceptable, set `keep_ids` to use `record_id` as the row ID and skip both steps.
    """
    ids_df = records_df.select("record_id")
    if ids_df.isEmpty():
        raise EmptyInputError(
            "There are no records to stage; the staging table stays as it is"
        )
    if keep_ids:
        numbered_df = records_df.withColumn("stg_row_id", col("record_id"))
    else:
        numbered_df = number_by_id(
            spread(records_df, "record_id"), ids_df, "stg_row_id"
        )
    return select_staging_columns(numbered_df, loaded_at)


def select_staging_columns(
    df: DataFrame, loaded_at: datetime | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Select the staging and `carried` columns from conformed records that have a `stg_row_id`."""
    return df.withColumn(
        "load_timestamp", lit(loaded_at or datetime.now(UTC))
    ).selectExpr(
        "stg_row_id",
        "record_id",
        "load_timestamp",
        *STAGED_FIELDS,
        f"{profile_hash()} AS profile_hash",
        *carried,
    )


def load_staging(
    records_df: DataFrame, output: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Atomically replace the staging table in `output` and return it read back from storage."""
    rows_df = build_staging_rows(conform_to_staging_schema(records_df), loaded_at)
    release = Release.draft(records_df.sparkSession, output)
    staging_df = release.write(STAGING, rows_df)
    release.publish()
    return staging_df
