"""Warehouse jobs that read a folder of input tables and write to the shared scratch folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lienhouse.plans.warehouse import counties, cycles, history, resubmission
from lienhouse.plans.warehouse.dimensions import (
    DIMENSIONS,
    GEOGRAPHY,
    HASHED_PROFILE,
    LENDER,
    LOAN,
    GEOGRAPHY_KEY_EXPRS,
    Dimension,
    upsert_dimension,
)
from lienhouse.plans.warehouse.load import load_warehouse
from lienhouse.plans.warehouse.quarantine import publish_quarantine
from lienhouse.plans.warehouse.staging import load_staging, read_clean_records
from lienhouse.schema import PRODUCT_FIELDS, PROFILE_FIELDS, TRACT_ATTRIBUTES
from lienhouse.session import checkpoint, scratch_folder
from lienhouse.sources.extracts import read_landed_delivery
from lienhouse.sources.releases import Release
from lienhouse.sources.tables import read_records, read_table, table_path

# Exclusive cutoffs for records received before 2025, during 2025 and after 2025.
_CYCLE_ENDS = (
    datetime(2025, 1, 1, tzinfo=UTC),
    datetime(2026, 1, 1, tzinfo=UTC),
    datetime.max.replace(tzinfo=UTC),
)


def staging_load_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the staging table and return its ids, load timestamp, main columns and profile hash."""
    staging = load_staging(
        _load_clean_records(spark, sf_dir), scratch_folder(spark, "staging")
    )
    columns = ["activity_year", "lei", "loan_amount", "income"]
    return staging.selectExpr(
        "record_id", "stg_row_id", "load_timestamp", *columns, "profile_hash"
    )


def warehouse_load_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load, validate and publish the star schema, and return facts with dimension attributes."""
    records = _load_clean_records(spark, sf_dir)
    warehouse = scratch_folder(spark, "warehouse")
    star = load_warehouse(records, warehouse, _read_initial_members(spark, sf_dir))
    attributes = [
        "lei",
        "lender_name",
        *GEOGRAPHY_KEY_EXPRS,
        "loan_purpose",
        "action_taken",
    ]
    surrogate_keys = (dimension.key for dimension in DIMENSIONS)
    return star.records(attributes).selectExpr(
        "record_id",
        "application_year",
        "loan_amount",
        "income",
        *surrogate_keys,
        *attributes,
    )


def warehouse_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the quarantine table and return its records with their missing key fields."""
    result = publish_quarantine(
        read_records(spark, sf_dir), scratch_folder(spark, "quarantine")
    )
    columns = [
        "record_id",
        "received_at",
        "activity_year",
        "lei",
        "action_taken",
        "loan_amount",
    ]
    key_columns = ["state_code", "loan_type", "loan_purpose", "lien_status"]
    return result.rows.select(*columns, *key_columns, "missing_fields")


def incremental_warehouse_load_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the star schema in three cycles by `received_at` and return per-cycle metrics."""
    records = read_records(spark, sf_dir)
    warehouse = scratch_folder(spark, "warehouse")
    initial = _read_initial_members(spark, sf_dir)
    for until in _CYCLE_ENDS:
        cycles.load_cycle(records, warehouse, until, initial)
    return cycles.describe_cycles(spark, warehouse)


def dim_lender_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert new lenders into the lender dimension and return all members with record counts."""
    existing = read_table(spark, sf_dir, "lenders")
    counts = checkpoint(read_records(spark, sf_dir).groupBy("lei").count())
    merged = upsert_dimension(
        LENDER, counts, scratch_folder(spark, "lenders"), existing
    )
    members = _with_previous_key(merged, existing, LENDER).join(counts, "lei", "left")
    return members.selectExpr(
        "lei",
        "lei_key",
        "previous_key",
        "lender_name",
        "is_new",
        "coalesce(count, 0L) AS record_count",
    )


def dim_geography_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert new geographies into the geography dimension and return all members."""
    existing = read_table(spark, sf_dir, "geographies")
    output = scratch_folder(spark, "geographies")
    merged = upsert_dimension(GEOGRAPHY, read_records(spark, sf_dir), output, existing)
    return _with_previous_key(merged, existing, GEOGRAPHY).selectExpr(
        *GEOGRAPHY_KEY_EXPRS,
        "geography_key",
        "previous_key",
        "is_new",
        *TRACT_ATTRIBUTES,
    )


def dim_loan_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the loan product dimension and return its members with record counts."""
    members = upsert_dimension(
        LOAN, read_records(spark, sf_dir), scratch_folder(spark, "products")
    )
    return members.selectExpr(
        *PRODUCT_FIELDS, "loan_key", "first_load_records AS record_count"
    )


def dim_applicant_profile_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the applicant profile dimension from the earliest record for each profile hash."""
    output = scratch_folder(spark, "profiles")
    return upsert_dimension(
        HASHED_PROFILE, read_records(spark, sf_dir), output
    ).selectExpr(
        "profile_hash",
        "applicant_profile_key",
        "first_record_id",
        "first_load_records AS record_count",
        *PROFILE_FIELDS,
    )


def county_reference_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the county table and return its rows, with `published` true if validation passed.

    Use `counties.build_from_file` to run the same job on a pipe-delimited gazetteer file.
    """
    gazetteer = read_table(spark, sf_dir, "county_gazetteer")
    result = counties.build_county_reference(
        gazetteer, scratch_folder(spark, "counties")
    )
    return result.rows.withColumn("published", lit(not result.problems))


def load_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the date dimension spanning all delivery years, with daily received record counts."""
    return history.build_date_dimension(read_records(spark, sf_dir), "received_at")


def tract_attribute_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the SCD Type 2 history of census tract attributes."""
    output = scratch_folder(spark, "tracts")
    return history.publish_tract_history(read_records(spark, sf_dir), output)


def resubmission_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write partitioned records, merge the `resubmission` folder and report partition changes."""
    target = scratch_folder(spark, "slices")
    resubmission.store_records(read_records(spark, sf_dir), target)
    return resubmission.merge_resubmission(
        read_landed_delivery(spark, sf_dir, "resubmission"), target
    )


def _load_clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the input records for a load, which only needs the columns that staging keeps."""
    if Release.latest(spark, tables_dir):
        return read_records(spark, tables_dir)
    return read_clean_records(spark, table_path(tables_dir, "loan_applications"))


def _read_initial_members(
    spark: SparkSession, tables_dir: str
) -> dict[Dimension, DataFrame]:
    return {
        LENDER: read_table(spark, tables_dir, "lenders"),
        GEOGRAPHY: read_table(spark, tables_dir, "geographies"),
    }


def _with_previous_key(
    merged: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    previous_keys = existing.selectExpr(
        *dimension.identity, f"{dimension.key} AS previous_key"
    )
    members = merged.join(previous_keys, list(dimension.identity), "left")
    return members.selectExpr("*", "previous_key IS NULL AS is_new")
