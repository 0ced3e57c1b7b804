"""Entry points that run the profiling jobs and checks on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lienhouse.plans.profiling import columns, conformance, jobs, keys
from lienhouse.session import scratch_folder
from lienhouse.sources.tables import read_records, read_table


def extract_profile_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile all raw rows and return each column's missing and distinct counts and ranks.

    `jobs.profile_file` runs the same job on a CSV extract.
    """
    rows = read_table(spark, sf_dir, "extract_rows")
    return jobs.publish_profile(rows, scratch_folder(spark, "profile"))


def data_dictionary_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the raw rows' data dictionary and return each column's inferred and guessed type.

    `jobs.document_file` runs the same job on a CSV extract.
    """
    rows = read_table(spark, sf_dir, "extract_rows")
    return jobs.publish_dictionary(rows, scratch_folder(spark, "dictionary"))


def candidate_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether the composite key or the full record uniquely identifies each raw row."""
    rows = read_table(spark, sf_dir, "extract_rows")
    return keys.key_uniqueness(rows, keys.candidate_keys(rows.columns))


def coded_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most frequent values of each main coded field, including missing values."""
    return columns.frequent_values(read_table(spark, sf_dir, "extract_rows"))


def repeated_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find groups of accepted records that are duplicates across all 99 fields."""
    return keys.find_duplicate_records(read_records(spark, sf_dir))


def reference_conformance_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the values that fail code list, numeric format or county validation."""
    return conformance.nonconforming_values(
        read_records(spark, sf_dir),
        read_table(spark, sf_dir, "code_lookups"),
        read_table(spark, sf_dir, "county_gazetteer"),
    )
