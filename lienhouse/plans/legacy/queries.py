"""Queries that run the legacy ingest and its individual steps on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lienhouse.operators.parallel import spread
from lienhouse.plans.legacy import columns, decode, job, rules
from lienhouse.session import scratch_folder
from lienhouse.sources.tables import read_records, read_table


def legacy_etl_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the legacy ingest on all raw rows and read back each row's validation result.

    `job.ingest_legacy_file` runs the same job on a CSV extract and a folder of code lists.
    """
    release = job.ingest_legacy_rows(
        read_table(spark, sf_dir, "extract_rows"),
        read_table(spark, sf_dir, "code_lookups"),
        scratch_folder(spark, "legacy"),
    )
    written_rows = release.read("rows")
    return written_rows.selectExpr(
        "row_id", "verdict = 'clean' AS is_valid", "rejection_reason"
    )


def legacy_column_typing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the values in each raw column that are preserved or lost by name-based casting."""
    return columns.profile_cast_losses(read_table(spark, sf_dir, "extract_rows"))


def legacy_rule_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the raw rows that fail each of the 19 legacy rules, and those that fail any rule."""
    rows = spread(read_table(spark, sf_dir, "extract_rows"), "row_id")
    return rules.rule_statistics(rows, rules.failures(rows.columns))


def code_lookup_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the descriptions of the 43 coded fields for each record.

    Use `decode.read_code_lists` to read the code lists from CSV files instead.
    """
    coded_records = read_records(spark, sf_dir).selectExpr(
        "record_id", *decode.CODE_LISTS
    )
    enriched_records = decode.add_code_descriptions(
        coded_records, read_table(spark, sf_dir, "code_lookups"), "record_id"
    )
    return enriched_records.drop(*decode.CODE_LISTS)
