"""Queries that run each streaming job over all available input and read back its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lienhouse.operators.parallel import idle_cores
from lienhouse.session import scratch_folder
from lienhouse.sources.releases import Release
from lienhouse.sources.tables import read_table, table_path
from lienhouse.streaming import facts, ingest, metrics
from lienhouse.streaming.running import read_table_stream


def stream_extract_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream raw rows into clean and rejected tables and summarize by file and rejection reason."""
    output = scratch_folder(spark, "stream-ingest")
    rows = _stream(spark, sf_dir, "extract_rows")
    if cores := idle_cores(read_table(spark, sf_dir, "extract_rows")):
        rows = rows.repartition(cores, "row_id")
    ingest.follow_extracts(rows, output).awaitTermination()
    grouped = ingest.read_validated_rows(spark, output).groupBy(
        "file_id", "rejection_reason"
    )
    return grouped.agg(
        expr("count(*) AS row_count"),
        expr("min(row_id) AS first_row_id"),
        expr("max(row_id) AS last_row_id"),
    )


def stream_geography_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the county metrics stream and return counts and rates by year, state and county."""
    output = scratch_folder(spark, "stream-counties")
    records = _stream(spark, sf_dir, "loan_applications")
    metrics.follow_county_metrics(records, output).awaitTermination()
    return Release.open(spark, output).read(metrics.COUNTY_METRICS)


def stream_daily_load_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the daily load stream and return load metrics by date and state."""
    output = scratch_folder(spark, "stream-loads")
    records = _stream(spark, sf_dir, "loan_applications")
    metrics.follow_daily_loads(records, output).awaitTermination()
    return Release.open(spark, output).read(metrics.DAILY_LOADS)


def stream_fact_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the fact stream and return each lender that has facts, with its existing or new key."""
    output = scratch_folder(spark, "stream-facts")
    existing_lenders_df = read_table(spark, sf_dir, "lenders")
    records = _stream(spark, sf_dir, "loan_applications")
    facts.follow_facts(records, output, existing_lenders_df).awaitTermination()
    facts_df, lenders_df = facts.read_facts(spark, output)
    return (
        facts_df.groupBy("lei_key")
        .agg(
            expr("count(*) AS fact_count"),
            expr("min(received_at) AS first_received_at"),
        )
        .join(lenders_df, "lei_key")
        .join(
            existing_lenders_df.selectExpr("lei", "lei_key AS previous_key"),
            "lei",
            "left",
        )
        .selectExpr(
            "lei",
            "lei_key",
            "previous_key",
            "lender_name",
            "previous_key IS NULL AS is_new",
            "fact_count",
            "first_received_at",
        )
    )


def _stream(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    return read_table_stream(spark, table_path(tables_dir, table_name), table_name)
