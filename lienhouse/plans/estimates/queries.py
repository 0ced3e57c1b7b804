"""Approximate queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lienhouse.operators.scopes import add_aggregate_keys
from lienhouse.plans.estimates import reach, sketches
from lienhouse.session import scratch_folder
from lienhouse.sources.tables import read_records, read_table


def approx_median_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate median income and loan amount for all rollups of year, state and loan purpose."""
    return sketches.median_cube(add_aggregate_keys(read_records(spark, sf_dir)))


def approx_column_distincts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column."""
    return sketches.estimate_distinct_counts(read_table(spark, sf_dir, "extract_rows"))


def approx_market_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write reach summaries and estimate lender and tract counts by county, state and nation."""
    records = add_aggregate_keys(read_records(spark, sf_dir))
    return reach.market_reach(
        reach.publish_summaries(records, scratch_folder(spark, "reach"))
    )


def approx_heavy_lenders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lenders with at least 1% of a state's applications and estimate their volumes."""
    return sketches.find_heavy_hitter_lenders(read_records(spark, sf_dir))
