"""The four pre-aggregated dashboard tables, and the job that refreshes them."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from lienhouse.errors import DataQualityError
from lienhouse.operators.measures import (
    DECISION_COUNTS,
    OUTCOME_COUNTS,
    VOLUME_COUNTS,
    roll_up,
    summarize,
)
from lienhouse.operators.parallel import map_concurrently
from lienhouse.operators.scopes import CUBE_KEYS, add_aggregate_keys, with_cube_cells
from lienhouse.plans.warehouse.dimensions import LENDER, GEOGRAPHY_KEY_EXPRS
from lienhouse.plans.warehouse.star import Star
from lienhouse.sources.releases import Release

YEAR_STATE_PURPOSE = ("application_year", "state_code", "loan_purpose")

# Dimension columns that the aggregates read from the star schema.
STAR_COLUMNS = ("lei", *GEOGRAPHY_KEY_EXPRS, "loan_purpose", "action_taken")

# The columns that uniquely identify a row in each table.
GRAINS = {
    "executive_metrics": CUBE_KEYS,
    "county_volume": ("application_year", "state_code", "county_code", "loan_purpose"),
    "lender_volume": (*YEAR_STATE_PURPOSE, "lei"),
    "geography_metrics": ("application_year", "state_code", "county_code", "lei"),
}

_CUBE_MEASURES = (
    *VOLUME_COUNTS,
    *OUTCOME_COUNTS,
    "originated_loan_amount_sum",
    "originated_loan_amount_count",
    "average_income",
    "median_income",
)


class Aggregates(NamedTuple):
    """The four aggregate tables from one refresh, each with a `refreshed_at` column."""

    executive_metrics: DataFrame
    county_volume: DataFrame
    lender_volume: DataFrame
    geography_metrics: DataFrame


def executive_metrics(df: DataFrame) -> DataFrame:
    """Build a cube over year, state and purpose from the output of `add_aggregate_keys`.

    Medians cannot be rolled up from a finer grain, so each cube cell stores its own.
    """
    return roll_up(df, YEAR_STATE_PURPOSE, with_cube_cells, CUBE_KEYS, _CUBE_MEASURES)


def county_volume(df: DataFrame) -> DataFrame:
    """Aggregate application volume by year, state, county and purpose.

    Groups containing only purchased loans have a volume of 0.
    """
    return summarize(df, GRAINS["county_volume"], ["application_volume"])


def lender_volume(df: DataFrame, lenders: DataFrame) -> DataFrame:
    """Aggregate application volume by year, state, purpose and lender, and join lender names."""
    grain = GRAINS["lender_volume"]
    volumes_df = summarize(df, grain, ["application_volume"])
    return volumes_df.join(lenders, "lei", "left").select(
        *grain, "lender_name", "application_volume"
    )


def geography_metrics(df: DataFrame) -> DataFrame:
    """Compute additive outcome counts by year, state, county and lender."""
    return summarize(df, GRAINS["geography_metrics"], DECISION_COUNTS)


def build_aggregates(
    records_df: DataFrame, lenders: DataFrame, refreshed_at: datetime | None = None
) -> Aggregates:
    """Build the four aggregate DataFrames, timestamped with `refreshed_at` (default: now)."""
    keyed_df = add_aggregate_keys(records_df)
    tables = [
        executive_metrics(keyed_df),
        county_volume(keyed_df),
        lender_volume(keyed_df, lenders),
        geography_metrics(keyed_df),
    ]
    refresh_timestamp = lit(refreshed_at or datetime.now(UTC))
    return Aggregates(
        *(df.withColumn("refreshed_at", refresh_timestamp) for df in tables)
    )


def refresh_from_warehouse(
    spark: SparkSession, warehouse_path: str, output: str
) -> Aggregates:
    """Refresh the aggregates from the published warehouse, which has already been validated."""
    release = Release.open(spark, warehouse_path)
    return refresh_from_star(Star.read(release), output, source=release.name)


def refresh_from_star(
    star: Star, output: str, source: str = "", staging: DataFrame | None = None
) -> Aggregates:
    """Refresh the aggregates from a star schema's fact table.

    If provided, `staging` must have just been reconciled one-to-one with the facts. It already
    contains the dimension attributes, so it is read instead to avoid joins for each table, unless
    a key maps to multiple dimension rows.
    """
    if staging is not None and star.has_unique_keys(STAR_COLUMNS):
        records_df = staging
    else:
        records_df = star.records(STAR_COLUMNS)
    return refresh_aggregates(
        records_df, star.dimensions[LENDER].rows, output, source=source
    )


def refresh_aggregates(
    records_df: DataFrame,
    lenders: DataFrame,
    output: str,
    refreshed_at: datetime | None = None,
    source: str = "",
) -> Aggregates:
    """Rebuild the four tables concurrently, validate their grains, and publish them together."""
    tables = build_aggregates(records_df, lenders, refreshed_at)._asdict()
    release = Release.draft(records_df.sparkSession, output)

    def write_and_validate(table_name: str) -> DataFrame:
        written_df = release.write(table_name, tables[table_name])
        require_unique_grain(table_name, written_df, GRAINS[table_name])
        return written_df

    aggregates = Aggregates(
        *map_concurrently(records_df.sparkSession, write_and_validate, tables)
    )
    release.publish(source)
    return aggregates


def read_aggregates(spark: SparkSession, folder: str) -> Aggregates:
    """Read the aggregate tables from the latest refresh."""
    return Aggregates(*map(Release.open(spark, folder).read, Aggregates._fields))


def require_unique_grain(table_name: str, df: DataFrame, grain: Sequence[str]) -> None:
    """Raise `DataQualityError` if `df` has duplicate keys on the `grain` columns."""
    if duplicate_count := df.groupBy(*grain).count().filter("count > 1").count():
        raise DataQualityError(
            f"In {table_name}, {duplicate_count} values of {list(grain)} occur more than once"
        )


def describe_aggregates(aggregates: Aggregates) -> DataFrame:
    """Return one row per table with its row count, volume statistics and last refresh time."""
    labeled_dfs = (
        df.selectExpr(
            f"'{table_name}' AS table_name", "application_volume", "refreshed_at"
        )
        for table_name, df in aggregates._asdict().items()
    )
    return (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy("table_name")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(application_volume = 0) AS zero_volume_rows"),
            expr("sum(application_volume) AS total_volume"),
            expr("max(application_volume) AS largest_volume"),
            expr("max(refreshed_at) AS refreshed_at"),
        )
    )
