"""Geographic footprint and market share of each lender by year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lienhouse.domain import UNKNOWN
from lienhouse.functions.records import COUNTY
from lienhouse.operators.joins import lookup_join
from lienhouse.operators.measures import IS_APPLICATION
from lienhouse.session import checkpoint

_MARKET_KEYS = ("activity_year", "state_code", "county")


def market_positions(records_df: DataFrame) -> DataFrame:
    """Count markets served, led and entered per year and lender, and identify the primary market.

    A market is a known county in a known state; other applications count only toward application
    volume. All lenders tied for the highest volume count as leaders. Market entries are relative
    to the previous year and are null if the lender has no applications in that year.
    """
    lender_volumes_df = checkpoint(
        records_df.filter(IS_APPLICATION)
        .groupBy("activity_year", "state_code", expr(f"{COUNTY} AS county"), "lei")
        .agg(expr("count(*) AS volume"))
    )
    market_volumes_df = checkpoint(
        lender_volumes_df.filter(f"state_code IS NOT NULL AND county <> '{UNKNOWN}'")
        .groupBy(*_MARKET_KEYS)
        .agg(
            expr("sum(volume) AS market_volume"), expr("max(volume) AS leading_volume")
        )
    )

    def has_prior_year_expr(partition_by: str) -> str:
        previous_year = f"lag(activity_year) OVER (PARTITION BY {partition_by} ORDER BY activity_year)"
        return f"{previous_year} + 1 <=> activity_year"

    known_market_filter = "FILTER (WHERE market_volume IS NOT NULL)"
    market_sort_key = (
        "struct(-volume, state_code, county, volume / market_volume AS share)"
    )
    # Each lender has at most one row per county and year, so a single shuffle by lender is enough
    # for the remaining windows and aggregation.
    return (
        lookup_join(lender_volumes_df, market_volumes_df, _MARKET_KEYS, salt_by=["lei"])
        .repartition("lei")
        .selectExpr(
            "*", f"{has_prior_year_expr('lei, state_code, county')} AS was_served"
        )
        .groupBy("activity_year", "lei")
        .agg(
            expr("sum(volume) AS application_volume"),
            expr("count(market_volume) AS markets_served"),
            expr("count_if(volume = leading_volume) AS markets_led"),
            expr(f"count_if(NOT was_served) {known_market_filter} AS entered"),
            expr(
                f"sum(volume) {known_market_filter} / sum(market_volume) AS footprint_share"
            ),
            expr(f"min({market_sort_key}) {known_market_filter} AS main"),
        )
        .selectExpr(
            "* EXCEPT (entered, footprint_share, main)",
            f"IF({has_prior_year_expr('lei')}, entered, NULL) AS markets_entered",
            "footprint_share",
            "main.state_code AS main_state",
            "main.county AS main_county",
            "main.share AS main_market_share",
        )
    )
