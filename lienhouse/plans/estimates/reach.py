"""Estimate distinct lender and tract counts for any area and year range from stored sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lienhouse.operators.measures import IS_APPLICATION
from lienhouse.plans.estimates.sketches import HLL_LG_CONFIG_K
from lienhouse.sources.releases import Release

REACH_SUMMARIES = "reach_summaries"


def publish_summaries(df: DataFrame, output: str) -> DataFrame:
    """Publish application volume and lender and tract HLL sketches by year, state and county."""

    def build_sketch_expr(column: str) -> str:
        # HLL sketches ignore empty strings, so hash values first to make sure they are counted.
        return f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {HLL_LG_CONFIG_K})"

    county_groups = df.filter(IS_APPLICATION).groupBy(
        "application_year", "state_code", "county_code"
    )
    summaries = county_groups.agg(
        expr("count(*) AS application_volume"),
        expr(f"{build_sketch_expr('lei')} AS lenders"),
        expr(f"{build_sketch_expr('census_tract')} AS tracts"),
    )
    release = Release.draft(df.sparkSession, output)
    stored_df = release.write(REACH_SUMMARIES, summaries)
    release.publish()
    return stored_df


def market_reach(summaries: DataFrame) -> DataFrame:
    """Estimate distinct lender and tract counts at the county, state and national levels.

    Filter `summaries` first to restrict the years. Sketches merge by set union, so a lender active
    in several years or counties is counted once per area.
    """
    area_levels_expr = """stack(3,
        'county', state_code, county_code, 'state', state_code, NULL, 'national', NULL, NULL
    ) AS (area_level, state_code, county_code)"""
    return (
        summaries.selectExpr(
            area_levels_expr, "application_volume", "lenders", "tracts"
        )
        .groupBy("area_level", "state_code", "county_code")
        .agg(
            expr("sum(application_volume) AS application_volume"),
            expr("hll_sketch_estimate(hll_union_agg(lenders)) AS lender_estimate"),
            expr("hll_sketch_estimate(hll_union_agg(tracts)) AS tract_estimate"),
        )
    )
