"""Top lenders by volume for each year scope. Lenders are ranked once, before any breakdown."""

from pyspark.sql import DataFrame

from lienhouse.functions.sql import unpivot_expr
from lienhouse.operators.assertions import assert_rows
from lienhouse.operators.measures import (
    IS_APPLICATION,
    VOLUME_AND_RATES,
    pre_aggregate,
    summarize,
)
from lienhouse.operators.ranking import top_per_group
from lienhouse.operators.scopes import YEAR, explode_scopes
from lienhouse.plans.lenders.directory import VOLUME_ORDER, with_lender_label

LENDER_MEASURES = (*VOLUME_AND_RATES, "average_originated_amount")
SCORECARD_LENDER_LIMIT = 15
MIX_LENDER_LIMIT = 10

# Unpivots applications into the two segment kinds used by the mix charts: state and purpose.
SEGMENTS = unpivot_expr(
    {"state": "state_code", "purpose": "loan_purpose"}, "segment_kind", "segment_code"
)


def scorecard(df: DataFrame, lenders: DataFrame) -> DataFrame:
    """Return the top 15 lenders per year scope, plus a rank 0 row totalling only those lenders."""
    by_year = pre_aggregate(df, ["application_year", "lei"], LENDER_MEASURES)
    lender_aggs = pre_aggregate(
        explode_scopes(by_year, YEAR), ["scope_year", "lei"], LENDER_MEASURES
    )
    detail_and_total_rows = _top_lenders_per_year(
        lender_aggs, SCORECARD_LENDER_LIMIT
    ).selectExpr(
        "* EXCEPT (volume_rank, lei)",
        "stack(2, volume_rank, lei, 0, NULL) AS (volume_rank, lei)",
    )
    scorecard_df = summarize(
        detail_and_total_rows, ["scope_year", "volume_rank", "lei"], LENDER_MEASURES
    )
    return check_scorecard(with_lender_label(scorecard_df, lenders)).select(
        "scope_year", "volume_rank", "lei", "lender_label", *LENDER_MEASURES
    )


def check_scorecard(scorecard_df: DataFrame) -> DataFrame:
    """Assert that ranks are contiguous from 0 and that the lender rows sum to the total row."""
    partition_clause = "PARTITION BY scope_year"
    total_checks = (
        f"sum(IF(volume_rank = 0, -{column}, {column})) OVER ({partition_clause}) = 0"
        for column in ("application_volume", "credit_decisions")
    )
    has_contiguous_ranks = (
        f"row_number() OVER ({partition_clause} ORDER BY volume_rank) = volume_rank + 1"
    )
    message = "The scorecard's ranks have gaps, or its measures cover different lenders"
    return assert_rows(
        scorecard_df, " AND ".join([has_contiguous_ranks, *total_checks]), message
    )


def segment_mix(records: DataFrame) -> DataFrame:
    """Break down the top 10 lenders' application volume by state and by purpose."""
    measures = ["application_volume"]
    group_keys = ["application_year", "lei", "state_code", "loan_purpose"]
    # The join below drops null lenders anyway; filtering them here lets both sides reuse one scan.
    applications = records.filter(f"{IS_APPLICATION} AND lei IS NOT NULL")
    scoped = explode_scopes(pre_aggregate(applications, group_keys, measures), YEAR)
    top_lenders = _top_lenders_per_year(
        summarize(scoped, ["scope_year", "lei"], measures), MIX_LENDER_LIMIT
    )
    # Safe to broadcast: only ten lenders per year scope.
    lender_totals = top_lenders.withColumnRenamed(
        "application_volume", "lender_volume"
    ).hint("broadcast")
    segments = summarize(
        scoped.join(lender_totals, ["scope_year", "lei"]).selectExpr("*", SEGMENTS),
        [
            "scope_year",
            "lei",
            "segment_kind",
            "segment_code",
            "volume_rank",
            "lender_volume",
        ],
        measures,
    )
    validated = check_segments(
        segments.withColumnRenamed("application_volume", "segment_volume")
    )
    return validated.selectExpr("*", "segment_volume / lender_volume AS segment_share")


def check_segments(segments: DataFrame) -> DataFrame:
    """Assert that the segment volumes of each kind sum to the lender's total volume."""
    segment_total = (
        "sum(segment_volume) OVER (PARTITION BY scope_year, lei, segment_kind)"
    )
    return assert_rows(
        segments,
        f"{segment_total} = lender_volume",
        "A lender's segments miss its total",
    )


def _top_lenders_per_year(lender_aggs: DataFrame, limit: int) -> DataFrame:
    active_lenders = lender_aggs.filter("application_volume > 0")
    return top_per_group(
        active_lenders, ["scope_year"], VOLUME_ORDER, limit, "volume_rank"
    )
