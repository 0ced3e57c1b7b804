"""KPI cards and state, purpose and county tables, built from `add_aggregate_keys` output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lienhouse.domain import YEARS
from lienhouse.functions.labels import county_label, purpose_label, state_name
from lienhouse.functions.sql import in_list
from lienhouse.operators.joins import with_scalar_columns
from lienhouse.operators.measures import (
    DECISION_RATES,
    IS_APPLICATION,
    OUTCOME_COUNTS,
    VOLUME_AND_RATES,
    VOLUME_COUNTS,
    pre_aggregate,
    roll_up,
    summarize,
)
from lienhouse.operators.scopes import STATE, YEAR, explode_scopes

CARD_MEASURES = (
    *VOLUME_COUNTS,
    *OUTCOME_COUNTS,
    *DECISION_RATES,
    "withdrawal_rate",
    "incomplete_rate",
    "total_loan_amount",
    "average_originated_amount",
    "average_income",
    "median_income",
)
SCORECARD_MEASURES = (*VOLUME_AND_RATES, "average_originated_amount", "median_income")
DENIAL_MEASURES = ("application_volume", "credit_decisions", "denial_rate")


def kpi_cards(records: DataFrame) -> DataFrame:
    """Compute all governed measures by year, plus a grand total row with a null year.

    The distinct lender and county counts describe the dimensions and are not filtered by year.
    """
    member_counts = (
        records.selectExpr(
            "stack(2, true, lei, false, county_code) AS (is_lender, code)"
        )
        .distinct()
        .selectExpr(
            "count_if(is_lender) AS distinct_lenders",
            "count_if(NOT is_lender) AS distinct_counties",
        )
    )

    def explode_year_scopes(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", "explode(array(application_year, NULL)) AS activity_year"
        )

    cards = roll_up(
        records,
        ["application_year"],
        explode_year_scopes,
        ["activity_year"],
        CARD_MEASURES,
    )
    return with_scalar_columns(cards, member_counts)


def by_state(records: DataFrame) -> DataFrame:
    """Compute the scorecard measures by state across all years."""
    return summarize(
        records, {"state_name": state_name("state_code")}, SCORECARD_MEASURES
    )


def state_volume_by_year(records: DataFrame) -> DataFrame:
    """Compute application volume by state, pivoted to one column per covered year."""
    pivot_conditions = {
        **{str(year): f"application_year = {year}" for year in YEARS},
        "other_years": f"NOT {in_list('application_year', YEARS)}",
        "total": "true",
    }
    return records.groupBy(expr(f"{state_name('state_code')} AS state_name")).agg(
        *(
            expr(f"count_if({IS_APPLICATION} AND {condition}) AS volume_{name}")
            for name, condition in pivot_conditions.items()
        )
    )


def purpose_scorecard(records: DataFrame) -> DataFrame:
    """Compute volume, share and denial rate by loan purpose for every year and state scope."""
    partial_aggs = pre_aggregate(
        records, ["application_year", "state_code", "loan_purpose"], DENIAL_MEASURES
    )
    scoped = explode_scopes(partial_aggs, YEAR, STATE).selectExpr(
        "*", f"{purpose_label('loan_purpose')} AS purpose_label"
    )
    scope_volume = "sum(application_volume) OVER (PARTITION BY scope_year, scope_state)"
    by_purpose = summarize(
        scoped, ["scope_year", "scope_state", "purpose_label"], DENIAL_MEASURES
    )
    return by_purpose.selectExpr(
        "*", f"try_divide(application_volume, {scope_volume}) AS volume_share"
    )


def denials_by_county(records: DataFrame) -> DataFrame:
    """Compute volume, decisions and denial rate by county label."""
    by_county = pre_aggregate(records, ["state_code", "county_code"], DENIAL_MEASURES)
    label = county_label("state_code", "county_code")
    return summarize(by_county, {"county_label": label}, DENIAL_MEASURES)
