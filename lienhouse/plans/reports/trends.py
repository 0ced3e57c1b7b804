"""Year-over-year changes in application volume and decision rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lienhouse.functions.sql import alias_exprs
from lienhouse.operators.measures import DECISION_RATES, pre_aggregate, summarize
from lienhouse.operators.scopes import PURPOSE, STATE, explode_scopes

TRACKED_MEASURES = ("application_volume", *DECISION_RATES)

# SQL for each year-over-year column. The `prior` struct holds the previous year's measures.
YOY_EXPRESSIONS = {
    "volume_change": (
        "try_divide(application_volume - prior.application_volume, prior.application_volume)"
    ),
    "origination_change_points": "100 * (origination_rate - prior.origination_rate)",
    "denial_change_points": "100 * (denial_rate - prior.denial_rate)",
    "comparison_label": "concat(application_year, ' vs ', prior.application_year)",
}


def compute_yoy_changes(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute tracked measures, `YOY_EXPRESSIONS` and `is_latest` per group and `application_year`.

    Only consecutive years are compared; the changes are null if the previous year is missing.
    """
    partition_clause = f"PARTITION BY {', '.join(group_keys)}" if group_keys else ""
    window = f"OVER ({partition_clause} ORDER BY application_year)"
    prior_expr = (
        f"lag(struct(application_year, {', '.join(TRACKED_MEASURES)})) {window}"
    )
    is_consecutive = f"lag(application_year) {window} + 1 = application_year"
    return (
        summarize(df, [*group_keys, "application_year"], TRACKED_MEASURES)
        .selectExpr(
            "*",
            f"IF({is_consecutive}, {prior_expr}, NULL) AS prior",
            f"lead(application_year) {window} IS NULL AS is_latest",
        )
        .selectExpr(
            *group_keys,
            "application_year",
            *TRACKED_MEASURES,
            *alias_exprs(YOY_EXPRESSIONS),
            "is_latest",
        )
    )


def compute_yoy_changes_by_scope(df: DataFrame) -> DataFrame:
    """Compute year-over-year changes for every state and purpose scope."""
    partial_aggs = pre_aggregate(
        df, ["application_year", "state_code", "loan_purpose"], TRACKED_MEASURES
    )
    return compute_yoy_changes(
        explode_scopes(partial_aggs, STATE, PURPOSE), ["scope_state", "scope_purpose"]
    )
