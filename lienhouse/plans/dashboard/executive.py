"""Executive dashboard panels for all 168 combinations of the year, state and purpose filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lienhouse.domain import OUTCOMES, UNKNOWN
from lienhouse.functions.sql import array, literal, in_list, struct, unpivot_expr
from lienhouse.operators.measures import (
    DECISION_COUNTS,
    DECISION_RATES,
    OUTCOME_COUNTS,
    measure_select_exprs,
    pre_aggregate,
    summarize,
)
from lienhouse.operators.ranking import top_per_group
from lienhouse.operators.scopes import (
    CUBE_BITS,
    PURPOSE,
    STATE,
    YEAR,
    build_all_scopes,
    explode_scopes,
)
from lienhouse.plans.dashboard.aggregates import YEAR_STATE_PURPOSE
from lienhouse.plans.lenders.directory import VOLUME_ORDER, with_lender_label

SCOPE_FILTERS = (YEAR, STATE, PURPOSE)
SCOPE_COLUMNS = tuple(scope_filter.name for scope_filter in SCOPE_FILTERS)
TOP_N = 8

# The dashboard uses the same outcome labels as the report, except for action 1.
OUTCOME_LABELS = {code: outcome.label for code, outcome in OUTCOMES.items()} | {
    1: "Originated"
}


def get_scope_metrics(cube: DataFrame) -> DataFrame:
    """Return the cube row for each scope, with null measures for scopes that have no records."""
    is_valid_scope = " AND ".join(
        f"(rollup_level & {bit} > 0 OR {in_list(scope_filter.field, scope_filter.values)})"
        for scope_filter, bit in CUBE_BITS.items()
    )
    metrics_df = cube.filter(is_valid_scope).withColumnsRenamed(
        {f.field: f.name for f in SCOPE_FILTERS}
    )
    return build_all_scopes(cube.sparkSession, *SCOPE_FILTERS).join(
        metrics_df.hint("broadcast"), [*SCOPE_COLUMNS], "left"
    )


def kpis(cube: DataFrame) -> DataFrame:
    """Compute the KPI card values. Empty scopes get null KPIs and supporting counts of zero."""
    count_columns = ["credit_decisions", "originations", "denials", "purchased_loans"]
    return get_scope_metrics(cube).selectExpr(
        *SCOPE_COLUMNS,
        "total_records IS NOT NULL AS has_data",
        *measure_select_exprs("total_records"),
        "application_volume",
        *measure_select_exprs(
            *count_columns,
            *DECISION_RATES,
            "average_originated_amount",
            "median_income",
        ),
    )


def compute_breakdowns(metrics: DataFrame) -> DataFrame:
    """Break down each scope by year, by purpose and by state, with a sort order for display.

    Groups with a null dimension value are dropped but still count toward the scope's volume.
    """
    measures = [*DECISION_COUNTS, *DECISION_RATES]
    dimensions = {
        "year": "string(application_year)",
        "purpose": "loan_purpose",
        "state": "state_code",
    }
    unpivoted_df = _aggregate_and_explode_scopes(metrics, [], measures).selectExpr(
        "*", unpivot_expr(dimensions, "breakdown", "code")
    )
    partition_by = f"PARTITION BY {', '.join(SCOPE_COLUMNS)}, breakdown"
    order_by = (
        "IF(breakdown = 'year', try_cast(code AS BIGINT), -application_volume), code"
    )
    share_expr = (
        f"try_divide(application_volume, sum(application_volume) OVER ({partition_by}))"
    )
    return (
        summarize(unpivoted_df, [*SCOPE_COLUMNS, "breakdown", "code"], measures)
        .selectExpr("*", f"{share_expr} AS volume_share")
        .filter("code IS NOT NULL")
        .selectExpr(
            "*", f"row_number() OVER ({partition_by} ORDER BY {order_by}) AS sort_order"
        )
    )


def outcome_distribution(metrics: DataFrame) -> DataFrame:
    """Return the record count and share of all eight outcomes for each non-empty scope."""
    measures = ["total_records", *OUTCOME_COUNTS]
    outcomes_expr = array(
        struct(
            action_taken=f"{code}L",
            action_label=literal(OUTCOME_LABELS[code]),
            record_count=outcome.measure,
        )
        for code, outcome in OUTCOMES.items()
    )
    return (
        summarize(
            _aggregate_and_explode_scopes(metrics, [], measures),
            SCOPE_COLUMNS,
            measures,
        )
        .selectExpr(*SCOPE_COLUMNS, "total_records", f"inline({outcomes_expr})")
        .selectExpr(
            "* EXCEPT (total_records)", "record_count / total_records AS record_share"
        )
    )


def top_lenders(metrics: DataFrame, lenders: DataFrame) -> DataFrame:
    """Return the top eight lenders by application volume in each scope."""
    top_df = with_lender_label(_top_per_scope(metrics, ["lei"], VOLUME_ORDER), lenders)
    return top_df.select(
        *SCOPE_COLUMNS, "volume_rank", "lei", "lender_label", "application_volume"
    )


def top_counties(metrics: DataFrame) -> DataFrame:
    """Return the top eight counties by application volume in each scope."""
    county_keys = ["state_code", "county_code"]
    order_by = "application_volume DESC, state_code, county_code"
    label_expr = f"""IF(
        upper(county_code) IN ('', '{UNKNOWN}'),
        'Unknown county',
        concat(state_code, ' \N{MIDDLE DOT} ', county_code)
    )"""
    return _top_per_scope(
        metrics.filter("state_code IS NOT NULL"), county_keys, order_by
    ).selectExpr(
        *SCOPE_COLUMNS,
        "volume_rank",
        *county_keys,
        f"{label_expr} AS county_label",
        "application_volume",
    )


def _aggregate_and_explode_scopes(
    metrics: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return explode_scopes(
        pre_aggregate(metrics, [*YEAR_STATE_PURPOSE, *keys], measures), *SCOPE_FILTERS
    )


def _top_per_scope(metrics: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    measures = ["application_volume"]
    volumes_df = summarize(
        _aggregate_and_explode_scopes(metrics, keys, measures),
        [*SCOPE_COLUMNS, *keys],
        measures,
    )
    active_df = volumes_df.filter("application_volume > 0")
    return top_per_group(active_df, SCOPE_COLUMNS, order_by, TOP_N, "volume_rank")
