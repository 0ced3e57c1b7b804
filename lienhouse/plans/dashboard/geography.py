"""Geographic drill-down from nation to state to county, for any year and lender."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lienhouse.domain import STATE_FIPS, STATE_NAMES, STATES
from lienhouse.functions.labels import official_county_name, plain_lender_label
from lienhouse.functions.sql import alias_exprs, decode, in_list, struct
from lienhouse.operators.joins import lookup_join, measure_bytes
from lienhouse.operators.measures import (
    DECISION_COUNTS,
    DECISION_RATES,
    RATIOS,
    pre_aggregate,
    summarize,
)
from lienhouse.operators.scopes import YEAR, explode_scopes
from lienhouse.plans.dashboard.aggregates import GRAINS
from lienhouse.plans.dashboard.requests import GEOGRAPHIC_SCOPE
from lienhouse.plans.warehouse.counties import get_county_names
from lienhouse.session import checkpoint

AREA_MEASURES = (*DECISION_COUNTS, *DECISION_RATES)
AREA_ATTRIBUTES = ("level", "code", "name")

_SCOPE_COLUMNS = tuple(GEOGRAPHIC_SCOPE)
_GRAIN = GRAINS["geography_metrics"]
_HAS_PARENT = "(scope_county IS NOT NULL OR scope_state IS NOT NULL)"


def with_scope_metrics(
    df: DataFrame,
    metrics: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Add the measures for each row's scope and, as `parent_*`, for its parent area.

    `df` must have the four geography filter columns (null when unset), with the year as a string.
    Scopes are deduplicated so each is computed once, by an equi-join to the rollups of `metrics`.
    `materialize` is applied to the distinct scopes because they are read several times.
    """
    scopes_df = materialize(df.select(*_SCOPE_COLUMNS).distinct())
    parent_state = "IF(scope_county IS NULL, NULL, scope_state)"
    rollup_keys_df = scopes_df.selectExpr(
        "*",
        f"""stack(2,
            false, scope_year, scope_state, scope_county, scope_lei,
            true, scope_year, {parent_state}, NULL, scope_lei
        ) AS (is_parent, {", ".join(_GRAIN)})""",
    )
    # Upper bound on the lookup table sizes below: for each scope (4 string columns), they hold
    # either one row with 14 extra numeric columns or two rows with 5 extra each.
    max_lookup_bytes = 5 * measure_bytes(scopes_df)
    rollups_df = _compute_rollups(metrics, rollup_keys_df, max_lookup_bytes)
    scope_counts_df = lookup_join(
        rollup_keys_df,
        rollups_df,
        _GRAIN,
        salt_by=_SCOPE_COLUMNS,
        null_safe=True,
        table_bytes=max_lookup_bytes,
    )

    def build_sum_expr(column: str, is_parent: bool) -> str:
        return f"coalesce(sum({column}) FILTER (WHERE is_parent = {is_parent}), 0L)"

    def build_measure_expr(name: str, is_parent: bool) -> str:
        if name in RATIOS:
            return f"try_divide({', '.join(build_sum_expr(column, is_parent) for column in RATIOS[name])})"
        return build_sum_expr(name, is_parent)

    scope_metrics_df = scope_counts_df.groupBy(*_SCOPE_COLUMNS).agg(
        *(
            expr(f"{build_measure_expr(name, False)} AS {name}")
            for name in AREA_MEASURES
        ),
        *(
            expr(
                f"IF({_HAS_PARENT}, {build_measure_expr(name, True)}, NULL) AS parent_{name}"
            )
            for name in AREA_MEASURES
        ),
    )
    joined_df = lookup_join(
        df,
        scope_metrics_df,
        _SCOPE_COLUMNS,
        salt_by=df.columns,
        null_safe=True,
        table_bytes=max_lookup_bytes,
    )
    return joined_df.selectExpr("*", "total_records > 0 AS has_data")


def with_scope_labels(
    df: DataFrame, counties: DataFrame, lenders: DataFrame
) -> DataFrame:
    """Add the level, code and name of each row's area and parent area, plus the lender label."""
    county_names_df = get_county_names(counties).selectExpr(
        "state_code AS scope_state", "county_code AS scope_county", "listed_name"
    )
    lender_labels_df = lenders.selectExpr(
        "lei AS scope_lei",
        f"{plain_lender_label('lei', 'lender_name')} AS lender_label",
    )
    labeled_df = lookup_join(
        df,
        county_names_df,
        ["scope_state", "scope_county"],
        salt_by=df.columns,
        table_bytes=measure_bytes(counties),
    )
    labeled_df = lookup_join(
        labeled_df, lender_labels_df, ["scope_lei"], salt_by=df.columns
    )

    county_name = official_county_name("scope_county", "listed_name")
    state_name = decode("scope_state", STATE_NAMES, "scope_state")
    county = struct(level="'county'", code="scope_county", name=county_name)
    state = struct(level="'state'", code="scope_state", name=state_name)
    nation = struct(level="'national'", code="'US'", name="'United States'")
    area_exprs = {
        "scope": f"nvl2(scope_county, {county}, nvl2(scope_state, {state}, {nation}))",
        "parent": f"nvl2(scope_county, {state}, nvl2(scope_state, {nation}, NULL))",
    }
    attribute_exprs = (
        f"{prefix}.{attr} AS {prefix}_{attr}"
        for prefix in area_exprs
        for attr in AREA_ATTRIBUTES
    )
    return labeled_df.selectExpr("*", *alias_exprs(area_exprs)).selectExpr(
        *df.columns, *attribute_exprs, "lender_label"
    )


def state_comparison(metrics: DataFrame) -> DataFrame:
    """Return measures for covered states with applications, per year and lender filter."""
    window_spec = "PARTITION BY scope_year, scope_lei ORDER BY application_volume DESC, state_fips"
    states_df = _aggregate_by_year_and_lender(metrics, ["state_code"]).selectExpr(
        "*", f"{decode('state_code', STATE_FIPS)} AS state_fips"
    )
    return states_df.selectExpr(
        "scope_year",
        "scope_lei",
        "state_code",
        "state_fips",
        f"{decode('state_code', STATE_NAMES)} AS state_name",
        f"row_number() OVER ({window_spec}) AS sort_order",
        *AREA_MEASURES,
    )


def county_comparison(metrics: DataFrame, counties: DataFrame) -> DataFrame:
    """Return measures for covered states' counties with applications, per year and lender filter."""
    county_keys = ["state_code", "county_code"]
    labeled_df = lookup_join(
        _aggregate_by_year_and_lender(metrics, county_keys),
        get_county_names(counties),
        county_keys,
        salt_by=["scope_lei"],
        table_bytes=measure_bytes(counties),
    )
    return labeled_df.selectExpr(
        "scope_year",
        "scope_lei",
        *county_keys,
        f"{official_county_name('county_code', 'listed_name')} AS county_name",
        "is_listed IS TRUE AS mapped",
        *AREA_MEASURES,
    )


def _aggregate_by_year_and_lender(
    metrics: DataFrame, area_keys: list[str]
) -> DataFrame:
    """Aggregate measures by area, `scope_year` and `scope_lei` (null for the all-lender total)."""
    covered_df = metrics.filter(in_list("state_code", STATES))
    base_grain_df = pre_aggregate(
        covered_df, ["application_year", "lei", *area_keys], AREA_MEASURES
    )
    lender_rollup_expr = "explode(array_distinct(array(lei, NULL))) AS scope_lei"
    scoped_df = explode_scopes(base_grain_df, YEAR).selectExpr("*", lender_rollup_expr)
    totals_df = summarize(
        scoped_df, ["scope_year", "scope_lei", *area_keys], AREA_MEASURES
    )
    return totals_df.filter("application_volume > 0")


def _compute_rollups(
    metrics: DataFrame, rollup_keys: DataFrame, rollup_keys_bytes: int
) -> DataFrame:
    """Aggregate counts for the combinations in `rollup_keys`. A null key rolls up that dimension."""
    base_grain_df = pre_aggregate(metrics, _GRAIN, DECISION_COUNTS)
    rollup_exprs = {
        key: f"explode(IF({key} IS NULL, array(NULL), array(string({key}), NULL)))"
        for key in _GRAIN
    }
    requested_df = lookup_join(
        base_grain_df.selectExpr(
            f"xxhash64({', '.join(_GRAIN)}) AS cell",
            *DECISION_COUNTS,
            *alias_exprs(rollup_exprs),
        ),
        rollup_keys.select(*_GRAIN),
        _GRAIN,
        salt_by=["cell"],
        how="left_semi",
        null_safe=True,
        table_bytes=rollup_keys_bytes,
    )
    return summarize(requested_df, _GRAIN, DECISION_COUNTS)
