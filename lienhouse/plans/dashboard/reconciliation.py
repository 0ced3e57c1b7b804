"""Reconcile the stored geography aggregate against source records or expected values."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lienhouse.errors import InvalidInputError
from lienhouse.functions.sql import alias_exprs, array, literal, struct
from lienhouse.operators.measures import (
    DECISION_COUNTS,
    MEASURES,
    sum_input_exprs,
    pre_aggregate,
    summarize,
)
from lienhouse.plans.dashboard.aggregates import GRAINS

_GRAIN = GRAINS["geography_metrics"]

# Grouping keys for each kind of scope to reconcile.
SCOPE_KINDS = {
    "all": (),
    "state": ("application_year", "state_code"),
    "county": ("application_year", "state_code", "county_code"),
    "lender": ("lei",),
}


class Comparison(NamedTuple):
    """The expected and actual values of one measure in a scope."""

    measure: str
    expected: float | None
    actual: float | None
    matches: bool


def reconcile(source_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Compute the five decision counts per scope and check that `stored_df` matches them.

    `source_df` is the output of `add_aggregate_keys`. A scope missing from either side is a
    mismatch.
    """

    def aggregate_counts(df: DataFrame, is_stored: bool) -> DataFrame:
        count_exprs = alias_exprs(sum_input_exprs(DECISION_COUNTS, df.columns))
        base_scopes = df.selectExpr(
            f"inline({_scopes_sql('county', 'lender')})", *count_exprs
        )
        sums = pre_aggregate(base_scopes, ["scope_kind", *_GRAIN], DECISION_COUNTS)
        return sums.selectExpr("*", f"{is_stored} AS is_stored")

    rollup_expr = f"IF(scope_kind = 'county', {_scopes_sql('county', 'state', 'all')}, {_scopes_sql('lender')})"
    combined_counts = (
        aggregate_counts(source_df, False)
        .union(aggregate_counts(stored_df, True))
        .selectExpr(f"inline({rollup_expr})", "is_stored", *DECISION_COUNTS)
        .groupBy("scope_kind", *_GRAIN)
        .agg(
            expr("min(is_stored) <> max(is_stored) AS on_both_sides"),
            *(
                expr(f"sum(IF(is_stored, 0L, {name})) AS {name}")
                for name in DECISION_COUNTS
            ),
            *(
                expr(f"sum(IF(is_stored, {name}, 0L)) AS stored_{name}")
                for name in DECISION_COUNTS
            ),
        )
    )
    counts_match = " AND ".join(f"{name} <=> stored_{name}" for name in DECISION_COUNTS)
    return combined_counts.selectExpr(
        "scope_kind",
        *_GRAIN,
        *DECISION_COUNTS,
        "stored_total_records AS aggregate_records",
        "stored_total_records - total_records AS record_variance",
        f"on_both_sides AND {counts_match} AS matches",
    ).withColumnRenamed("application_year", "activity_year")


def compare_with_expected(
    df: DataFrame,
    scope: Mapping[str, str | int],
    expected: Mapping[str, float | None],
    tolerance: float = 1e-6,
) -> list[Comparison]:
    """Compare the measures of one scope with externally approved values.

    `scope` maps key columns of `df` to the values to filter on.
    """
    if unknown := sorted(set(expected) - set(MEASURES)):
        raise InvalidInputError(f"Unknown measures: {unknown}")
    for column, value in scope.items():
        df = df.filter(col(column) == value)
    (actual,) = summarize(df, [], list(expected)).collect()

    def compare(name: str, expected_value: float | None) -> Comparison:
        actual_value = actual[name]
        if expected_value is None or actual_value is None:
            return Comparison(
                name, expected_value, actual_value, expected_value is actual_value
            )
        return Comparison(
            name,
            expected_value,
            actual_value,
            abs(actual_value - expected_value) <= tolerance,
        )

    return [compare(name, expected_value) for name, expected_value in expected.items()]


def _scopes_sql(*kinds: str) -> str:
    """Build a SQL array with one scope struct per kind, setting unused keys to null."""

    def build_key_exprs(kind: str) -> dict[str, str]:
        return {key: key if key in SCOPE_KINDS[kind] else "NULL" for key in _GRAIN}

    return array(
        struct(scope_kind=literal(kind), **build_key_exprs(kind)) for kind in kinds
    )
