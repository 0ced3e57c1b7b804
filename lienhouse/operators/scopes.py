"""Rollup helpers that explode aggregate rows into every matching filter scope or cube cell."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lienhouse.domain import ALL, ALL_YEARS, LOAN_PURPOSES, STATES, YEARS
from lienhouse.functions.records import COUNTY
from lienhouse.functions.sql import alias_exprs, literal, literals, in_list


class ScopeFilter(NamedTuple):
    """A filter on `field` that accepts one of `values` or the wildcard value `everything`."""

    name: str
    field: str
    values: tuple
    everything: str | int
    sql_type: str


YEAR = ScopeFilter("scope_year", "application_year", YEARS, ALL_YEARS, "bigint")
STATE = ScopeFilter("scope_state", "state_code", STATES, ALL, "string")
PURPOSE = ScopeFilter(
    "scope_purpose", "loan_purpose", tuple(LOAN_PURPOSES), ALL, "string"
)

# The bit set in a cube cell's `rollup_level` when each key is rolled up.
CUBE_BITS = {YEAR: 4, STATE: 2, PURPOSE: 1}
CUBE_KEYS = ("rollup_level", *(scope_filter.field for scope_filter in CUBE_BITS))

_REPORTED_COLUMNS = (
    "state_code",
    "census_tract",
    "lei",
    "loan_purpose",
    "action_taken",
    "loan_amount",
    "income",
)


def add_aggregate_keys(records_df: DataFrame) -> DataFrame:
    """Project records with the aggregate tables' key columns so a query can run on either."""
    return records_df.selectExpr(
        "activity_year AS application_year",
        f"{COUNTY} AS county_code",
        *_REPORTED_COLUMNS,
    )


def explode_scopes(cells: DataFrame, *filters: ScopeFilter) -> DataFrame:
    """Explode each row into one row per matching combination of filter values.

    An unlisted value counts only toward the `everything` scope, even if it equals the wildcard.
    """
    scope_exprs = []
    for scope_filter in filters:
        wildcard = literal(scope_filter.everything)
        scope_arrays = f"array({scope_filter.field}, {wildcard}), array({wildcard})"
        is_listed = in_list(scope_filter.field, scope_filter.values)
        scope_exprs.append(
            f"explode(IF({is_listed}, {scope_arrays})) AS {scope_filter.name}"
        )
    return cells.selectExpr("*", *scope_exprs)


def build_all_scopes(spark: SparkSession, *filters: ScopeFilter) -> DataFrame:
    """Build the Cartesian product of filter values, including scopes that match no records."""
    scope_exprs = {
        scope_filter.name: f"explode(CAST(array({literals([*scope_filter.values, scope_filter.everything])}) "
        f"AS ARRAY<{scope_filter.sql_type}>))"
        for scope_filter in filters
    }
    return spark.range(1, numPartitions=1).selectExpr(*alias_exprs(scope_exprs))


def with_cube_cells(cells: DataFrame) -> DataFrame:
    """Explode each row into all eight grouping sets of year, state and purpose.

    `rollup_level` distinguishes a rolled-up key from a stored 0, `ALL` or null.
    """
    key_exprs = {
        scope_filter.field: f"IF(rollup_level & {bit} = 0, {scope_filter.field}, {literal(scope_filter.everything)})"
        for scope_filter, bit in CUBE_BITS.items()
    }
    other_cols = [column for column in cells.columns if column not in key_exprs]
    exploded_df = cells.selectExpr(
        "*", f"explode(array({literals(range(8))})) AS rollup_level"
    )
    return exploded_df.selectExpr("rollup_level", *alias_exprs(key_exprs), *other_cols)
