"""Validate that the years and states in an extract's rows match its file name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lienhouse.domain import STATES
from lienhouse.functions.cells import normalize_code, number
from lienhouse.functions.sql import concat_matching_names, in_list, unpivot_expr
from lienhouse.operators.ranking import top_per_group
from lienhouse.plans.ingest.discovery import IS_RECOGNISED, parse_file_names
from lienhouse.sources.extracts import Delivery

MAX_SAMPLES = 5


def year_matches_file(year: str) -> str:
    """Build a SQL predicate that checks a raw year value against the row's `file_year`."""
    return f"{number(year)} <=> file_year"


def state_matches_file(state: str, covered_states: Sequence[str] = STATES) -> str:
    """Build a SQL predicate that checks a raw state value against the row's `file_state`.

    If `file_state` is null, any of `covered_states` is accepted.
    """
    code = normalize_code(state)
    return f"coalesce({code} = file_state, {in_list(code, covered_states)}, false)"


def check_file_consistency(delivery: Delivery) -> DataFrame:
    """Return mismatched row counts and an `agrees` flag for each recognised file."""
    return _count_mismatches(
        _validate_distinct_values(delivery), delivery.coverage.states
    )


def check_file_consistency_with_samples(delivery: Delivery) -> DataFrame:
    """Extend `check_file_consistency` with the five smallest mismatched raw years and states."""
    value_counts = _validate_distinct_values(delivery)
    mismatches = value_counts.filter("IF(bad_rows > 0, value, NULL) <> ''")
    samples = (
        top_per_group(mismatches, ["file_id", "field"], "value", MAX_SAMPLES, "place")
        .groupBy("file_id")
        .agg(
            expr(
                "sort_array(collect_list(value) FILTER (WHERE field = 'year')) AS years"
            ),
            expr(
                "sort_array(collect_list(value) FILTER (WHERE field = 'state')) AS states"
            ),
        )
    )
    return (
        _count_mismatches(value_counts, delivery.coverage.states)
        .join(samples, "file_id", "left")
        .selectExpr(
            "file_id",
            "total_rows",
            "bad_year_rows",
            "bad_state_rows",
            "concat_ws('|', years) AS bad_year_samples",
            "concat_ws('|', states) AS bad_state_samples",
            "missing_states",
            "agrees",
        )
    )


def _validate_distinct_values(delivery: Delivery) -> DataFrame:
    """Validate each file's distinct years and states. An empty file yields one null value."""
    fields_expr = unpivot_expr(
        {"year": "activity_year", "state": "state_code"}, "field", "value"
    )
    value_counts = (
        delivery.rows.selectExpr("file_id", fields_expr)
        .groupBy("file_id", "field", "value")
        .agg(expr("count(*) AS row_count"))
    )
    is_valid_state = state_matches_file("value", delivery.coverage.states)
    is_valid = f"IF(field = 'year', {year_matches_file('value')}, {is_valid_state})"
    return (
        parse_file_names(delivery.files)
        .filter(IS_RECOGNISED)
        .join(value_counts, "file_id", "left")
        .selectExpr("*", f"IF({is_valid}, 0L, row_count) AS bad_rows")
    )


def _count_mismatches(value_counts: DataFrame, states: Sequence[str]) -> DataFrame:
    def build_sum_expr(column: str, field: str) -> str:
        return f"sum(IF(field = '{field}', {column}, 0L))"

    covered_state = (
        f"IF(field = 'state' AND bad_rows = 0, {normalize_code('value')}, NULL)"
    )
    missing_state_conditions = {
        state: f"file_kind = 'multi_state' AND NOT array_contains(states, '{state}')"
        for state in sorted(states)
    }
    return (
        value_counts.groupBy("file_id", "file_kind")
        .agg(
            expr(f"{build_sum_expr('row_count', 'year')} AS total_rows"),
            expr(f"{build_sum_expr('bad_rows', 'year')} AS bad_year_rows"),
            expr(f"{build_sum_expr('bad_rows', 'state')} AS bad_state_rows"),
            expr(f"collect_set({covered_state}) AS states"),
        )
        .selectExpr(
            "* EXCEPT (file_kind, states)",
            f"{concat_matching_names(missing_state_conditions, '|')} AS missing_states",
            "bad_year_rows = 0 AND bad_state_rows = 0 AND missing_states = '' AS agrees",
        )
    )
