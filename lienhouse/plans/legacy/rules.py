"""The 19 strict validation rules of the legacy ingest, and their failure statistics."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame

from lienhouse.domain import YEARS
from lienhouse.functions.cells import number
from lienhouse.functions.sql import (
    alias_exprs,
    array,
    concat_matching_names_or_null,
    literal,
    in_list,
    struct,
    without_codegen,
)
from lienhouse.plans.legacy.columns import cast_field

REQUIRED_FIELDS = (
    "activity_year",
    "lei",
    "census_tract",
    "loan_amount",
    "action_taken",
)


def _matches(pattern: str) -> Callable[[str], str]:
    return lambda value: rf"{value} RLIKE r'\A{pattern}\z'"


def _within(low: int, high: int) -> Callable[[str], str]:
    return lambda value: f"{value} >= {low} AND {value} <= {high}"


# Constraints on each field's non-null values after casting, in rule order. The bounds are
# narrower than the current code lists: loan purposes 31, 32, 4 and 5 fail.
VALID_VALUES = {
    "activity_year": lambda value: in_list(value, YEARS),
    "lei": _matches("[A-Z0-9]{20}"),
    "state_code": _matches("[A-Za-z]{2}"),
    "county_code": _matches("[0-9]{5}"),
    "census_tract": _matches("[0-9]{11}"),
    "loan_amount": lambda value: f"{value} > 0",
    "income": lambda value: f"{value} >= 0",
    "applicant_age": _within(0, 110),
    "co_applicant_age": _within(0, 110),
    "loan_to_value_ratio": _within(0, 500),
    "debt_to_income_ratio": _within(0, 1000),
    "interest_rate": _within(0, 30),
    "rate_spread": _within(-10, 30),
    "hoepa_status": _within(1, 3),
    "action_taken": _within(1, 8),
    "loan_type": _within(1, 4),
    "loan_purpose": _within(1, 3),
    "lien_status": _within(1, 3),
}
RULE_NAMES = ("required_not_null", *VALID_VALUES)

# If one of these columns is missing, its rule fails every row. Other missing columns' rules pass.
_NON_NULLABLE_FIELDS = ("loan_purpose", "lien_status")
_SEPARATOR = "; "


def failures(columns: Collection[str]) -> dict[str, str]:
    """Return each rule's SQL failure condition for raw rows with the given columns."""
    null_checks = (
        f"{cast_field(f)} IS NULL" if f in columns else "true" for f in REQUIRED_FIELDS
    )
    conditions = {"required_not_null": " OR ".join(null_checks)}
    for field, constraint in VALID_VALUES.items():
        if field not in columns:
            conditions[field] = "true" if field in _NON_NULLABLE_FIELDS else "false"
            continue
        # Name-based type inference leaves `rate_spread` as a string, but its rule needs a number.
        value = number(field) if field == "rate_spread" else cast_field(field)
        conditions[field] = f"NOT ({constraint(value)})"
    return conditions


def rejection_reason(columns: Collection[str]) -> str:
    """Return SQL listing the rules a raw row with these columns fails, or null if it passes all."""
    return concat_matching_names_or_null(failures(columns), _SEPARATOR)


def recorded_failures() -> dict[str, str]:
    """Return each rule's SQL failure condition for rows that already have a `rejection_reason`."""
    reasons = f"split(rejection_reason, '{_SEPARATOR}')"
    return {name: f"array_contains({reasons}, '{name}')" for name in RULE_NAMES}


def rule_statistics(rows: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Compute the failure count and rate per rule, plus an `any` entry covering all rules."""
    flags = {**conditions, "lei": without_codegen(conditions["lei"])}
    predicates = {**{name: name for name in flags}, "any": " OR ".join(flags)}
    counts_expr = array(
        struct(rule_name=literal(name), failed_rows=f"count_if({predicate})")
        for name, predicate in predicates.items()
    )
    return (
        rows.selectExpr(*alias_exprs(flags))
        .selectExpr(f"{counts_expr} AS counts", "count(*) AS total_rows")
        .selectExpr("inline(counts)", "total_rows")
        .selectExpr("*", "try_divide(failed_rows, total_rows) AS failure_rate")
    )
