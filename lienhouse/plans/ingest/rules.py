"""Type casting and the four validation rules for raw rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from lienhouse.domain import OUTCOMES
from lienhouse.functions.cells import (
    cell_value,
    try_parse_number,
    strip,
    unless_missing,
)
from lienhouse.functions.sql import (
    alias_exprs,
    concat_matching_names_or_null,
    in_list,
    quoted,
)
from lienhouse.schema import NUMERIC_FIELDS

# Lender identifier values treated as missing after stripping whitespace.
_MISSING_LEI_MARKERS = ("", "NA", "N/A", "nan", "<NA>")


class RejectionRule(NamedTuple):
    """A field and the SQL condition that rejects a row, with `{}` standing for the cast value."""

    field: str
    fails: str


# Listed in the order they appear in `rejection_reason`. A missing loan amount is allowed.
RULES = {
    "missing_activity_year": RejectionRule("activity_year", "{} IS NULL"),
    "missing_lei": RejectionRule("lei", "{} IS NULL"),
    "invalid_action_taken": RejectionRule(
        "action_taken", f"({in_list('{}', OUTCOMES)}) IS NOT TRUE"
    ),
    "invalid_loan_amount": RejectionRule("loan_amount", "{} <= 0"),
}


def validate_rows(
    rows: DataFrame, fields: Sequence[str], extra_rules: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast the raw `fields` of `rows` and add the `rejection_reason` and `verdict` columns.

    Null markers and unparseable numbers become null. Rules for absent fields are skipped.
    `extra_rules` maps rule names to additional SQL rejection conditions on the raw row.
    """
    column_exprs = {
        name: _cast_field(name) if name in fields else quoted(name)
        for name in rows.columns
    }
    failure_conditions = {
        name: rule.fails.format(column_exprs[rule.field])
        for name, rule in RULES.items()
        if rule.field in fields
    }
    reason_expr = concat_matching_names_or_null(
        {**failure_conditions, **(extra_rules or {})}, ";"
    )
    return rows.selectExpr(
        *alias_exprs({**column_exprs, **verdict_columns(reason_expr)})
    )


def verdict_columns(reason_expr: str) -> dict[str, str]:
    """Return SQL for `rejection_reason` and `verdict`. A row is clean if `reason_expr` is null."""
    return {
        "rejection_reason": reason_expr,
        "verdict": f"IF({reason_expr} IS NULL, 'clean', 'rejected')",
    }


def _cast_field(field: str) -> str:
    if field in NUMERIC_FIELDS:
        return try_parse_number(field, NUMERIC_FIELDS[field])
    value = cell_value(quoted(field))
    return (
        unless_missing(strip(value), _MISSING_LEI_MARKERS) if field == "lei" else value
    )
