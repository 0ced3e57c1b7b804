"""Exact column statistics for raw rows, each computed in a single pass over the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienhouse.functions.cells import NULL_MARKERS, number, unless_missing
from lienhouse.functions.sql import literals
from lienhouse.operators.ranking import top_per_group
from lienhouse.operators.unpivot import (
    unpivot_fields,
    complete_field_statistics,
    value_counts,
)
from lienhouse.schema import get_record_fields

# `Exempt` is informative when profiling, so it is not treated as missing.
PROFILE_MISSING_MARKERS = tuple(marker for marker in NULL_MARKERS if marker != "Exempt")
PROFILED_VALUE = unless_missing("value", PROFILE_MISSING_MARKERS)

MAIN_CODED_FIELDS = (
    "derived_ethnicity",
    "derived_race",
    "derived_sex",
    "action_taken",
    "loan_type",
    "loan_purpose",
    "lien_status",
)

# Patterns for guessing a column's type from its name; the first match wins.
_NAME_HINTS = {
    "numeric": "_(amount|value|ratio|rate|percent|score|income|price|fee|cost|limit|pct)",
    "integer": "_(year|date)",
    "integer (coded)": "_(flag|type|code|status|indicator)",
}


def column_profile(rows: DataFrame) -> DataFrame:
    """Compute missing and exact distinct counts per field, and rank the fields by each."""
    fields = get_record_fields(rows.columns)
    count_exprs = {
        "total_rows": "sum(cells)",
        "missing_count": f"sum(IF({PROFILED_VALUE} IS NULL, cells, 0L))",
        "distinct_count": f"count({PROFILED_VALUE})",
    }
    totals = value_counts(rows, fields).groupBy("field_no")
    totals = totals.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items())
    )
    # The unpartitioned windows only process one row per field.
    return complete_field_statistics(totals, fields, list(count_exprs)).selectExpr(
        "column_name",
        "total_rows",
        "missing_count",
        "try_divide(100 * missing_count, total_rows) AS missing_pct",
        "distinct_count",
        "row_number() OVER (ORDER BY missing_count DESC, column_name) AS missing_rank",
        "row_number() OVER (ORDER BY distinct_count DESC, column_name) AS distinct_rank",
    )


def data_dictionary(rows: DataFrame) -> DataFrame:
    """Return each field's type as inferred from all its values and as guessed from its name."""
    fields = get_record_fields(rows.columns)
    type_flags = (
        value_counts(rows, fields)
        .filter("value NOT IN ('', 'NA')")
        .selectExpr("field_no", f"{number('value')} AS reading")
        .groupBy("field_no")
        .agg(
            F.expr("bool_and(reading IS NOT NULL) AS all_numbers"),
            F.expr("bool_and(reading % 1 = 0) AS all_whole"),
        )
    )
    when_clauses = (
        f"WHEN column_name RLIKE '{pattern}' THEN '{type_name}'"
        for type_name, pattern in _NAME_HINTS.items()
    )
    return complete_field_statistics(type_flags, fields, []).selectExpr(
        "column_name",
        "field_no + 1 AS column_no",
        "IF(all_numbers, IF(all_whole, 'integer', 'numeric'), 'string') AS inferred_type",
        f"CASE {' '.join(when_clauses)} ELSE 'string' END AS guessed_type",
        "concat('Field: ', column_name) AS description",
    )


def frequent_values(
    rows: DataFrame, fields: Sequence[str] = MAIN_CODED_FIELDS, limit: int = 5
) -> DataFrame:
    """Return the most frequent raw values per field, grouping all missing markers as null."""
    counts = (
        unpivot_fields(rows, fields)
        .groupBy("field_no", F.expr(f"{PROFILED_VALUE} AS field_value"))
        .agg(F.expr("count(*) AS row_count"))
    )
    order = "row_count DESC, field_value NULLS LAST"
    return top_per_group(counts, ["field_no"], order, limit, "value_rank").selectExpr(
        f"string(get(array({literals(fields)}), field_no)) AS column_name",
        "value_rank",
        "field_value",
        "row_count",
    )
