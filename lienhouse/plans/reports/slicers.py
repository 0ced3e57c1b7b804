"""Option lists for the report's slicers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lienhouse.functions.sql import unpivot_expr
from lienhouse.operators.numbering import number_rows

# Maps each slicer to the column that supplies its options.
SLICERS = {
    "year": "application_year",
    "state": "state_code",
    "purpose": "loan_purpose",
    "county": "county_code",
    "lender": "lei",
}


def slicer_options(records: DataFrame) -> DataFrame:
    """Return each slicer's distinct non-null values, numbered from 1 in ascending order.

    `records` must be the output of `add_aggregate_keys`.
    """
    value_exprs = {slicer: f"string({column})" for slicer, column in SLICERS.items()}
    options = (
        records.selectExpr(unpivot_expr(value_exprs, "slicer", "option_value"))
        .filter("option_value IS NOT NULL")
        .distinct()
    )
    year_sort_key = expr("IF(slicer = 'year', bigint(option_value), NULL)")
    # Use one distributed row numbering across all five slicers, since the lender list can be long.
    numbered = number_rows(options, ["slicer", year_sort_key, "option_value"], "place")
    offsets = numbered.groupBy("slicer").agg(expr("min(place) AS first_place"))
    return numbered.join(broadcast(offsets), "slicer").selectExpr(
        "slicer", "option_value", "place - first_place + 1 AS sort_order"
    )
