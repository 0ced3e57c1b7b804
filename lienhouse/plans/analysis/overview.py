"""Analytical views of lending by year, outcome, borrower, geography and lender."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lienhouse.functions.labels import action_label, short_action_label
from lienhouse.functions.sql import array, literal, struct
from lienhouse.operators.measures import (
    sum_input_exprs,
    measure_select_exprs,
    summarize,
)
from lienhouse.plans.warehouse.dimensions import (
    GEOGRAPHY_KEY_EXPRS,
    extract_geographies,
)
from lienhouse.schema import TRACT_ATTRIBUTES, slots

AMOUNT_AND_INCOME_MEASURES = (
    "total_loan_amount",
    "average_loan_amount",
    "total_income",
    "average_income",
)

BORROWER_ATTRIBUTES = (
    *slots("applicant_race"),
    *slots("applicant_ethnicity"),
    "applicant_sex",
    "applicant_age",
    "applicant_credit_score_type",
)

# Maps each key field to its source column and the SQL predicate that flags invalid values.
_PLAUSIBILITY_CHECKS = {
    "application_year": ("activity_year", "activity_year NOT BETWEEN 2000 AND 2030"),
    "lei": ("lei", "coalesce(trim(lei), '') = ''"),
    "loan_amount": ("loan_amount", "loan_amount <= 0"),
    "income": ("income", "income < 0"),
}


def lending_overview(records_df: DataFrame) -> DataFrame:
    """Compute the record count and total, mean and exact median loan amount and income by year."""
    measures = [
        "total_records",
        *AMOUNT_AND_INCOME_MEASURES,
        "median_loan_amount",
        "median_income",
    ]
    yearly_df = summarize(records_df, {"application_year": "activity_year"}, measures)
    return yearly_df.withColumnRenamed("total_records", "total_applications")


def outcome_shares(records_df: DataFrame) -> DataFrame:
    """Return the labels, record count and percentage of all records for each action code."""
    return summarize(records_df, ["action_taken"], ["total_records"]).selectExpr(
        "action_taken",
        f"{action_label('action_taken')} AS action_label",
        f"{short_action_label('action_taken')} AS short_label",
        "total_records AS application_count",
        "100 * total_records / sum(total_records) OVER () AS percentage",
    )


def borrower_incomes(records_df: DataFrame) -> DataFrame:
    """Compute the record count and mean and exact median income, grouped by borrower attributes."""
    measures = ["total_records", "average_income", "median_income"]
    # One JSON key makes the median's shuffles and join much cheaper than 13 separate key columns.
    summary_df = summarize(
        records_df, {"traits": f"to_json({array(BORROWER_ATTRIBUTES)})"}, measures
    )
    return summary_df.selectExpr(
        "from_json(traits, 'array<string>') AS traits", *measures
    ).selectExpr(
        *(
            f"traits[{index}] AS {attribute}"
            for index, attribute in enumerate(BORROWER_ATTRIBUTES)
        ),
        "total_records AS applicant_count",
        "average_income",
        "median_income",
    )


def tract_lending(records_df: DataFrame) -> DataFrame:
    """Return each census tract's attributes, record count, and loan amount and income measures."""
    return extract_geographies(
        records_df, sum_input_exprs(["total_records", *AMOUNT_AND_INCOME_MEASURES])
    ).selectExpr(
        *GEOGRAPHY_KEY_EXPRS,
        *TRACT_ATTRIBUTES,
        "total_records AS application_count",
        *measure_select_exprs(*AMOUNT_AND_INCOME_MEASURES),
    )


def lending_totals(records_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the record count and total and mean loan amount and income per group."""
    summary_df = summarize(
        records_df, group_cols, ["total_records", *AMOUNT_AND_INCOME_MEASURES]
    )
    return summary_df.withColumnRenamed("total_records", "application_count")


def data_quality(records_df: DataFrame) -> DataFrame:
    """Count null and invalid values in the four key fields in a single pass."""
    counts_expr = array(
        struct(
            field_name=literal(name),
            null_count=f"count_if({column} IS NULL)",
            invalid_count=f"count_if({is_invalid})",
        )
        for name, (column, is_invalid) in _PLAUSIBILITY_CHECKS.items()
    )
    return records_df.selectExpr(f"{counts_expr} AS counts").selectExpr(
        "inline(counts)"
    )
