"""Summary metrics, top counties, lenders and metro areas, product mix and pricing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lienhouse.functions.cells import number
from lienhouse.functions.records import COUNTY
from lienhouse.functions.sql import unpivot_expr
from lienhouse.operators.measures import summarize
from lienhouse.operators.ranking import top_per_group
from lienhouse.operators.scopes import YEAR, explode_scopes

NO_METRO_AREA = "99999"

_PRICING_MEANS = {
    "average_ltv": "loan_to_value_ratio",
    "average_dti": "debt_to_income_ratio",
    "average_interest_rate": "interest_rate",
    "average_rate_spread": "rate_spread",
}


def compute_summary_metrics(records_df: DataFrame) -> DataFrame:
    """Return one row of summary metrics. Rates divide by all records, not by credit decisions."""
    measures = [
        "total_records",
        "originations",
        "denials",
        "average_loan_amount",
        "median_income",
    ]
    return summarize(records_df, [], measures).selectExpr(
        "total_records AS total_applications",
        "originations",
        "originations AS approvals",
        "denials",
        "try_divide(originations, total_records) AS approval_rate",
        "try_divide(denials, total_records) AS denial_rate",
        "average_loan_amount",
        "median_income",
    )


def busiest_counties_and_lenders(records_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top counties (regardless of state) and top lenders by record count."""
    counts_df = (
        records_df.selectExpr(
            unpivot_expr({"county": COUNTY, "lender": "lei"}, "list_name", "code")
        )
        .groupBy("list_name", "code")
        .agg(expr("count(*) AS application_count"))
    )
    top_df = top_per_group(
        counts_df, ["list_name"], "application_count DESC, code", limit, "list_rank"
    )
    return top_df.select("list_name", "list_rank", "code", "application_count")


def code_distribution(records_df: DataFrame, *fields: str) -> DataFrame:
    """Compute the record count and percentage of all records per code for each of `fields`."""
    percentage_expr = "100 * application_count / sum(application_count) OVER (PARTITION BY field_name)"
    return (
        records_df.selectExpr(
            unpivot_expr({field: field for field in fields}, "field_name", "code")
        )
        .groupBy("field_name", "code")
        .agg(expr("count(*) AS application_count"))
        .selectExpr("*", f"{percentage_expr} AS percentage")
    )


def compute_pricing_metrics(records_df: DataFrame) -> DataFrame:
    """Compute mean ratios, mean rates and the high-cost share by year, state and loan type.

    Means include only numeric values; ranges such as `<20%` are excluded.
    """
    group_cols = ["activity_year", "state_code", "loan_type"]
    numeric_exprs = (f"{number(field)} AS {field}" for field in _PRICING_MEANS.values())
    return (
        records_df.selectExpr(*group_cols, "hoepa_status", *numeric_exprs)
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS total_records"),
            expr("count(interest_rate) AS priced_records"),
            *(
                expr(f"avg({field}) AS {name}")
                for name, field in _PRICING_MEANS.items()
            ),
            expr("count_if(hoepa_status = '1') / count(*) AS high_cost_share"),
        )
    )


def top_metro_areas(records_df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top metro areas by loan amount per year scope, with their shares of the total.

    Loans outside any metro area are excluded from the ranking but included in the total.
    """
    measures = ["total_loan_amount"]
    yearly_df = summarize(
        records_df.filter("loan_amount IS NOT NULL"),
        {"application_year": "activity_year", "derived_msa_md": "derived_msa_md"},
        measures,
    )
    share_expr = "try_divide(total_loan_amount, sum(total_loan_amount) OVER (PARTITION BY scope_year))"
    metro_df = (
        summarize(
            explode_scopes(yearly_df, YEAR), ["scope_year", "derived_msa_md"], measures
        )
        .selectExpr("*", f"{share_expr} AS amount_share")
        .filter(f"derived_msa_md <> '{NO_METRO_AREA}'")
    )
    order_by = "total_loan_amount DESC, derived_msa_md"
    return top_per_group(
        metro_df, ["scope_year"], order_by, limit, "amount_rank"
    ).selectExpr(
        "scope_year",
        "amount_rank",
        "derived_msa_md",
        "total_loan_amount",
        "amount_share",
        "sum(amount_share) OVER (PARTITION BY scope_year ORDER BY amount_rank) AS cumulative_share",
    )
