"""Compare denials by demographic group with those expected from a lender's market and product mix.

This is a screening tool for further review. It reports disparities but does not explain them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lienhouse.functions.sql import unpivot_expr
from lienhouse.operators.joins import lookup_join
from lienhouse.operators.measures import COUNTS, IS_CREDIT_DECISION, summarize
from lienhouse.session import checkpoint

MARKET_KEYS = (
    "activity_year",
    "state_code",
    "derived_msa_md",
    "loan_purpose",
    "lien_status",
)
DEMOGRAPHIC_COLUMNS = (
    "derived_race",
    "derived_ethnicity",
    "derived_sex",
    "applicant_age",
)


def denial_disparities(records_df: DataFrame) -> DataFrame:
    """Compute actual and expected denials by lender and demographic group.

    Rows with a null `scope_lei` cover all lenders. Each decision's expected denial rate is the
    rate across all lenders in its market (`MARKET_KEYS`). Null is treated as a regular value in
    both market keys and demographic columns.
    """
    decisions_df = records_df.filter(IS_CREDIT_DECISION)
    market_rates_df = checkpoint(summarize(decisions_df, MARKET_KEYS, ["denial_rate"]))
    joined_df = lookup_join(
        decisions_df,
        market_rates_df,
        MARKET_KEYS,
        salt_by=["record_id"],
        null_safe=True,
    )
    by_lender_df = (
        joined_df.selectExpr(
            "*",
            unpivot_expr(
                {col: col for col in DEMOGRAPHIC_COLUMNS}, "trait", "trait_value"
            ),
        )
        .groupBy("lei", "trait", "trait_value")
        .agg(
            expr("count(*) AS credit_decisions"),
            expr(f"count_if({COUNTS['denials']}) AS denials"),
            expr("sum(denial_rate) AS expected_denials"),
        )
    )
    by_scope_df = (
        by_lender_df.selectExpr("*", "explode(array(lei, NULL)) AS scope_lei")
        .groupBy("scope_lei", "trait", "trait_value")
        .agg(
            *(
                F.sum(col).alias(col)
                for col in ("credit_decisions", "denials", "expected_denials")
            )
        )
    )

    def scope_total_expr(count_col: str) -> str:
        return f"sum({count_col}) OVER (PARTITION BY scope_lei, trait)"

    other_group_exprs = (
        f"{scope_total_expr(col)} - {col}" for col in ("denials", "credit_decisions")
    )
    return by_scope_df.selectExpr(
        "* EXCEPT (expected_denials)",
        "denials / credit_decisions AS denial_rate",
        f"credit_decisions / {scope_total_expr('credit_decisions')} AS decision_share",
        f"try_divide({', '.join(other_group_exprs)}) AS others_denial_rate",
        "expected_denials",
        "try_divide(denials, expected_denials) AS denial_ratio",
    )
