"""Analysis of lender-reported denial reasons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lienhouse.functions.sql import array, literal, struct
from lienhouse.operators.measures import COUNTS
from lienhouse.schema import DENIAL_REASON_FIELDS

# Codes 10 (not applicable) and 1111 (exempt) can populate a slot but are not denial reasons.
REASON_CODES = tuple("123456789")


def count_populated_reason_slots(records_df: DataFrame) -> DataFrame:
    """Count non-empty values in each of the four denial reason columns, across all outcomes."""
    counts_expr = array(
        struct(
            denial_slot=literal(field.upper()), filled_count=f"count_if({field} <> '')"
        )
        for field in DENIAL_REASON_FIELDS
    )
    return records_df.selectExpr(f"{counts_expr} AS counts").selectExpr(
        "inline(counts)"
    )


def count_denial_reasons(records_df: DataFrame) -> DataFrame:
    """Count denials citing each reason, in any slot and in the first slot, by year and purpose.

    A denial may cite several reasons, so the shares within a group can sum to more than 1.
    """
    counts_expr = array(
        struct(
            reason_code=literal(code),
            citing_denials=f"count_if('{code}' IN ({', '.join(DENIAL_REASON_FIELDS)}))",
            first_slot_denials=f"count_if(denial_reason_1 = '{code}')",
        )
        for code in REASON_CODES
    )
    return (
        records_df.filter(COUNTS["denials"])
        .groupBy("activity_year", "loan_purpose")
        .agg(expr("count(*) AS denials"), expr(f"{counts_expr} AS counts"))
        .selectExpr("* EXCEPT (counts)", "inline(counts)")
        .filter("citing_denials > 0")
        .selectExpr(
            "* EXCEPT (denials)", "citing_denials / denials AS share_of_denials"
        )
    )
