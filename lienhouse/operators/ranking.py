"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the top `limit` rows per group by the SQL clause `order_by`, ranked in `rank_col`.

    Spark pushes the `row_number` limit below the shuffle, so each task sends at most `limit` rows
    for even the largest group. End `order_by` with a unique column to break ties.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by}) AS {rank_col}"
    return df.selectExpr("*", rank_expr).filter(f"{rank_col} <= {limit}")
