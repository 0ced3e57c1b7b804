"""Earliest-record aggregation for dimensions that keep their first-seen values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lienhouse.functions.sql import alias_exprs


def aggregate_earliest(
    df: DataFrame,
    keys: Mapping[str, str],
    columns: Sequence[str],
    order_by: str = "record_id",
    sums: Mapping[str, str] | None = None,
    keys_follow_columns: bool = False,
) -> DataFrame:
    """Return one row per group with its `sums` and the `columns` of its first row by `order_by`.

    `keys` and `sums` map output columns to SQL expressions. The minimum `order_by` is returned as
    `first_record_id`; rows where it is null never supply `columns`. Selecting whole rows requires
    a sort, so rows with identical `columns` are hash-aggregated first to shrink its input. Set
    `keys_follow_columns` if the keys depend only on `columns`, to compute them after that step.
    """
    sums = sums or {}
    partial_keys, final_keys = (
        ([], alias_exprs(keys)) if keys_follow_columns else (alias_exprs(keys), keys)
    )
    pre_aggregated = df.groupBy(*map(F.expr, [*partial_keys, *columns])).agg(
        F.expr(f"min({order_by}) AS _first"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()),
    )
    aggregated = pre_aggregated.groupBy(*map(F.expr, final_keys)).agg(
        F.expr(f"min_by(struct({', '.join(columns)}), _first) AS _values"),
        F.expr("min(_first) AS first_record_id"),
        *(F.expr(f"sum({name}) AS {name}") for name in sums),
    )
    return aggregated.selectExpr(*keys, "_values.*", "first_record_id", *sums)
