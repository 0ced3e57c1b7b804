"""Exact medians computed without collecting all of a group's values in one task.

Spark's `percentile` keeps all distinct values of a group in one buffer. This module instead sums
value counts into narrow histogram buckets. A window over the buckets finds the one or two that
contain each group's median, and only the values in those are shuffled and ranked.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lienhouse.functions.sql import alias_exprs, array, struct
from lienhouse.operators.joins import null_safe_join

# Monotonic log-scale buckets. Each spans 0.1% of its value, so 1 to a billion takes 21,000.
_BUCKET_EXPR = "floor(signum(_value) * log1p(abs(_value)) * 1024)"
_PREFILTER_SLOTS = 2**20
_LOWER_RANK = "(_size + 1) DIV 2"
_UPPER_RANK = "_size DIV 2 + 1"


def with_medians(
    groups: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    medians: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Add exact medians of `df` to `groups`, which has one row per combination of `keys`.

    `medians` maps each output column to SQL expressions for a value and its frequency. `df` is
    read twice, so it should hold value counts rather than raw records. Nulls are ignored. The
    median is the mean of the two middle values for an even count, and null if there are no values.
    """
    series = array(
        struct(_series=str(index), _value=f"double({value})", _weight=weight)
        for index, (value, weight) in enumerate(medians.values())
    )
    group_cols = [*keys, "_series"]
    values = df.selectExpr(*keys, f"inline({series})").filter("_value IS NOT NULL")
    values = values.selectExpr("*", f"{_BUCKET_EXPR} AS _bucket")
    buckets = _find_median_buckets(values, group_cols)
    # Hash the buckets into fixed slots to bound the broadcast size for any number of groups.
    slot_expr = f"pmod(hash({', '.join(group_cols)}, _bucket), {_PREFILTER_SLOTS})"
    median_slots = broadcast(buckets.selectExpr(f"{slot_expr} AS _slot").distinct())
    prefiltered = values.join(median_slots, expr(f"{slot_expr} = _slot"), "left_semi")
    candidates = null_safe_join(prefiltered, buckets, [*group_cols, "_bucket"])

    # Union the group rows in with a null `_series`, so one shuffle handles ranking and joining.
    combined = candidates.unionByName(groups, allowMissingColumns=True)
    if keys:
        combined = combined.repartition(*keys)
    window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY _value ROWS UNBOUNDED PRECEDING)"
    ranked = combined.selectExpr(
        "*", f"min(_below) {window} + sum(_weight) {window} AS _rank"
    )

    agg_exprs = {
        column: f"max({column})" for column in groups.columns if column not in keys
    }
    for index, name in enumerate(medians):
        agg_exprs[name] = (
            f"({_value_at_rank(index, _LOWER_RANK)} + {_value_at_rank(index, _UPPER_RANK)}) / 2"
        )
    return ranked.groupBy(*keys).agg(*map(expr, alias_exprs(agg_exprs)))


def _find_median_buckets(values: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return each group's median buckets, with the preceding weight and the group's total."""
    window_prefix = f"PARTITION BY {', '.join(group_cols)} ORDER BY _bucket ROWS BETWEEN UNBOUNDED PRECEDING"
    return (
        values.groupBy(*group_cols, "_bucket")
        .agg(expr("sum(_weight) AS _weight"))
        .selectExpr(
            "*",
            f"sum(_weight) OVER ({window_prefix} AND CURRENT ROW) - _weight AS _below",
            f"sum(_weight) OVER ({window_prefix} AND UNBOUNDED FOLLOWING) AS _size",
        )
        .filter(f"_below + _weight >= {_LOWER_RANK} AND _below < {_UPPER_RANK}")
        .drop("_weight")
    )


def _value_at_rank(series_index: int, rank: str) -> str:
    return f"min(IF(_series = {series_index} AND _rank >= {rank}, _value, NULL))"
