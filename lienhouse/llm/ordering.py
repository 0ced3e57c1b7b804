"""Global prefix sums and range partitioning that avoid a single-partition sort."""

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    from_json,
    get,
    lit,
    spark_partition_id,
    when,
)

from lienhouse.session import checkpoint

# A table of n times this size is split into sqrt(n) ranges, which keeps both the partition count
# and the partition size manageable: 100 TB gives 20,000 ranges of 5 GB.
RANGE_UNIT_BYTES = 256 * 1024


def array_literal(values: Sequence, sql_type: str) -> Column:
    """Build a large array literal, sent to the JVM as one JSON string and constant-folded there."""
    return from_json(lit(json.dumps(values)), sql_type)


def with_prefix_sum(
    rows: DataFrame, order_by: Sequence[str], weight_col: str, name: str
) -> tuple[DataFrame, int]:
    """Add the exclusive prefix sum of `weight_col` as column `name`; also return the grand total.

    The sorted rows are checkpointed so that partitioning stays stable across task retries.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order_by).withColumn("_part", spark_partition_id())
    )
    partition_sums = dict(sorted_df.groupBy("_part").agg(F.sum(weight_col)).collect())
    ordered_sums = (
        partition_sums.get(part, 0) for part in range(max(partition_sums, default=0))
    )
    partition_offset = array_literal(
        list(accumulate(ordered_sums, initial=0)), "array<bigint>"
    )[col("_part")]
    window_spec = (
        f"PARTITION BY _part ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    )
    local_sum = expr(f"sum({weight_col}) OVER ({window_spec}) - {weight_col}")
    return sorted_df.withColumn(name, partition_offset + local_sum).drop("_part"), sum(
        partition_sums.values()
    )


def compute_range_bounds(sizes: DataFrame) -> list[int]:
    """Return the keys that split a table into evenly sized ranges, given its `(key, bytes)` rows.

    The bounds come from exact running totals. Unlike sampled bounds, they depend only on the data
    and not on the input partitioning.
    """
    key_sizes = (
        sizes.toDF("key", "bytes").groupBy("key").agg(F.sum("bytes").alias("bytes"))
    )
    key_offsets, total_bytes = with_prefix_sum(key_sizes, ["key"], "bytes", "before")
    range_bytes = max(math.isqrt(total_bytes * RANGE_UNIT_BYTES), 1)
    range_starts = (
        key_offsets.groupBy(expr(f"before DIV {range_bytes}"))
        .agg(F.min("key"))
        .collect()
    )
    return sorted(key for _, key in range_starts)[1:]


def range_partition_id(key: str, bounds: Sequence[int]) -> Column:
    """Count the sorted `bounds` that are less than or equal to `key`, using binary search."""
    bounds_array = array_literal(bounds, "array<bigint>")
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= col(key), index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def range_partition_and_sort(
    rows: DataFrame, bounds: Sequence[int], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition on the first `order_by` column and sort each partition; `part` is its id."""
    return (
        rows.withColumn("part", range_partition_id(order_by[0], bounds))
        .repartitionById(len(bounds) + 1, "part")
        .sortWithinPartitions(*order_by)
    )
