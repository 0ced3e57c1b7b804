"""Assign consecutive row numbers 1..n across a table without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr, monotonically_increasing_id

from lienhouse.errors import InvalidInputError
from lienhouse.functions.sql import array
from lienhouse.operators.joins import fits_broadcast
from lienhouse.session import checkpoint

# `monotonically_increasing_id`: upper 31 bits are the partition ID, lower 33 the row index.
_PARTITION_ID_EXPR = "CAST(shiftright(_position, 33) AS INT)"
_ROW_IN_PARTITION_EXPR = f"(_position & {2**33 - 1}L)"

_BYTES_PER_BLOCK = 80
# Maximum number of consecutive ID runs to broadcast, longest first: 100 TB in 128 MB splits.
MAX_ID_RUNS = 800_000


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, after: int = 0
) -> DataFrame:
    """Add row numbers as `output_col`, ordered by `order_by` and starting at `after + 1`.

    Rows are range-sorted and checkpointed so their numbers are stable across task retries.
    Each row number is its position within its partition plus the sizes of preceding partitions.
    """
    sorted_df = _sort_and_checkpoint(df, order_by)
    partition_sizes = sorted_df.groupBy(expr(_PARTITION_ID_EXPR)).count().collect()
    offset_expr = _partition_offset_expr(dict(partition_sizes), after)
    return sorted_df.withColumn(
        output_col, expr(f"{offset_expr} + {_ROW_IN_PARTITION_EXPR} + 1")
    ).drop("_position")


def number_by_id(df: DataFrame, ids_df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers as `output_col`, ordered by a unique, sparse integer ID.

    `ids_df` must contain only the ID column of `df`. Only the IDs are sorted, packed into blocks
    of 64: each block stores a bitmask and the count of preceding IDs. If the bitmasks are small
    enough to broadcast, row numbers are computed through a broadcast join. Otherwise, rows
    scanned in ID order are numbered by position, and only the rest need a shuffle join.
    """
    (id_col,) = ids_df.columns
    block_id = expr(f"shiftright({id_col}, 6)")
    bit_index = f"CAST({id_col} & 63 AS INT)"
    masks_df = ids_df.groupBy(block_id.alias("_block")).agg(
        expr(f"bit_or(shiftleft(1L, {bit_index})) AS _mask"), expr("count(*) AS _ids")
    )
    sorted_masks_df = _sort_and_checkpoint(masks_df, ["_block"])
    partition_stats_df = sorted_masks_df.groupBy(
        expr(f"{_PARTITION_ID_EXPR} AS part")
    ).agg(
        expr("count(*) AS blocks"),
        expr("sum(_ids) AS ids"),
        expr("sum(bit_count(_mask)) AS distinct_ids"),
    )
    partition_stats = partition_stats_df.collect()
    if any(row.ids != row.distinct_ids for row in partition_stats):
        raise InvalidInputError(f"{id_col} must be filled and unique")

    offset_expr = _partition_offset_expr(
        {row.part: row.ids for row in partition_stats}, 0
    )
    running_count = f"sum(_ids) OVER (PARTITION BY {_PARTITION_ID_EXPR} ORDER BY _block ROWS UNBOUNDED PRECEDING)"
    # Pack each block into one column to keep the joined row within the whole-stage codegen limit.
    blocks_df = sorted_masks_df.selectExpr(
        f"array(_block, _mask, {offset_expr} + {running_count} - _ids) AS _block"
    )

    def number_with_bitmasks(input_df: DataFrame, join_hint: str) -> DataFrame:
        return (
            input_df.join(
                blocks_df.hint(join_hint), block_id == expr("_block[0]"), "left"
            )
            .withColumn(
                output_col,
                expr(f"_block[2] + bit_count(shiftleft(_block[1], 63 - {bit_index}))"),
            )
            .drop("_block")
        )

    if fits_broadcast(_BYTES_PER_BLOCK * sum(row.blocks for row in partition_stats)):
        return number_with_bitmasks(df, "broadcast")
    if _has_upstream_shuffle(df):
        return number_with_bitmasks(df, "shuffle_hash")

    indexed_df = df.withColumn("_position", monotonically_increasing_id())
    runs_df = _find_consecutive_runs(
        number_with_bitmasks(indexed_df.select(id_col, "_position"), "shuffle_hash")
    )
    (ordered_count,) = runs_df.selectExpr("coalesce(sum(_stretch.size), 0)").first()
    unordered_count = sum(row.ids for row in partition_stats) - ordered_count
    if unordered_count >= ordered_count:
        return number_with_bitmasks(df, "shuffle_hash")

    join_condition = f"{_PARTITION_ID_EXPR} = _stretch.part AND _position BETWEEN _stretch.first AND _stretch.last"
    joined_df = indexed_df.join(broadcast(runs_df), expr(join_condition), "left")
    id_in_range = f"{id_col} BETWEEN _stretch.first_id AND _stretch.last_id"
    row_number_expr = f"IF({id_in_range}, _position + _stretch.shift, raise_error('The input changed'))"
    numbered_df = (
        joined_df.filter("_stretch IS NOT NULL") if unordered_count else joined_df
    )
    numbered_df = numbered_df.withColumn(output_col, expr(row_number_expr))
    if unordered_count:
        numbered_df = numbered_df.union(
            number_with_bitmasks(joined_df.filter("_stretch IS NULL"), "shuffle_hash")
        )
    return numbered_df.drop("_position", "_stretch")


def _has_upstream_shuffle(df: DataFrame) -> bool:
    """Return whether the plan has an exchange, so partitioning or order may vary between reads."""
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def _find_consecutive_runs(numbered_ids_df: DataFrame) -> DataFrame:
    """Find the longest `(id, _position, number)` runs with consecutive positions and numbers."""
    id_col, _, number_col = numbered_ids_df.columns
    return checkpoint(
        numbered_ids_df.groupBy(
            expr(f"{_PARTITION_ID_EXPR} AS part"),
            expr(f"{number_col} - _position AS shift"),
        )
        .agg(
            expr("count(*) AS size"),
            expr("min(_position) AS first"),
            expr("max(_position) AS last"),
            expr(f"min({id_col}) AS first_id"),
            expr(f"max({id_col}) AS last_id"),
        )
        .filter("size > 1 AND size = last - first + 1")
        .orderBy(desc("size"))
        .limit(MAX_ID_RUNS)
        .selectExpr("struct(*) AS _stretch")
    )


def _sort_and_checkpoint(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    return checkpoint(
        df.orderBy(*order_by).withColumn("_position", monotonically_increasing_id())
    )


def _partition_offset_expr(partition_sizes: dict[int, int], base_offset: int) -> str:
    """Build a SQL expression for `base_offset` plus the sizes of all preceding partitions."""
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    return f"{array(f'{offset}L' for offset in accumulate(ordered_sizes, initial=base_offset))}[{_PARTITION_ID_EXPR}]"
