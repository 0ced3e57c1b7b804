"""Equi-joins for nullable and skewed join keys."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from lienhouse.functions.sql import alias_exprs, in_list, quoted
from lienhouse.session import checkpoint

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
MAX_FILTER_VALUES = 10_000
ROWS_PER_SALT = 1_000_000
# Only the most frequent keys are salted; each remaining key has under 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000

_BYTES_PER_MASK = 48


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using hash-joinable, null-safe key equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def union_all(*tables: DataFrame) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def with_scalar_columns(rows: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame to all `rows` using one scalar subquery."""
    with_scalars = rows.withColumn(
        "_single", scalars.selectExpr("array(struct(*))").scalar()
    )
    return with_scalars.selectExpr("* EXCEPT (_single)", "inline(_single)")


def measure_column_bytes(table: DataFrame) -> dict[str, int]:
    """Measure each column's in-memory size by scanning the data, as file sizes understate it."""
    size_exprs = [
        f"coalesce(sum({_value_bytes(f'`{field.name}`', field.dataType)}), 0)"
        for field in table.schema
    ]
    return dict(
        zip(table.columns, table.selectExpr(*size_exprs).collect()[0], strict=True)
    )


def measure_column_bytes_per_table(tables: Sequence[DataFrame]) -> list[dict[str, int]]:
    """Compute `measure_column_bytes` for several tables in a single aggregation."""
    if not tables:
        return []

    def select_value_sizes(index: int, table: DataFrame) -> DataFrame:
        size_exprs = {
            f.name: _value_bytes(quoted(f.name), f.dataType) for f in table.schema
        }
        return table.selectExpr(f"{index} AS _table", *alias_exprs(size_exprs))

    value_sizes = union_all(*starmap(select_value_sizes, enumerate(tables)))
    sum_exprs = (
        f"coalesce(sum({quoted(column)}) FILTER (WHERE _table = {index}), 0)"
        for index, table in enumerate(tables)
        for column in table.columns
    )
    totals = iter(value_sizes.selectExpr(*sum_exprs).collect()[0])
    return [{column: next(totals) for column in table.columns} for table in tables]


def measure_bytes(table: DataFrame) -> int:
    """Measure the in-memory size of `table` in bytes."""
    return sum(measure_column_bytes(table).values())


def fits_broadcast(size_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast limit."""
    return size_bytes <= BROADCAST_LIMIT_BYTES


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    salt_by: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    table_bytes: int | None = None,
    frequent: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup `table` with few rows per key.

    The table is scanned for its size unless `table_bytes` gives an upper bound, so it should be
    stored or checkpointed. A small table is broadcast. Otherwise skewed keys are salted: their
    rows are spread over a proportional number of tasks by a hash of `salt_by` (columns that
    distinguish them), and the matching table rows are replicated for each salt. Detecting skew
    takes a pass over `rows`, unless `frequent` supplies the result of `find_skewed_keys`.
    """
    if fits_broadcast(measure_bytes(table) if table_bytes is None else table_bytes):
        table = broadcast(table)
    else:
        skewed_keys = (
            frequent() if frequent else checkpoint(find_skewed_keys(rows, keys))
        )
        rows, table = _salt_join_inputs(rows, table, keys, salt_by, skewed_keys)
        keys = [*keys, "_salt"]
    joined = (
        null_safe_join(rows, table, keys, how)
        if null_safe
        else rows.join(table, list(keys), how)
    )
    return joined.drop("_salt")


def filter_by_ids(rows: DataFrame, ids: DataFrame, salt_by: str) -> DataFrame:
    """Keep the `rows` whose integer ID appears in the single-column DataFrame `ids`.

    A short ID list is pushed down as a filter, which lets the scan skip whole row groups.
    """
    (key,) = ids.columns
    id_values = [row[key] for row in ids.limit(MAX_FILTER_VALUES + 1).collect()]
    if len(id_values) > MAX_FILTER_VALUES:
        return lookup_join(rows, ids, [key], salt_by=[salt_by], how="left_semi")
    return rows.filter(in_list(key, id_values) if id_values else "false")


def prefilter_by_id_bitmap(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the `rows` whose integer ID is not in `ids`, ahead of a shuffle join.

    The IDs are broadcast as bitmasks of up to 64 IDs each. If the bitmasks exceed the broadcast
    limit, `rows` is returned unchanged and filtering is left to the join.
    """
    (key,) = ids.columns
    block = f"shiftright({key}, 6)"
    bit = f"shiftleft(1L, CAST({key} & 63 AS INT))"
    masks = checkpoint(
        ids.groupBy(expr(f"{block} AS _block")).agg(expr(f"bit_or({bit}) AS _mask"))
    )
    if not fits_broadcast(_BYTES_PER_MASK * masks.count()):
        return rows
    in_bitmap = expr(f"{block} = _block AND (_mask & {bit}) <> 0")
    return rows.join(broadcast(masks), in_bitmap, "left_semi")


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_salt: int | None = None
) -> DataFrame:
    """Return the keys with too many rows for one task, with each key's salt count in `_salts`."""
    return (
        rows.groupBy(*keys)
        .agg(expr(f"ceil(count(*) / {rows_per_salt or ROWS_PER_SALT}) AS _salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), *keys)
        .limit(MAX_SALTED_KEYS)
    )


def _value_bytes(value: str, kind: DataType) -> str:
    """Build a SQL expression for a value's size in bytes, including nested values."""
    if isinstance(kind, StringType | BinaryType):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            ["16L", *(_value_bytes(f"{value}.`{f.name}`", f.dataType) for f in kind)]
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _value_bytes(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        item_bytes = _value_bytes("item", kind.elementType)
        return f"16L + coalesce(aggregate({value}, 0L, (total, item) -> total + {item_bytes}), 0)"
    return "16L"


def _salt_join_inputs(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    hot: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    skewed_keys = broadcast(hot.select(*keys, "_salts"))
    salt_count = coalesce("_salts", lit(1))
    rows = null_safe_join(rows, skewed_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(*salt_by), salt_count)
    )
    table = null_safe_join(table, skewed_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    # Force a sort-merge join so Spark does not auto-broadcast the table based on its file size.
    return rows.drop("_salts"), table.drop("_salts").hint("merge")
