"""Helpers for running Python in Spark tasks: size-bounded Arrow batching and code shipping."""

import io
import zipfile
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from threading import Lock
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from lienhouse.session import scratch_folder
from lienhouse.sources import files

Batches = Iterable[pa.RecordBatch]

# Splitting a text into words as Python objects takes about ten times its size in memory.
SLICE_BYTES = 2 * 1024 * 1024

_shipped_app_ids: set[str] = set()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        # If the package is not a directory, it was imported from an archive Spark already ships.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        path = f"{scratch_folder(spark, 'code')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Stream each partition through `func` as Arrow batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Cogroup by `keys` and apply `func` to each group. The caller must bound the group size."""
    ship_library(left.sparkSession)
    # toDF assigns new column ids, avoiding ambiguity when both sides derive from the same DataFrame.
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy(*keys) for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(
        lambda lhs, rhs: func(lhs, rhs), schema
    )


def map_bytes(
    column: str | Column, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply `func` to the values of a string or binary column, treating nulls as empty bytes."""
    ship_library(SparkSession.active())

    def apply_to_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(values) for array in arrays for _, values in iter_byte_slices(array)
        )

    input_col = col(column) if isinstance(column, str) else column
    return arrow_udf(apply_to_slices, return_type)(input_col.cast("binary"))


def to_byte_strings(array: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert an array to UTF-8 byte strings, replacing nulls with empty bytes."""
    return [value or b"" for value in array.cast(pa.large_binary()).to_pylist()]


def iter_byte_slices(array: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield consecutive row slices of about `SLICE_BYTES` with their `to_byte_strings` values."""
    sizes = pc.binary_length(array).fill_null(0).to_numpy()
    for row_slice in find_run_slices((np.cumsum(sizes) - sizes) // SLICE_BYTES):
        yield row_slice, to_byte_strings(array[row_slice])


def rows_to_batches(
    sized_rows: Iterable[tuple[int, tuple]], schema: pa.Schema
) -> Batches:
    """Buffer `(size in bytes, row)` pairs into record batches of about `SLICE_BYTES`."""
    rows, buffered_bytes = [], 0
    for size, row in sized_rows:
        rows.append(row)
        buffered_bytes += size + 64 * len(row)
        if buffered_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield the rows of `batches` as dictionaries, converting them in small chunks."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Rebatch a stream sorted by an integer `key` so that no key spans two output tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start or buffer and buffer[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches(
                [*buffer, batch[:last_key_start]]
            ).combine_chunks()
            buffer = []
        buffer.append(batch[last_key_start:])
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of equal consecutive values."""
    starts = np.flatnonzero(run_start_mask(values)).tolist()
    return list(map(slice, starts, [*starts[1:], len(values)]))
