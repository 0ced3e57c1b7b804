"""Read CSV extracts with every column as a string."""

import csv
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from lienhouse.domain import DEFAULT_COVERAGE, Coverage
from lienhouse.errors import InvalidInputError
from lienhouse.functions.sql import decode, quoted
from lienhouse.schema import LINEAGE_COLUMNS
from lienhouse.sources import files
from lienhouse.sources.columns import normal_column_name, require_columns
from lienhouse.sources.tables import read_table, create_small_dataframe

_LISTING_SCHEMA = (
    "file_id bigint, folder string, file_name string, arrived_at timestamp"
)

# A row ID stores the row's index within its task in the low bits and its split position above them.
_ROW_BITS = 33
_SPLIT_POSITIONS = 2**29

_QUOTED_CELL = """r'(?<![^,])"(?:[^"]++|"")*+"'"""
_EXTRA_CELLS_ERROR_PATTERN = (
    r"\[USER_RAISED_EXCEPTION\] (.*? has a line with more cells .*?) SQLSTATE"
)


class Delivery(NamedTuple):
    """A listing of extracts (`file_id`, `folder`, `file_name`, `arrived_at`) and their raw rows.

    File names and contents are validated against the years and states in `coverage`.
    """

    files: DataFrame
    rows: DataFrame
    coverage: Coverage = DEFAULT_COVERAGE


def read_landed_delivery(
    spark: SparkSession, tables_location: str, folder: str | None = None
) -> Delivery:
    """Read a delivery from the landing tables, optionally filtering its listing to one folder."""
    listing_df = read_table(spark, tables_location, "extract_files")
    if folder is not None:
        listing_df = listing_df.filter(listing_df["folder"] == folder)
    return Delivery(listing_df, read_table(spark, tables_location, "extract_rows"))


def read_header(spark: SparkSession, path: str, delimiter: str = ",") -> list[str]:
    """Return the raw column names from a file's header line."""
    line = files.read_first_line(spark, path)
    if not line:
        raise InvalidInputError(f"{path} has no header line")
    return next(csv.reader([line], delimiter=delimiter))


def read_text_columns(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    **options: str | bool,
) -> DataFrame:
    """Read CSV files with a header into string columns, treating empty fields as null.

    By default, a row with too few or too many fields fails the job. Line breaks in quoted fields
    require `multiLine=True`, which makes files non-splittable (each is read by a single task).
    """
    schema = StructType([StructField(column, StringType()) for column in columns])
    options = {"header": True, "escape": '"', "mode": "FAILFAST", **options}
    return (
        spark.read.schema(schema)
        .options(**options)
        .csv([files.escape_glob(p) for p in paths])
    )


def read_padded_columns(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str], multiline: bool
) -> DataFrame:
    """Read extracts like `read_text_columns`, but pad short rows with nulls."""
    options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_line",
        "multiLine": multiline,
    }
    raw_df = read_text_columns(spark, paths, [*columns, "_line"], **options)
    comma_count = f"regexp_count(regexp_replace(_line, {_QUOTED_CELL}, ''), ',')"
    # Spark cannot read the corrupt record column alone, so the message references a data column.
    message = f"""concat_ws('', _metadata.file_path,
        ' has a line with more cells than its header: ', left({quoted(columns[0])}, 0), _line)"""
    is_valid = f"IF(_line IS NULL OR {comma_count} < {len(columns)}, true, raise_error({message}))"
    return raw_df.filter(is_valid).drop("_line")


@contextmanager
def refusing_ragged_lines() -> Iterator[None]:
    """Re-raise Spark errors for rows with more fields than the header as `InvalidInputError`."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        match = re.search(_EXTRA_CELLS_ERROR_PATTERN, str(error), re.DOTALL)
        if match is None:
            raise
        raise InvalidInputError(match[1]) from error


def list_extracts(spark: SparkSession, entries: Sequence[files.FileEntry]) -> DataFrame:
    """Build a delivery's file listing, assigning file IDs from 1 in the given order."""
    listing = [
        (
            file_id,
            entry.path.rpartition("/")[0],
            entry.name,
            datetime.fromtimestamp(entry.modified_millis / 1000, UTC),
        )
        for file_id, entry in enumerate(entries, 1)
    ]
    return create_small_dataframe(spark, listing, _LISTING_SCHEMA)


def read_extracts(
    spark: SparkSession,
    entries: Sequence[files.FileEntry],
    *,
    fields: Sequence[str] | None = None,
    rename: Callable[[str], str] = normal_column_name,
    multiline: bool = False,
    coverage: Coverage = DEFAULT_COVERAGE,
) -> Delivery:
    """Read extracts from one directory, requiring headers to contain exactly `fields` if given.

    Columns are matched by name. `row_id` is unique and increases monotonically in file and line
    order, but is not consecutive.
    """
    paths_by_header = defaultdict(list)
    for entry in entries:
        columns = [rename(name) for name in read_header(spark, entry.path)]
        require_columns(entry.name, [*columns, *LINEAGE_COLUMNS])
        if fields is not None:
            require_columns(entry.name, columns, fields, exactly=True)
        paths_by_header[tuple(columns)].append(entry.path)
    lineage_exprs = _build_lineage_exprs(entries)
    dfs = (
        read_padded_columns(spark, paths, columns, multiline).selectExpr(
            *lineage_exprs, "*"
        )
        for columns, paths in paths_by_header.items()
    )
    return Delivery(
        list_extracts(spark, entries), reduce(DataFrame.unionByName, dfs), coverage
    )


def read_extract(spark: SparkSession, path: str, **options) -> Delivery:
    """Read a single extract file, forwarding `options` to `read_extracts`."""
    entry = files.describe(spark, path)
    if not entry.is_file:
        raise InvalidInputError(f"Not a file: {path}")
    return read_extracts(spark, [entry], **options)


def _build_lineage_exprs(entries: Sequence[files.FileEntry]) -> list[str]:
    """Build SQL expressions for `row_id` and `file_id` that need no shuffle or counting pass.

    Input splits are ordered by cumulative byte offset across the files. Offsets are quantized
    into steps large enough for the position to fit in the ID, but much smaller than a split.
    """

    def build_file_lookup(values: Iterable[int]) -> str:
        values = dict(zip((entry.name for entry in entries), values, strict=False))
        return f"bigint({decode('_metadata.file_name', values, str(values[entries[0].name]))})"

    step_bytes = sum(entry.size for entry in entries) // _SPLIT_POSITIONS + 1
    file_offset = build_file_lookup(
        accumulate((entry.size // step_bytes + 1 for entry in entries), initial=0)
    )
    split_position = f"{file_offset} + _metadata.file_block_start DIV {step_bytes}"
    row_index = f"monotonically_increasing_id() & {2**_ROW_BITS - 1}L"
    return [
        f"shiftleft({split_position}, {_ROW_BITS}) + ({row_index}) AS row_id",
        f"{build_file_lookup(range(1, len(entries) + 1))} AS file_id",
    ]
