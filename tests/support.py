"""Helpers for building small test inputs and comparing results."""

import csv
import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from lienhouse.schema import NUMERIC_FIELDS, RECORD_FIELDS
from lienhouse.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}

# This lender is synthetic, as are all records and names in the tests.
LEI = "TEST0000000000000001"
NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)

_DEFAULT_RECORD = {
    "activity_year": 2024,
    "lei": LEI,
    "state_code": "TX",
    "county_code": "48001",
    "census_tract": "48001000100",
    "action_taken": 1,
    "loan_type": "1",
    "loan_purpose": "1",
    "lien_status": "1",
    "loan_amount": 200000,
    "income": 80,
}


def make_record(record_id: int, **fields) -> dict:
    """Build an accepted record from default values, overriding the given fields."""
    return {"record_id": record_id, "received_at": NOON, **_DEFAULT_RECORD, **fields}


def make_raw_row(**overrides) -> dict:
    """Build a raw row from valid default values, overriding the given fields."""
    return {
        **_DEFAULT_RECORD,
        **{f: str(_DEFAULT_RECORD[f]) for f in NUMERIC_FIELDS},
        **overrides,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling missing columns with nulls."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(n, _ARROW_TYPES[t]) for n, t in fields])
    )


def frame(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame with an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_path(folder, table_name),
        )
    return str(folder)


def read_table_rows(tables_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(table_path(tables_dir, table_name)).to_pylist()


def write_csv(path: Path, rows: list[dict], fields=RECORD_FIELDS, header=None) -> str:
    """Write `fields` to a CSV extract and return its path. `header` overrides the column names."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [header or fields, *([row.get(f) for f in fields] for row in rows)]
        )
    return str(path)


def collect_dicts(df) -> list[dict]:
    """Collect DataFrame rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=_sort_key
    )


@contextmanager
def recorded_plans(spark) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with all physical plans executed in the block."""

    def get_recent_executions(count: int) -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(count)
        )
        return [executions.apply(index) for index in range(executions.size())]

    def get_last_execution_id() -> int:
        return max(
            (execution.executionId() for execution in get_recent_executions(1)),
            default=-1,
        )

    plans, baseline_id = [], get_last_execution_id()
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in get_recent_executions(get_last_execution_id() - baseline_id)
    ]


def find_write_plan(plans: list[str], table_name: str) -> str:
    """Return the single plan from `recorded_plans` that wrote the given table."""
    (plan,) = (
        plan for plan in plans if re.search(rf"Arguments: \S+/{table_name}, ", plan)
    )
    return plan


def find_scan_plans(plans: list[str], table_name: str) -> list[str]:
    """Return the `recorded_plans` that scanned the table. Requires the `whole_paths` fixture."""
    return [
        plan
        for plan in plans
        if re.search(rf"Location: .*/{re.escape(table_name)}[],]", plan)
    ]


def run_sql(statement: str, tables_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in `tables_dir`."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""

    def normalize_schema(table):
        return [
            (f.name, "timestamp" if pa.types.is_timestamp(f.type) else f.type)
            for f in table.schema
        ]

    def get_sorted_rows(table):
        return sorted(
            zip(*(column.to_pylist() for column in table.columns)), key=_sort_key
        )

    assert normalize_schema(actual) == normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        get_sorted_rows(actual), get_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\n{expected_row}"


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def _sort_key(row: tuple) -> list:
    values = (
        float(f"{value:.8g}") if isinstance(value, float) else value for value in row
    )
    return [(value is None, value) for value in values]
