"""Read the input tables (`<name>.parquet` in one directory) and enforce their declared schemas."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lienhouse.schema import NUMERIC_FIELDS, RECORD_FIELDS, TRACT_ATTRIBUTES
from lienhouse.sources.columns import conform_to_schema
from lienhouse.sources.files import read_parquet_dtypes
from lienhouse.sources.releases import Release
from lienhouse.sources.slices import RECORDS, read_latest_slices


def _build_ddl(fields: Sequence[str], types: Mapping[str, str]) -> str:
    return ", ".join(f"{field} {types.get(field, 'string')}" for field in fields)


TYPED_RECORD_SCHEMA = _build_ddl(RECORD_FIELDS, NUMERIC_FIELDS)

SCHEMAS = {
    "extract_files": (
        "file_id bigint, folder string, file_name string, header_line string, arrived_at timestamp"
    ),
    "extract_rows": f"row_id bigint, file_id bigint, {_build_ddl(RECORD_FIELDS, {})}",
    "loan_applications": f"record_id bigint, received_at timestamp, {TYPED_RECORD_SCHEMA}",
    "lenders": "lei_key bigint, lei string, lender_name string",
    "geographies": (
        "geography_key bigint, state_code string, county_code string, census_tract string, "
        + _build_ddl(list(TRACT_ATTRIBUTES), TRACT_ATTRIBUTES)
    ),
    "filer_responses": "response_id bigint, requested_year int, fetched_at timestamp, body string",
    "county_gazetteer": (
        "geoid string, usps string, county_name string, aland string, intptlat string, "
        "intptlong string"
    ),
    "code_lookups": "entry_id bigint, lookup_name string, code string, description string",
    "dashboard_requests": (
        "request_id bigint, requested_at timestamp, endpoint string, year_param string, "
        "state_param string, purpose_param string, county_param string, lender_param string, "
        "metric_param string, search_text string"
    ),
    "report_selections": (
        "selection_id bigint, years array<bigint>, states array<string>, purposes array<string>, "
        "counties array<string>, leis array<string>, expected_records bigint"
    ),
}

# Maps each input table to the published warehouse table that can be read in its place.
_WAREHOUSE_TABLE_NAMES = {
    "loan_applications": "staging",
    "lenders": "dim_lender",
    "geographies": "dim_geography",
}


def table_path(tables_dir: str, table_name: str) -> str:
    """Return the Parquet path of `table_name` under `tables_dir`."""
    return f"{tables_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read an input table, or its equivalent if `tables_dir` is a published output.

    A published output is either a warehouse or, for application records, a directory of slices.
    """
    release = (
        Release.latest(spark, tables_dir)
        if table_name in _WAREHOUSE_TABLE_NAMES
        else None
    )
    if release is None:
        return read_file(spark, table_path(tables_dir, table_name), table_name)
    if table_name == "loan_applications" and release.find(RECORDS):
        published_df = read_latest_slices(release)
    else:
        published_df = release.read(_WAREHOUSE_TABLE_NAMES[table_name])
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return published_df.withColumnRenamed("load_timestamp", "received_at").to(schema)


def read_file(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet with the schema of `table_name`, raising on missing or duplicate columns."""
    dtypes = dict(field.split() for field in SCHEMAS[table_name].split(", "))
    df = spark.read.schema(SCHEMAS[table_name]).parquet(path)
    if read_parquet_dtypes(df) in ([], list(dtypes.items())):
        return df
    return conform_to_schema(path, spark.read.parquet(path), dtypes).select(*dtypes)


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the accepted loan application records, the input to most queries."""
    return read_table(spark, tables_dir, "loan_applications")


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )
