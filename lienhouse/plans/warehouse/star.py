"""Build the star schema's fact table and join facts to their dimensions."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from lienhouse.operators.joins import (
    measure_column_bytes,
    measure_column_bytes_per_table,
    find_skewed_keys,
    null_safe_join,
    lookup_join,
    union_all,
)
from lienhouse.operators.parallel import map_concurrently
from lienhouse.plans.warehouse.dimensions import (
    CODED_DIMENSIONS,
    DIMENSIONS,
    LOAN,
    GEOGRAPHY_KEY_EXPRS,
    Dimension,
    count_codes,
    write_dimension,
)
from lienhouse.session import checkpoint
from lienhouse.sources.releases import Release

FACT = "fact_loan_application"
FACT_PARTITIONS = ("application_year",)


class MeasuredTable:
    """A stored dimension table with cached column sizes, used to choose a join strategy.

    If the table is too large to broadcast, the fact load records its skewed keys in `frequent`.
    """

    def __init__(self, rows: DataFrame, columns_to_measure: Sequence[str] = ()):
        self.rows = rows
        self.frequent: DataFrame | None = None
        self._bytes: dict[str, int] = {}
        self.size_of(columns_to_measure)

    @classmethod
    def for_facts(
        cls,
        dimension_dfs: Mapping[Dimension, DataFrame],
        joined_later: Collection[str] = (),
    ) -> dict[Dimension, "MeasuredTable"]:
        """Wrap dimensions, measuring their key and `joined_later` columns in a single pass."""

        def select_join_columns(dimension: Dimension) -> DataFrame:
            df = dimension_dfs[dimension]
            join_columns = {*dimension.identity, dimension.key, *joined_later}
            return df.select(
                *(column for column in df.columns if column in join_columns)
            )

        tables = {dimension: cls(df) for dimension, df in dimension_dfs.items()}
        sizes = measure_column_bytes_per_table(
            [select_join_columns(dimension) for dimension in dimension_dfs]
        )
        for table, column_bytes in zip(tables.values(), sizes, strict=True):
            table._bytes.update(column_bytes)
        return tables

    def size_of(self, columns: Sequence[str]) -> int:
        """Return the in-memory size of `columns` in bytes, measuring each column only once."""
        if unmeasured := [column for column in columns if column not in self._bytes]:
            self._bytes.update(measure_column_bytes(self.rows.selectExpr(*unmeasured)))
        return sum(self._bytes[column] for column in columns)


@dataclass(frozen=True)
class Star:
    """A star schema: the fact table, with one row per staged record, and its dimensions."""

    fact: DataFrame
    dimensions: Mapping[Dimension, MeasuredTable]

    @classmethod
    def read(
        cls, release: Release, selected_dims: Sequence[Dimension] = DIMENSIONS
    ) -> "Star":
        """Read the fact table and the selected dimensions from a warehouse release."""

        def read_dimension(dimension: Dimension) -> MeasuredTable:
            return MeasuredTable(release.read(dimension.table), [dimension.key])

        tables = map_concurrently(release.spark, read_dimension, selected_dims)
        return cls(release.read(FACT), dict(zip(selected_dims, tables, strict=True)))

    @classmethod
    def write(
        cls,
        release: Release,
        staging_df: DataFrame,
        seed_dfs: Mapping[Dimension, DataFrame],
        selected_dims: Sequence[Dimension] = DIMENSIONS,
        joined_later: Collection[str] = (),
    ) -> "Star":
        """Merge staged members into the dimensions, then write one fact per staging row.

        `seed_dfs` provides the initial members of dimensions that have never been published.
        Dimension columns in `joined_later` are measured in the same scan as the keys.
        """
        codes_df = (
            count_codes(staging_df)
            if set(CODED_DIMENSIONS) <= set(selected_dims)
            else staging_df
        )

        def merge_dimension(dimension: Dimension) -> DataFrame:
            source_df = codes_df if dimension in CODED_DIMENSIONS else staging_df
            return write_dimension(
                release, dimension, source_df, seed_dfs.get(dimension)
            )

        tables = map_concurrently(release.spark, merge_dimension, selected_dims)
        dimensions = MeasuredTable.for_facts(
            dict(zip(selected_dims, tables, strict=True)), joined_later
        )
        return cls(
            release.write(FACT, build_facts(staging_df, dimensions), FACT_PARTITIONS),
            dimensions,
        )

    def records(self, columns: Collection[str] = ()) -> DataFrame:
        """Denormalize facts into records with the requested dimension `columns`.

        Only dimensions that provide a requested column are joined.
        """
        df = self.fact.withColumn("activity_year", col("application_year"))
        for dimension, table in self.dimensions.items():
            attributes = [
                c for c in table.rows.columns if c in columns and c != dimension.key
            ]
            if attributes:
                dimension_df = table.rows.selectExpr(dimension.key, *attributes)
                df = self.join(
                    df,
                    dimension,
                    dimension_df,
                    table.size_of([dimension.key, *attributes]),
                )
        return df

    def has_unique_keys(self, columns: Collection[str]) -> bool:
        """Return whether surrogate keys are unique in each dimension providing any of `columns`."""
        key_dfs = (
            table.rows.select(dimension.key)
            for dimension, table in self.dimensions.items()
            if any(column in columns for column in table.rows.columns)
        )
        keys_df = union_all(*key_dfs)
        return keys_df.groupBy(*keys_df.columns).count().filter("count > 1").isEmpty()

    def join(
        self,
        fact_df: DataFrame,
        dimension: Dimension,
        dimension_df: DataFrame,
        dimension_bytes: int,
    ) -> DataFrame:
        """Join dimension columns to `fact_df` without triggering a scan of the fact table."""

        def get_skewed_keys() -> DataFrame:
            cached_df = self.dimensions[dimension].frequent
            return (
                find_skewed_keys(self.fact, [dimension.key])
                if cached_df is None
                else cached_df
            )

        return lookup_join(
            fact_df,
            dimension_df,
            [dimension.key],
            salt_by=["source_row_id"],
            table_bytes=dimension_bytes,
            frequent=get_skewed_keys,
        )


def build_facts(
    staging_df: DataFrame,
    dimensions: Mapping[Dimension, MeasuredTable],
    lineage_columns: Sequence[str] = (),
) -> DataFrame:
    """Build one fact per staging row, with its dimension surrogate keys and `lineage_columns`."""
    natural_keys = (column for dimension in dimensions for column in dimension.identity)
    passthrough_columns = [
        "record_id",
        "loan_amount",
        "income",
        "load_timestamp",
        *lineage_columns,
    ]
    fact_df = source_df = staging_df.selectExpr(
        "stg_row_id AS source_row_id",
        "activity_year AS application_year",
        *passthrough_columns,
        *(
            f"{GEOGRAPHY_KEY_EXPRS.get(column, column)} AS {column}"
            for column in natural_keys
        ),
    )

    def checkpoint_skewed_keys(dimension: Dimension) -> DataFrame:
        table = dimensions[dimension]
        natural_key = dimension.identity
        skewed_keys_df = broadcast(find_skewed_keys(source_df, natural_key))
        dimension_df = table.rows.select(*natural_key, dimension.key)
        table.frequent = checkpoint(
            null_safe_join(dimension_df, skewed_keys_df, natural_key)
        )
        return table.frequent

    for dimension, table in dimensions.items():
        columns = [*dimension.identity, dimension.key]
        fact_df = lookup_join(
            fact_df,
            table.rows.selectExpr(*columns),
            dimension.identity,
            salt_by=["source_row_id"],
            null_safe=dimension is LOAN,
            table_bytes=table.size_of(columns),
            frequent=partial(checkpoint_skewed_keys, dimension),
        )
    surrogate_keys = (dimension.key for dimension in dimensions)
    return fact_df.selectExpr(
        "source_row_id", *surrogate_keys, *passthrough_columns, "application_year"
    )
