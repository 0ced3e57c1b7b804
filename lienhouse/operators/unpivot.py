"""Profile many string columns in a single aggregation by unpivoting them."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lienhouse.functions.sql import array, literals, quoted
from lienhouse.operators.parallel import idle_cores

_FIELDS_PER_SCAN = 25


def unpivot_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Unpivot `fields` into rows of `field_no` (the zero-based index in `fields`) and `value`.

    If the scan would leave cores idle, it is split into column batches, so each column is still
    read only once.
    """
    if not fields:
        return df.limit(0).selectExpr("0 AS field_no", "string(NULL) AS value")
    batch_size = (
        _FIELDS_PER_SCAN
        if len(fields) > _FIELDS_PER_SCAN and idle_cores(df)
        else len(fields)
    )

    def unpivot_batch(start: int) -> DataFrame:
        exploded_df = df.selectExpr(
            f"posexplode({array(map(quoted, fields[start : start + batch_size]))})"
        )
        return exploded_df.selectExpr(f"{start} + pos AS field_no", "col AS value")

    return reduce(
        DataFrame.union, map(unpivot_batch, range(0, len(fields), batch_size))
    )


def value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count occurrences of each `value` per field, including nulls, in the `cells` column.

    Most fields have low cardinality, so it is cheaper to run checks on this result, once per
    distinct value, than on every row.
    """
    unpivoted_df = unpivot_fields(df, fields)
    return unpivoted_df.groupBy("field_no", "value").agg(expr("count(*) AS cells"))


def complete_field_statistics(
    stats_df: DataFrame, fields: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add `column_name` to `stats_df` by `field_no`, ensuring that every field has a row.

    `count_cols` default to 0 for fields without statistics.
    """
    field_names_df = stats_df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"posexplode(array({literals(fields)})) AS (field_no, column_name)"
    )
    return field_names_df.join(broadcast(stats_df), "field_no", "left").fillna(
        0, list(count_cols)
    )
