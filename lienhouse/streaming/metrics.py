"""Streaming aggregations over incoming records, upserted into published tables.

There is no watermark because records can arrive years late and must still be counted. State stays
small regardless: it holds one row per county and year, or per state and day, not one per record.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lienhouse.functions.records import COUNTY, utc_date
from lienhouse.operators.measures import (
    DECISION_COUNTS,
    DECISION_RATES,
    sum_input_exprs,
    measure_select_exprs,
)
from lienhouse.operators.ranking import top_per_group
from lienhouse.sources.releases import Release
from lienhouse.streaming.running import start

COUNTY_METRICS = "county_metrics"
DAILY_LOADS = "daily_loads"

# Partial aggregation runs before the shuffle, so a few state stores handle any input volume. The
# number of `stores` is fixed when a stream first starts.
STATE_STORES = 4

_SETTING_LOCK = Lock()


def follow_county_metrics(
    records: DataFrame, output: str, poll: str | None = None, stores: int = STATE_STORES
) -> StreamingQuery:
    """Maintain outcome counts and rates by year, state and county."""
    keys = ["activity_year", "state_code", "county_code"]
    county_metrics_df = (
        records.withColumn("county_code", F.expr(COUNTY))
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in sum_input_exprs(DECISION_COUNTS).items()
            ),
            F.expr("max(received_at) AS last_received_at"),
        )
        .selectExpr(
            *keys,
            *measure_select_exprs(*DECISION_COUNTS, *DECISION_RATES),
            "last_received_at",
        )
    )
    return _start_upsert_stream(
        county_metrics_df, keys, output, COUNTY_METRICS, poll, stores
    )


def follow_daily_loads(
    records: DataFrame, output: str, poll: str | None = None, stores: int = STATE_STORES
) -> StreamingQuery:
    """Maintain total, late and incomplete record counts by UTC load date and state.

    Records are due in the year after their activity year and count as late after that.
    """
    keys = ["load_date", "state_code"]
    daily_loads_df = (
        records.withColumn("load_date", F.expr(utc_date("received_at")))
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS total_records"),
            F.expr("count_if(activity_year < year(load_date) - 1) AS late_records"),
            F.expr("count_if(census_tract IS NULL) AS missing_tract_records"),
            F.expr("count_if(loan_amount IS NULL) AS missing_amount_records"),
            F.expr("sum(loan_amount) AS total_loan_amount"),
        )
    )
    return _start_upsert_stream(daily_loads_df, keys, output, DAILY_LOADS, poll, stores)


def upsert(df: DataFrame, keys: Sequence[str], output: str, table: str) -> None:
    """Upsert `df` into `table` on `keys` and publish the result.

    Rows contain cumulative totals rather than deltas, so replaying a batch is idempotent.
    """
    release = Release.draft(df.sparkSession, output)
    if release.earlier:
        existing_df = release.read(table).selectExpr("*", "1 AS age")
        combined_df = existing_df.union(df.selectExpr("*", "0 AS age"))
        df = top_per_group(combined_df, keys, "age", 1, "place").drop("age", "place")
    release.write(table, df)
    release.publish()


def _start_upsert_stream(
    totals: DataFrame,
    keys: Sequence[str],
    output: str,
    table: str,
    poll: str | None,
    stores: int,
) -> StreamingQuery:
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda batch, _: upsert(batch, keys, output, table)
    )
    with _shuffle_partitions(totals.sparkSession, stores):
        return start(writer, output, poll)


@contextmanager
def _shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count, which fixes a new stream's state store count."""
    conf_key = "spark.sql.shuffle.partitions"
    with _SETTING_LOCK:
        previous_value = spark.conf.get(conf_key)
        spark.conf.set(conf_key, count)
        try:
            yield
        finally:
            spark.conf.set(conf_key, previous_value)
