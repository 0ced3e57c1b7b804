"""Helpers that improve cluster utilization through partition tuning and concurrent jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lienhouse.session import preferring

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
SPLITS_PER_CORE = 6


def idle_cores(df: DataFrame) -> int:
    """Return the total core count if `df` has too few partitions to use half the cores, else 0."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return num_cores if 2 * df.select().rdd.getNumPartitions() < num_cores else 0


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` if its scan would leave most cores idle.

    Useful before expensive per-row processing of a small file. Larger inputs already have enough
    partitions and are returned unchanged, without a shuffle.
    """
    num_cores = idle_cores(df)
    return df.repartition(num_cores, *keys) if num_cores else df


def smaller_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which file scans use several splits per core, not about one.

    This keeps all cores busy during expensive per-row work, even if a filter empties most splits.
    """
    min_partitions = SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    return preferring(spark, "spark.sql.files.minPartitionNum", min_partitions)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently, in the caller's job group."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
