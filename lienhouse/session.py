"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lienhouse.errors import InvalidInputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# A Parquet writer for full-width records buffers about a third of this; the rest is left to Spark.
_HEAP_MB_PER_OPEN_FILE = 32
_MIN_OPEN_FILES = 3

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Sketches are small and fixed-size, so allow more than the default 128 groups per task
    # before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Jobs have many similar stages; these settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference counts of active `preferring` contexts, keyed by (session, setting).
_PREFERRED = Counter()
_PREFERRED_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("lienhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_default(spark: SparkSession, setting: str, value: int) -> bool:
    """Set a session config value if it is unset, and return whether it was applied."""
    is_unset = spark.conf.get(setting, None) is None
    if is_unset:
        spark.conf.set(setting, value)
    return is_unset


@contextmanager
def preferring(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Apply `set_default` until this context and any overlapping ones in other threads exit."""
    key = spark, setting
    with _PREFERRED_LOCK:
        if holds_reference := key in _PREFERRED or set_default(spark, setting, value):
            _PREFERRED[key] += 1
    try:
        yield
    finally:
        if holds_reference:
            with _PREFERRED_LOCK:
                _PREFERRED[key] -= 1
                if not _PREFERRED[key]:
                    del _PREFERRED[key]
                    spark.conf.unset(setting)


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output writers to avoid sorting rows before a partitioned write.

    Sorting records takes many times their on-disk size. A task with more output partitions than
    its share of the heap allows still sorts its remaining rows. The setting is left on the
    session because streaming queries re-read it for every micro-batch.
    """
    max_writers = max(
        _MIN_OPEN_FILES, int(_heap_mb_per_core(spark) / _HEAP_MB_PER_OPEN_FILE)
    )
    set_default(spark, OPEN_FILES_SETTING, max_writers)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the context if needed.

    If none is configured, only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise InvalidInputError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="lienhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for jobs run without an output path."""
    return f"{get_shared_dir(spark)}/lienhouse-{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as Parquet. Prefer this to `checkpoint` for wide rows or column pruning."""
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def _heap_mb_per_core(spark: SparkSession) -> float:
    sc = spark.sparkContext
    jvm_sc = sc._jsc.sc()
    if jvm_sc.isLocal():
        heap_bytes = sc._jvm.java.lang.Runtime.getRuntime().maxMemory()
        return heap_bytes / 2**20 / sc.defaultParallelism
    num_executors = max(1, jvm_sc.getExecutorMemoryStatus().size() - 1)
    cores = (
        spark.conf.get("spark.executor.cores", None)
        or sc.defaultParallelism / num_executors
    )
    return jvm_sc.executorMemory() / float(cores)
