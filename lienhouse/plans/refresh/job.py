"""Full refresh pipeline: ingest, warehouse load and aggregate refresh, published in sequence.

    root/ingest       clean and rejected rows, validation report
    root/warehouse    quarantine, staging, dimensions, fact
    root/aggregates   the four dashboard tables

A failed stage stops the run and leaves its own and all downstream tables unchanged. Each stage
records its source version, so a restarted run resumes from the first stale stage.
"""

import hashlib
import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from lienhouse.domain import STATES, YEARS, Coverage
from lienhouse.plans.dashboard.aggregates import (
    Aggregates,
    read_aggregates,
    refresh_from_star,
)
from lienhouse.plans.ingest.job import read_valid_records, ingest_folder
from lienhouse.plans.warehouse.dimensions import Dimension
from lienhouse.plans.warehouse.load import load_warehouse
from lienhouse.plans.warehouse.staging import STAGING
from lienhouse.plans.warehouse.star import FACT, Star
from lienhouse.sources import files
from lienhouse.sources.releases import Release

logger = logging.getLogger(__name__)

InitialMembers = Mapping[Dimension, DataFrame] | None


def refresh_all(
    spark: SparkSession,
    raw_folder: str,
    root: str,
    initial: InitialMembers = None,
    multiline: bool = False,
    keep_ids: bool = False,
    *,
    years: Iterable[int] = YEARS,
    states: Iterable[str] = STATES,
) -> Aggregates:
    """Refresh all tables under `root` from the CSV extracts in `raw_folder`.

    File names and contents are validated against `years` and `states`. Ingest is skipped if those
    arguments and the files' names, sizes and modification times are unchanged.
    """
    output = f"{root}/ingest"
    coverage = Coverage.of(years, states)
    manifest = repr(
        [tuple(entry) for entry in [coverage, *files.list_files(spark, raw_folder)]]
    )
    fingerprint = hashlib.sha256(manifest.encode()).hexdigest()
    if not _is_current(spark, output, "rows", fingerprint):
        ingest_folder(
            spark,
            raw_folder,
            output,
            multiline,
            source=fingerprint,
            **coverage._asdict(),
        )
    return refresh_from_ingest(Release.open(spark, output), root, initial, keep_ids)


def refresh_from_ingest(
    ingest_release: Release,
    root: str,
    initial: InitialMembers = None,
    keep_ids: bool = False,
) -> Aggregates:
    """Refresh the warehouse, then the aggregates, from an ingest release if they are stale."""
    spark = ingest_release.spark
    warehouse = f"{root}/warehouse"
    output = f"{root}/aggregates"
    star = None
    if not _is_current(spark, warehouse, FACT, ingest_release.name):
        records = read_valid_records(ingest_release)
        star = load_warehouse(
            records, warehouse, initial, source=ingest_release.name, keep_ids=keep_ids
        )
    warehouse_release = Release.open(spark, warehouse)
    if _is_current(spark, output, "executive_metrics", warehouse_release.name):
        return read_aggregates(spark, output)
    if star is None:
        return refresh_from_star(
            Star.read(warehouse_release), output, source=warehouse_release.name
        )
    return refresh_from_star(
        star,
        output,
        source=warehouse_release.name,
        staging=warehouse_release.read(STAGING),
    )


def _is_current(spark: SparkSession, folder: str, table: str, source: str) -> bool:
    release = Release.latest(spark, folder)
    is_current = release is not None and release.source_of(table) == source
    if is_current:
        logger.info("%s is up to date", folder)
    return is_current
