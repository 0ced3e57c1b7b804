"""Quarantine records that cannot be loaded as facts, listing each record's missing key fields."""

import logging
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lienhouse.errors import DataQualityError
from lienhouse.functions.sql import concat_matching_names
from lienhouse.operators.parallel import run_concurrently
from lienhouse.schema import REQUIRED_PRODUCT_FIELDS
from lienhouse.session import preferring
from lienhouse.sources.releases import Release

logger = logging.getLogger(__name__)

QUARANTINE = "quarantine"
QUARANTINE_REPORT = "quarantine_report.txt"

# Fields required to join a record to every dimension. Only null values count as missing.
KEY_FIELDS = ("lei", "state_code", *REQUIRED_PRODUCT_FIELDS, "action_taken")
HAS_REQUIRED_KEYS = " AND ".join(f"{field} IS NOT NULL" for field in KEY_FIELDS)

# The number of record fields, plus headroom for id, timestamp and partition columns.
_MAX_COLUMNS = 110


class QuarantineResult(NamedTuple):
    """The written quarantine table and the input, loadable and quarantined record counts."""

    rows: DataFrame
    input_records: int
    loadable_records: int
    quarantined_records: int


def get_records_missing_keys(records: DataFrame) -> DataFrame:
    """Return records with null key fields, adding a `missing_fields` column that lists them."""
    missing_fields = concat_matching_names(
        {field: f"{field} IS NULL" for field in KEY_FIELDS}, ","
    )
    return records.filter(f"NOT ({HAS_REQUIRED_KEYS})").selectExpr(
        "*", f"{missing_fields} AS missing_fields"
    )


def columnar_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily raise the codegen field limit so wide scans materialize only matching rows.

    Above the default limit of 100 columns, Spark materializes every row before filtering.
    """
    return preferring(spark, "spark.sql.codegen.maxFields", _MAX_COLUMNS)


def write_quarantine(release: Release, records: DataFrame) -> int:
    """Quarantine records with missing keys and return their count, warning if there are any."""
    count = release.write(QUARANTINE, get_records_missing_keys(records)).count()
    if count:
        logger.warning(
            "%d records lack a key field; see %s", count, release.path(QUARANTINE)
        )
    return count


def publish_quarantine(records: DataFrame, output: str) -> QuarantineResult:
    """Replace the quarantine table in `output` if the counts reconcile, without running a load."""
    release = Release.draft(records.sparkSession, output)
    quarantined, (total, loadable) = run_concurrently(
        release.spark,
        lambda: write_quarantine(release, records),
        records.selectExpr("count(*)", f"count_if({HAS_REQUIRED_KEYS})").first,
    )
    report = f"{total} records: {loadable} can be loaded, {quarantined} are quarantined"
    if loadable + quarantined != total:
        raise DataQualityError(f"The counts do not add up. {report}")
    release.write_text(QUARANTINE_REPORT, f"{report}\n")
    release.publish()
    logger.info("%s", report)
    return QuarantineResult(release.read(QUARANTINE), total, loadable, quarantined)
