"""The full warehouse load: quarantine, staging, dimensions, facts, views, checks and publishing."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from lienhouse.operators.parallel import smaller_file_splits, run_concurrently
from lienhouse.plans.analysis.overview import BORROWER_ATTRIBUTES
from lienhouse.plans.warehouse.checks import require_pass, run_checks
from lienhouse.plans.warehouse.dimensions import (
    DIMENSIONS,
    Dimension,
    with_profile_digest,
)
from lienhouse.plans.warehouse.quarantine import (
    HAS_REQUIRED_KEYS,
    columnar_scans,
    write_quarantine,
)
from lienhouse.plans.warehouse.staging import (
    STAGING,
    conform_to_staging_schema,
    build_staging_rows,
)
from lienhouse.plans.warehouse.star import Star
from lienhouse.plans.warehouse.views import build_analytical_views, register_views
from lienhouse.sources.releases import Release


def load_warehouse(
    records: DataFrame,
    warehouse: str,
    initial: Mapping[Dimension, DataFrame] | None = None,
    loaded_at: datetime | None = None,
    source: str = "",
    keep_ids: bool = False,
) -> Star:
    """Rebuild the staging and fact tables from `records` and insert new dimension members.

    All tables are published atomically, and only if all thirteen checks pass, so a failed or
    interrupted load changes nothing and is safe to retry. `initial` provides the seed members for
    the dimensions of a new warehouse. `source` is saved in the release metadata. See
    `build_staging_rows` for `keep_ids`.
    """
    spark = records.sparkSession
    records = conform_to_staging_schema(records)
    with smaller_file_splits(spark), columnar_scans(spark):
        staging_rows = with_profile_digest(
            build_staging_rows(records.filter(HAS_REQUIRED_KEYS), loaded_at, keep_ids)
        )
        release = Release.draft(spark, warehouse)
        _, staging = run_concurrently(
            spark,
            lambda: write_quarantine(release, records),
            lambda: release.write(STAGING, staging_rows),
        )
    star = Star.write(release, staging, initial or {}, joined_later=BORROWER_ATTRIBUTES)
    views, checks = run_concurrently(
        spark, lambda: build_analytical_views(star), lambda: run_checks(staging, star)
    )
    require_pass(checks)
    release.publish(source)
    register_views(views)
    return star


def build_star(
    records: DataFrame,
    folder: str,
    initial: Mapping[Dimension, DataFrame] | None = None,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> Star:
    """Publish a star schema and quarantine table for ad hoc reports, without staging or checks."""
    records = conform_to_staging_schema(records)
    valid_records = with_profile_digest(
        build_staging_rows(records.filter(HAS_REQUIRED_KEYS), keep_ids=True)
    )
    release = Release.draft(records.sparkSession, folder)
    _, star = run_concurrently(
        release.spark,
        lambda: write_quarantine(release, records),
        lambda: Star.write(release, valid_records, initial or {}, dimensions),
    )
    release.publish()
    return star
