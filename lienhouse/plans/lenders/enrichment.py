"""Enrichment job: resolve lender names from saved responses, cache them and update the dimension.

Each release in the cache folder contains `lender_names` as CSV for manual review, and the
`unusable_responses` table.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from lienhouse.functions.cells import normalize_code, normal_name, try_parse_number
from lienhouse.operators.parallel import run_concurrently
from lienhouse.plans.lenders import names
from lienhouse.plans.lenders.filers import (
    parse_institution_records,
    log_unusable_responses,
    unusable_responses,
)
from lienhouse.plans.warehouse.dimensions import LENDER
from lienhouse.session import checkpoint
from lienhouse.sources.extracts import read_text_columns
from lienhouse.sources.releases import Release

logger = logging.getLogger(__name__)

NAME_CACHE = "lender_names"
UNUSABLE_RESPONSES_TABLE = "unusable_responses"
CACHE_COLUMNS = ("lei", "lender_name", "source_year", "source", "status")
SOURCE = "saved filer responses"


class EnrichmentResult(NamedTuple):
    """The cached names, their `match_summary`, and the updated dimension (published or not)."""

    choices: DataFrame
    summary: Row
    lenders: DataFrame


def enrich_lenders(
    spark: SparkSession,
    warehouse_path: str,
    cache_path: str,
    responses: DataFrame | None = None,
    *,
    apply: bool = False,
    years: Sequence[int] = names.PREFERRED_YEARS,
) -> EnrichmentResult:
    """Enrich the lender dimension with names from `responses`, or from the cache if omitted.

    The warehouse is modified only if `apply` is true. The update is idempotent and always reads
    the names back from the cache, so a run restarted from the cache produces the same result.
    """
    release = Release.draft(spark, warehouse_path)
    lenders = release.read(LENDER.table)
    if responses is None:
        cached_names = read_cache(spark, cache_path)
        (summary,) = names.match_summary(
            cached_names.selectExpr("*", "0L AS duplicate_rows")
        ).collect()
    else:
        summary = _refresh_cache(lenders, responses, years, cache_path)
        cached_names = read_cache(spark, cache_path)
    logger.info("Lender names: %s", summary.asDict())

    updated_lenders = names.apply_names(lenders, cached_names)
    if apply:
        updated_lenders = release.write(LENDER.table, updated_lenders)
        release.publish()
    return EnrichmentResult(cached_names, summary, updated_lenders)


def read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    """Read names from a cache folder or a CSV file with the same columns. Blanks become null."""
    release = Release.latest(spark, cache_path)
    path = release.path(NAME_CACHE) if release else cache_path
    return read_text_columns(spark, [path], CACHE_COLUMNS, multiLine=True).selectExpr(
        f"{normalize_code('lei')} AS lei",
        f"{normal_name('lender_name')} AS lender_name",
        f"{try_parse_number('source_year', 'int')} AS source_year",
        f"coalesce(source, '{SOURCE}') AS source",
        "coalesce(status, 'unknown') AS status",
    )


def _refresh_cache(
    lenders: DataFrame, responses: DataFrame, years: Sequence[int], cache_path: str
) -> Row:
    """Publish the resolved names and unusable responses, and return the match summary."""
    release = Release.draft(lenders.sparkSession, cache_path)

    def write_resolved_names() -> Row:
        resolved_names = checkpoint(
            names.resolve_lender_names(
                lenders, parse_institution_records(responses), years
            )
        )
        resolved_names.selectExpr("*", f"'{SOURCE}' AS source").select(
            *CACHE_COLUMNS
        ).write.csv(
            release.path(NAME_CACHE),
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        return names.match_summary(resolved_names).collect()[0]

    def report_unusable_responses() -> None:
        log_unusable_responses(
            release.write(UNUSABLE_RESPONSES_TABLE, unusable_responses(responses))
        )

    summary, _ = run_concurrently(
        release.spark, write_resolved_names, report_unusable_responses
    )
    release.publish()
    return summary
