"""Entry points that run the lender jobs on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lienhouse.functions.cells import normalize_code
from lienhouse.plans.lenders import directory, families, filers, names
from lienhouse.plans.lenders.enrichment import enrich_lenders
from lienhouse.plans.warehouse.dimensions import LENDER
from lienhouse.session import scratch_folder
from lienhouse.sources.releases import Release
from lienhouse.sources.tables import read_records, read_table


def lender_enrichment_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply official names to a copy of the lender dimension and return each member's result."""
    folder = scratch_folder(spark, "enrichment")
    release = Release.draft(spark, f"{folder}/warehouse")
    release.write(LENDER.table, read_table(spark, sf_dir, "lenders"))
    release.publish()
    responses = read_table(spark, sf_dir, "filer_responses")
    result = enrich_lenders(
        spark, release.folder, f"{folder}/cache", responses, apply=True
    )
    resolved_names = result.choices.selectExpr(
        "lei AS identifier", "status", "source_year", "lender_name AS chosen_name"
    )
    members = result.lenders.join(
        resolved_names, expr(f"{normalize_code('lei')} = identifier"), "left"
    )
    return members.selectExpr(
        "lei_key",
        "lei",
        "coalesce(status, 'unmatched') AS status",
        "source_year",
        "chosen_name",
        "lender_name",
    )


def filer_records_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse saved responses into institution records, logging any unusable responses."""
    responses = read_table(spark, sf_dir, "filer_responses")
    filers.log_unusable_responses(filers.unusable_responses(responses))
    return filers.parse_institution_records(responses)


def unusable_filer_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The saved responses that yield no institutions list and must be fetched again, with why."""
    return filers.unusable_responses(read_table(spark, sf_dir, "filer_responses"))


def lender_match_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize how many warehouse lenders match a name in the saved responses."""
    records = filers.parse_institution_records(
        read_table(spark, sf_dir, "filer_responses")
    )
    return names.match_summary(
        names.resolve_lender_names(read_table(spark, sf_dir, "lenders"), records)
    )


def lender_display_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each lender's display label and rank by application volume."""
    lenders = read_table(spark, sf_dir, "lenders")
    return directory.ranked_directory(read_records(spark, sf_dir), lenders)


def lender_name_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster LEIs that are linked, directly or transitively, by a shared name in any year."""
    records = filers.parse_institution_records(
        read_table(spark, sf_dir, "filer_responses")
    )
    return families.cluster_lenders_by_name(records)
