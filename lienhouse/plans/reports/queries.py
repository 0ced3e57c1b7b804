"""Query entry points that compute the report tables from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lienhouse.operators.scopes import add_aggregate_keys
from lienhouse.plans.reports import borrowers, scorecards, top_lenders, trends
from lienhouse.plans.reports.export import export_pages
from lienhouse.plans.reports.slicers import slicer_options
from lienhouse.plans.reports.visuals import Report, Slicers, Visual, dimensions_for
from lienhouse.plans.warehouse.dimensions import GEOGRAPHY, LENDER
from lienhouse.plans.warehouse.load import build_star
from lienhouse.plans.warehouse.star import FACT, Star
from lienhouse.session import scratch_folder
from lienhouse.sources.releases import Release
from lienhouse.sources.tables import read_records, read_table

# Scorecard measures by year, state and loan purpose.
MARKET_MATRIX = Visual(
    measures=("total_records", *scorecards.SCORECARD_MEASURES),
    by=("application_year", "state_name", "purpose_label"),
)


def report_visual_query(
    spark: SparkSession,
    sf_dir: str,
    visual: Visual = MARKET_MATRIX,
    slicers: Slicers | None = None,
) -> DataFrame:
    """Evaluate a visual with the given slicers against the published star schema.

    If none is published, build one from the input records. As in a warehouse load, records that
    cannot be keyed are quarantined, counted and reported in a warning.
    """
    release = Release.latest(spark, sf_dir)
    required_dimensions = dimensions_for(visual, slicers)
    if release and release.find(FACT):
        return Report(Star.read(release, required_dimensions)).evaluate(visual, slicers)
    initial_dimensions = {
        LENDER: read_table(spark, sf_dir, "lenders"),
        GEOGRAPHY: read_table(spark, sf_dir, "geographies"),
    }
    scratch_dir = scratch_folder(spark, "star")
    star = build_star(
        read_records(spark, sf_dir),
        scratch_dir,
        initial_dimensions,
        required_dimensions,
    )
    return Report(star).evaluate(visual, slicers)


def report_pages_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the six report pages for every saved slicer selection and return their metrics."""
    return export_pages(
        read_records(spark, sf_dir),
        read_table(spark, sf_dir, "lenders"),
        read_table(spark, sf_dir, "report_selections"),
        scratch_folder(spark, "report-pages"),
    )


def governed_measures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute all governed measures, overall and by year."""
    return scorecards.kpi_cards(_rows(spark, sf_dir))


def state_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute volume, decisions, rates, mean originated amount and exact median income by state."""
    return scorecards.by_state(_rows(spark, sf_dir))


def state_year_volume_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute application volume by state, pivoted on year."""
    return scorecards.state_volume_by_year(_rows(spark, sf_dir))


def purpose_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute volume, share and denial rate by loan purpose for every year and state scope."""
    return scorecards.purpose_scorecard(_rows(spark, sf_dir))


def county_denial_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute volume, decisions and denial rate by county label."""
    return scorecards.denials_by_county(_rows(spark, sf_dir))


def slicer_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the year, state, purpose, county and lender slicer options with their sort order."""
    return slicer_options(_rows(spark, sf_dir))


def year_over_year_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute year-over-year volume and decision rate changes per state and purpose scope."""
    changes = trends.compute_yoy_changes_by_scope(_rows(spark, sf_dir))
    return changes.withColumnRenamed("application_year", "activity_year")


def top_lender_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 15 lenders and their total for each year scope."""
    return top_lenders.scorecard(
        _rows(spark, sf_dir), read_table(spark, sf_dir, "lenders")
    )


def top_lender_segment_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the state and purpose mix of the top 10 lenders in each year scope."""
    return top_lenders.segment_mix(_rows(spark, sf_dir))


def income_band_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute volume, decision rates and average originated amount by income band."""
    return borrowers.outcomes_by_income(read_records(spark, sf_dir))


def income_band_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the income band mix of each state and the purpose mix of each income band."""
    return borrowers.income_mix(read_records(spark, sf_dir))


def race_outcome_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute volume and decision rates by broad race, combining the five applicant race fields."""
    return borrowers.outcomes_by_race(read_records(spark, sf_dir))


def sex_outcome_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute volume and decision rates by applicant sex."""
    return borrowers.outcomes_by_sex(read_records(spark, sf_dir))


def _rows(spark: SparkSession, tables: str) -> DataFrame:
    return add_aggregate_keys(read_records(spark, tables))
