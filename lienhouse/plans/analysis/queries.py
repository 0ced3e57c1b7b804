"""Business analysis queries over the records in a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from lienhouse.plans.analysis import (
    business,
    denials,
    disparities,
    footprints,
    overview,
)
from lienhouse.sources.tables import read_records


def lending_overview_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return yearly record counts with total, mean and exact median loan amount and income."""
    return overview.lending_overview(read_records(spark, sf_dir))


def application_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of all records by action code."""
    return overview.outcome_shares(read_records(spark, sf_dir))


def borrower_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return mean and exact median income for each combination of 13 borrower attributes."""
    return overview.borrower_incomes(read_records(spark, sf_dir))


def geographic_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return lending totals and means for each census tract, with its census attributes."""
    return overview.tract_lending(read_records(spark, sf_dir))


def lender_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each lender's record count with total and mean loan amount and income."""
    return overview.lending_totals(read_records(spark, sf_dir), ["lei"])


def warehouse_data_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count null and invalid year, lender, loan amount and income values."""
    return overview.data_quality(read_records(spark, sf_dir))


def business_headline_figures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return totals, approval and denial rates over all records, mean amount and median income."""
    return business.compute_summary_metrics(read_records(spark, sf_dir))


def top_counties_and_lenders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 counties and top 20 lenders by record count."""
    return business.busiest_counties_and_lenders(read_records(spark, sf_dir))


def purpose_and_occupancy_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of all records by loan purpose and by occupancy type."""
    return business.code_distribution(
        read_records(spark, sf_dir), "loan_purpose", "occupancy_type"
    )


def loan_pricing_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return mean ratios, mean rates and the high-cost share by year, state and loan type."""
    return business.compute_pricing_metrics(read_records(spark, sf_dir))


def metro_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five metro areas by loan amount, with their shares, for each year scope."""
    return business.top_metro_areas(read_records(spark, sf_dir))


def denial_reason_slots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count non-empty values in each of the four denial reason columns."""
    return denials.count_populated_reason_slots(read_records(spark, sf_dir))


def denial_reason_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count denials citing each reason, by year and loan purpose."""
    return denials.count_denial_reasons(read_records(spark, sf_dir))


def fair_lending_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each lender's denials by race, ethnicity, sex and age with its market baseline."""
    return disparities.denial_disparities(read_records(spark, sf_dir))


def lender_market_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts of counties served, led and entered, and market shares, by lender and year."""
    return footprints.market_positions(read_records(spark, sf_dir))
