"""Dashboard tables, query results and exports, computed from a directory of input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lienhouse.operators.measures import VOLUME_AND_RATES
from lienhouse.operators.scopes import add_aggregate_keys
from lienhouse.plans.dashboard import aggregates, executive, geography, markets
from lienhouse.plans.dashboard.answers import Dashboard, publish_dashboard
from lienhouse.plans.dashboard.executive_export import export_executive
from lienhouse.plans.dashboard.geography_export import export_geography
from lienhouse.plans.dashboard.markets import NATIONAL_MARKET_KEYS, STATE_MARKET_KEYS
from lienhouse.plans.dashboard.reconciliation import reconcile
from lienhouse.plans.dashboard.requests import (
    GEOGRAPHIC_SCOPE,
    normalize_geographic_requests,
    validate_requests,
)
from lienhouse.plans.dashboard.search import search_lenders
from lienhouse.plans.warehouse.counties import parse_gazetteer
from lienhouse.session import checkpoint, scratch_folder
from lienhouse.sources.releases import Release
from lienhouse.sources.tables import read_records, read_table


def web_aggregates_refresh_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the four dashboard tables and return each one's size, volumes and refresh time."""
    refreshed = aggregates.refresh_aggregates(
        read_records(spark, sf_dir),
        _read_lenders(spark, sf_dir),
        scratch_folder(spark, "aggregates"),
    )
    return aggregates.describe_aggregates(refreshed)


def executive_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cube outcome counts, amounts and exact median income by year, state and loan purpose."""
    return aggregates.executive_metrics(_rows(spark, sf_dir))


def county_volume_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate application volume by year, state, county and loan purpose."""
    return aggregates.county_volume(_rows(spark, sf_dir))


def lender_volume_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate application volume by year, state, loan purpose and lender, with lender names."""
    return aggregates.lender_volume(_rows(spark, sf_dir), _read_lenders(spark, sf_dir))


def geography_metrics_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate additive outcome counts by year, state, county and lender."""
    return aggregates.geography_metrics(_rows(spark, sf_dir))


def aggregate_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the geography aggregate and reconcile it with the source records for every scope."""
    return reconcile(
        _rows(spark, sf_dir), _materialize_geography_metrics(spark, sf_dir)
    )


def executive_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the KPIs for each executive filter combination, with nulls where there is no data."""
    return executive.kpis(executive_cube(spark, sf_dir))


def executive_breakdowns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return breakdowns by year, loan purpose and state for each executive filter combination."""
    return executive.compute_breakdowns(_rows(spark, sf_dir)).selectExpr(
        *executive.SCOPE_COLUMNS,
        "breakdown",
        "code",
        "sort_order",
        *VOLUME_AND_RATES,
        "volume_share",
    )


def executive_outcome_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the eight outcomes and their shares per non-empty executive filter combination."""
    return executive.outcome_distribution(_rows(spark, sf_dir))


def executive_top_lenders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top eight lenders by volume for each executive filter combination."""
    return executive.top_lenders(_rows(spark, sf_dir), _read_lenders(spark, sf_dir))


def executive_top_counties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top eight counties by volume for each executive filter combination."""
    return executive.top_counties(_rows(spark, sf_dir))


def executive_response_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the full executive response for each filter combination as JSON."""
    lenders = _read_lenders(spark, sf_dir)
    tables = aggregates.build_aggregates(read_records(spark, sf_dir), lenders)
    # Checkpoint the cube because several panels read it; the other tables are read only once.
    tables = tables._replace(executive_metrics=checkpoint(tables.executive_metrics))
    return export_executive(
        tables, lenders, scratch_folder(spark, "executive-responses")
    )


def request_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate executive and geographic requests and return their parsed filters."""
    return validate_requests(_read_requests(spark, sf_dir)).drop("endpoint")


def geography_scope_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the measures for each geographic request's scope and its parent area."""
    request_scopes = normalize_geographic_requests(_read_requests(spark, sf_dir))
    return geography.with_scope_metrics(
        request_scopes, _rows(spark, sf_dir)
    ).selectExpr(
        "request_id",
        "has_data",
        *geography.AREA_MEASURES,
        "parent_application_volume AS parent_volume",
        "parent_origination_rate",
        "parent_denial_rate",
    )


def geography_scope_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the area, parent area and lender labels for each geographic request that has them."""
    request_scopes = normalize_geographic_requests(_read_requests(spark, sf_dir))
    resolvable = request_scopes.filter(
        "scope_county IS NULL OR scope_state IS NOT NULL"
    )
    labeled = geography.with_scope_labels(
        resolvable, _read_counties(spark, sf_dir), _read_lenders(spark, sf_dir)
    )
    return labeled.drop(*GEOGRAPHIC_SCOPE)


def geography_state_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the five states by volume and decision rates for each year and lender filter."""
    return geography.state_comparison(_rows(spark, sf_dir))


def geography_county_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each state's counties, with official names, for each year and lender filter."""
    return geography.county_comparison(
        _rows(spark, sf_dir), _read_counties(spark, sf_dir)
    )


def lender_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 lenders matching each logged search by LEI or name."""
    return search_lenders(
        _read_requests(spark, sf_dir),
        _read_lenders(spark, sf_dir),
        _rows(spark, sf_dir),
    )


def county_map_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each state's counties by each map metric and assign color buckets."""
    ranking = markets.map_ranking(
        markets.county_peers(_rows(spark, sf_dir)), STATE_MARKET_KEYS
    )
    return ranking.withColumnRenamed("code", "county_code")


def county_selected_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each county's ranks within its state, volume share and denial-rate gap."""
    ranking = markets.rank_peers(
        markets.county_peers(_rows(spark, sf_dir)), STATE_MARKET_KEYS
    )
    return ranking.withColumnRenamed("code", "county_code")


def market_overview_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each state's top counties, top-three share and denial-rate spread."""
    peers = markets.county_peers(_rows(spark, sf_dir))
    return markets.overview_by_code(peers, STATE_MARKET_KEYS, "county")


def state_map_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank states by each map metric and assign color buckets, per year and lender filter."""
    ranking = markets.map_ranking(
        markets.state_peers(_rows(spark, sf_dir)), NATIONAL_MARKET_KEYS
    )
    return ranking.withColumnRenamed("code", "state_code")


def national_overview_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top states, top-three share and denial-rate spread per year and lender filter."""
    peers = markets.state_peers(_rows(spark, sf_dir))
    return markets.overview_by_code(peers, NATIONAL_MARKET_KEYS, "state")


def geography_response_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the geographic response for each scope with a valid request as JSON."""
    return export_geography(
        _read_requests(spark, sf_dir),
        _materialize_geography_metrics(spark, sf_dir),
        _read_counties(spark, sf_dir),
        _read_lenders(spark, sf_dir),
        scratch_folder(spark, "geography-responses"),
    )


def dashboard_answer_lookup(
    spark: SparkSession, sf_dir: str, published: Dashboard | None = None
) -> DataFrame:
    """Look up each logged request's status and key metrics in the exported responses.

    Builds the aggregates and both exports first, unless a `published` dashboard is provided.
    """
    requests = _read_requests(spark, sf_dir)
    if published is None:
        published = publish_dashboard(
            read_records(spark, sf_dir),
            _read_lenders(spark, sf_dir),
            _read_counties(spark, sf_dir),
            requests,
            scratch_folder(spark, "dashboard"),
        )
    return published.answer_all(requests)


def _rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return add_aggregate_keys(read_records(spark, sf_dir))


def _read_lenders(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "lenders")


def _read_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "dashboard_requests")


def _read_counties(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_gazetteer(read_table(spark, sf_dir, "county_gazetteer"))


def _materialize_geography_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    refreshed_at = lit(datetime.now(UTC))
    metrics = geography_metrics_table(spark, sf_dir).withColumn(
        "refreshed_at", refreshed_at
    )
    release = Release.draft(spark, scratch_folder(spark, "aggregates"))
    return release.write("geography_metrics", metrics)
