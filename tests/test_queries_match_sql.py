"""Tests that every deterministic query returns the same result as its reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from lienhouse.catalog import discover_queries
from lienhouse.plain_sql import plain_sql
from tests.support import assert_same_table, run_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if plain_sql(query)
}

# Queries whose execution plan depends on the input size.
SIZE_DEPENDENT_QUERIES = [
    "dashboard_answer_lookup",
    "dim_applicant_profile_build",
    "dim_geography_upsert",
    "executive_cube",
    "extract_ingest_job",
    "fair_lending_screen",
    "full_refresh_job",
    "geography_county_comparison",
    "geography_scope_labels",
    "geography_scope_metrics",
    "lender_display_ranking",
    "lender_market_profile",
    "lender_name_families",
    "lender_search",
    "reference_conformance_audit",
    "resubmission_merge",
    "slicer_domains",
    "stream_fact_append",
]


def assert_matches_sql(spark, name: str, tables: str) -> None:
    query = QUERIES[name]
    expected = run_sql(plain_sql(query), tables)
    assert expected.num_rows > 0
    assert_same_table(query(spark, tables).toArrow(), expected)


@pytest.fixture(scope="module")
def comparisons(request, spark) -> dict[tuple[str, str], Future]:
    """Run the selected test cases concurrently, since a single query leaves most cores idle."""
    selected_items = (
        item
        for item in request.session.items
        if item.function is test_query_matches_sql
    )
    cases = [
        (
            item.callspec.params["name"],
            request.getfixturevalue(item.callspec.params["tables"]),
        )
        for item in selected_items
    ]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(assert_matches_sql, spark, *case) for case in cases}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_plans_for_large_data_match_sql(spark, awkward_tables, as_if_large):
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(assert_matches_sql, spark, name, awkward_tables)
            for name in SIZE_DEPENDENT_QUERIES
        }
    assert {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    } == {}


@pytest.mark.parametrize(
    "values", [[1.0], [1.0, 2.001], [1.0, None], [1, 2], [1.0, 2.0, 2.0]]
)
def test_assert_same_table_detects_differences(values):
    with pytest.raises(AssertionError):
        assert_same_table(pa.table({"value": values}), pa.table({"value": [2.0, 1.0]}))
