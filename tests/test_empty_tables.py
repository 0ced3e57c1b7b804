"""Tests that queries on empty tables return empty or zero-filled results, or reject the input."""

import pytest

from lienhouse.catalog import discover_queries
from lienhouse.errors import InvalidInputError
from lienhouse.operators.parallel import map_concurrently
from tests.support import write_tables

# Row count per query, or "refused" for InvalidInputError. All other queries return no rows.
EXPECTED = {
    "approval_model": "refused",
    "staging_load_job": "refused",
    "warehouse_load_job": "refused",
    "report_visual_query": "refused",
    "approx_column_distincts": 99,
    "data_dictionary_job": 99,
    "extract_profile_job": 99,
    "legacy_column_typing": 99,
    "executive_kpis": 168,
    "executive_response_export": 168,
    "legacy_rule_stats": 20,
    "denial_reason_slots": 4,
    "warehouse_data_quality": 4,
    "incremental_warehouse_load_job": 3,
    "candidate_key_check": 2,
    "business_headline_figures": 1,
    "lender_match_summary": 1,
}


@pytest.fixture
def empty_tables(tmp_path) -> str:
    return write_tables(tmp_path)


def test_all_queries_handle_empty_tables(spark, empty_tables):
    def run_query(query) -> int | str:
        try:
            return len(query(spark, empty_tables).collect())
        except InvalidInputError:
            return "refused"

    queries = discover_queries()
    results = zip(
        queries, map_concurrently(spark, run_query, queries.values()), strict=True
    )
    assert {name: result for name, result in results if result} == EXPECTED
