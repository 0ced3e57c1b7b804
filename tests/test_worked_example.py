"""Tests for analyses, reports and map rankings against hand-calculated results for ten records."""

import pytest
from pytest import approx

from lienhouse.catalog import discover_queries
from lienhouse.errors import DataQualityError
from lienhouse.plans.reports import export, queries
from lienhouse.plans.reports.visuals import Visual
from lienhouse.plans.warehouse.quarantine import QUARANTINE
from lienhouse.sources.releases import Release
from lienhouse.sources.tables import read_records, read_table
from tests.support import make_record, collect_tuples, write_tables

FIELDS = "activity_year lei state_code county_code loan_purpose action_taken loan_amount income"
ROWS = [
    (2024, "A", "TX", "48001", "1", 1, 100, 40),
    (2024, "A", "TX", "48001", "1", 3, 200, 60),
    (2024, "B", "TX", "48003", "31", 1, 300, 120),
    (2024, "B", "CA", "06001", "1", 6, 400, None),
    (2025, "A", "TX", "48001", "1", 1, 100, 50),
    (2025, "A", "TX", "48003", "31", 1, 500, 300),
    (2025, "A", "TX", "48003", "1", 3, 100, 30),
    (2025, "B", "TX", "48003", "1", 3, 200, 70),
    (2025, "B", "CA", "06001", "1", 4, 600, 200),
    (2025, "B", None, "48001", "1", 2, None, 90),
]
SELECTIONS = [
    {"selection_id": 1, "years": [2025], "states": ["Texas"], "expected_records": 3},
    {"selection_id": 2, "leis": ["B"], "purposes": ["Home purchase"], "years": []},
    {"selection_id": 3, "counties": [None], "expected_records": 5},
]

# Maps each query name to (filter condition, selected columns, expected rows).
EXPECTED = {
    "lending_overview_by_year": (
        "true",
        "application_year total_applications average_loan_amount median_loan_amount median_income",
        [(2024, 4, 250, 250, 60), (2025, 6, 300, 200, 80)],
    ),
    "application_outcomes": (
        "true",
        "action_taken percentage",
        [(1, 40), (2, 10), (3, 30), (4, 10), (6, 10)],
    ),
    "lender_performance": (
        "true",
        "lei total_loan_amount average_loan_amount average_income",
        [("A", 1000, 200, 96), ("B", 1500, 375, 120)],
    ),
    "business_headline_figures": (
        "true",
        "approval_rate denial_rate median_income",
        [(0.4, 0.3, 70)],
    ),
    "top_counties_and_lenders": (
        "list_name = 'county'",
        "list_rank code application_count",
        [(1, "48001", 4), (2, "48003", 4), (3, "06001", 2)],
    ),
    "lender_market_profile": (
        "true",
        "activity_year lei markets_served markets_led markets_entered footprint_share main_county",
        [
            (2024, "A", 1, 1, None, 1, "48001"),
            (2024, "B", 1, 1, None, 1, "48003"),
            (2025, "A", 2, 2, 1, 3 / 4, "48003"),
            (2025, "B", 2, 1, 1, 2 / 4, "06001"),
        ],
    ),
    "fair_lending_screen": (
        "trait = 'derived_sex'",
        "scope_lei credit_decisions denials expected_denials",
        [("A", 5, 2, 2 * 1 / 2 + 2 * 2 / 3), ("B", 3, 1, 2 / 3), (None, 8, 3, 3)],
    ),
    "state_scorecard": (
        "true",
        "state_name application_volume denial_rate average_originated_amount median_income",
        [
            ("California", 1, None, None, 200),
            ("Texas", 7, 3 / 7, 250, 60),
            ("Unknown", 1, 0, None, 90),
        ],
    ),
    "county_denial_rates": (
        "credit_decisions > 0",
        "county_label denial_rate",
        [("TX - 48001", 1 / 3), ("TX - 48003", 1 / 2), ("Unknown - 48001", 0)],
    ),
    "income_band_outcomes": (
        "application_volume > 1",
        "income_band application_volume origination_rate",
        [("$50K-$99K", 4, 1 / 4), ("Under $50K", 2, 1 / 2)],
    ),
    "year_over_year_change": (
        "scope_state = 'TX' AND scope_purpose = 'ALL'",
        "activity_year volume_change denial_change_points",
        [(2024, None, None), (2025, 1 / 3, 50 - 100 / 3)],
    ),
    "top_lender_scorecard": (
        "scope_year = 2025",
        "volume_rank lender_label application_volume denial_rate",
        [(0, None, 6, 2 / 5), (1, "Oak Bank", 3, 1 / 3), (2, "B", 3, 1 / 2)],
    ),
    "county_map_ranking": (
        "scope_year = 2025 AND state_code = 'TX' AND metric = 'originationRate'",
        "table_rank county_code metric_value color_bucket",
        [(1, "48001", 1, 4), (2, "48003", 1 / 3, 0)],
    ),
    "county_selected_observations": (
        "scope_year = 2025 AND county_code = '48003'",
        "peer_count volume_rank parent_volume_share denial_gap_points",
        [(2, 1, 3 / 4, 200 / 3 - 50)],
    ),
    "market_overview_observations": (
        "scope_year = 2024 AND state_code = 'TX'",
        "volume_leader origination_rate_leader top_three_share denial_spread_points",
        [("48001", "48003", 1, 50)],
    ),
}


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("example"),
        loan_applications=[
            make_record(n, **dict(zip(FIELDS.split(), row)))
            for n, row in enumerate(ROWS)
        ],
        lenders=[{"lei_key": 1, "lei": "A", "lender_name": "Oak Bank"}],
        report_selections=SELECTIONS,
    )


def assert_result_rows(
    result, condition: str, columns: str, expected: list[tuple]
) -> None:
    assert collect_tuples(result.filter(condition), *columns.split()) == [
        approx(row) for row in expected
    ]


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_results(spark, example, name):
    assert_result_rows(discover_queries()[name](spark, example), *EXPECTED[name])


def test_visual_and_quarantine_account_for_all_records(
    spark, example, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path))
    matrix = queries.report_visual_query(spark, example)
    assert_result_rows(
        matrix,
        "true",
        "application_year state_name purpose_label total_records denial_rate median_income",
        [
            (2024, "California", "Home purchase", 1, None, None),
            (2024, "Texas", "Home purchase", 2, 1 / 2, 50),
            (2024, "Texas", "Refinancing", 1, 0, 120),
            (2025, "California", "Home purchase", 1, None, 200),
            (2025, "Texas", "Home purchase", 3, 2 / 3, 50),
            (2025, "Texas", "Refinancing", 1, 0, 300),
        ],
    )
    assert collect_tuples(
        Release.open(spark, tmp_path).read(QUARANTINE), "record_id"
    ) == [(9,)]
    assert "1 records lack a key field" in caplog.text

    card = Visual(["total_records", "volume_change"], expected_records=2)
    slicers = {
        "application_year": [2025],
        "state_name": ["Texas"],
        "lender_label": ["Oak Bank"],
    }
    assert collect_tuples(
        queries.report_visual_query(spark, str(tmp_path), card, slicers)
    ) == [(3, 0.5, 1)]


def test_report_pages_match_hand_calculated_results(spark, example, tmp_path):
    records = read_records(spark, example)
    lenders = read_table(spark, example, "lenders")
    selections = read_table(spark, example, "report_selections")
    metrics = export.export_pages(records, lenders, selections, tmp_path)
    assert_result_rows(
        metrics,
        "visual = 'cards'",
        "selection_id total_records median_income record_variance volume_change comparison_label",
        [
            (1, 4, 60, 1, 1 / 3, "2025 vs 2024"),
            (2, 4, 90, None, None, "2025 vs 2024"),
            (3, 0, None, -5, None, None),
        ],
    )
    assert_result_rows(
        metrics,
        "selection_id = 1 AND visual = 'top10_purpose'",
        "volume_rank lender_label series volume_share",
        [
            (1, "Oak Bank", "Home purchase", 2 / 3),
            (1, "Oak Bank", "Refinancing", 1 / 3),
            (2, "B", "Home purchase", 1),
        ],
    )
    pages = Release.open(spark, tmp_path).read(export.PAGES_TABLE)
    assert pages.select("selection_id", "page").distinct().count() == 3 * 6
    assert set(collect_tuples(pages, "visual")) == set(
        collect_tuples(metrics, "visual")
    )
    assert_result_rows(
        pages,
        "page = 'overview' AND category = '6'",
        "action_label short_action_label",
        [("Purchased loan", "Purchased")],
    )
    for drop_condition in (
        "visual = 'top15' AND category = 'B'",
        "visual = 'top10_state'",
    ):
        with pytest.raises(DataQualityError, match="do not add up"):
            export.check_top_lenders(metrics.filter(f"NOT ({drop_condition})"))

    export.export_pages(
        records, lenders, selections.filter("selection_id = 3"), tmp_path
    )
    updated_pages = Release.open(spark, tmp_path).read(export.PAGES_TABLE)
    assert set(collect_tuples(updated_pages, "selection_id")) == {(3,)}
