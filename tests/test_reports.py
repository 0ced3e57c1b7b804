"""Tests that star schema visuals match the report summary tables, and for those tables' checks."""

import pytest
from pyspark.errors import SparkRuntimeException

from lienhouse.errors import InvalidInputError
from lienhouse.operators.scopes import add_aggregate_keys
from lienhouse.plans.reports import borrowers, scorecards, top_lenders, trends
from lienhouse.plans.reports.pages import PAGES, publish_pages
from lienhouse.plans.reports.visuals import Report, Visual
from lienhouse.plans.warehouse.dimensions import LENDER
from lienhouse.plans.warehouse.load import build_star
from lienhouse.plans.warehouse.quarantine import HAS_REQUIRED_KEYS
from lienhouse.sources.tables import read_records, read_table
from tests.support import assert_same_table, collect_tuples


@pytest.fixture(scope="module")
def records(spark, awkward_tables):
    # The profile dimension does not preserve padding that varies between a profile's records.
    is_unpadded = " AND ".join(
        f"coalesce(applicant_race_{n}, '') NOT RLIKE '[^ 0-9]'" for n in range(1, 6)
    )
    return (
        read_records(spark, awkward_tables)
        .filter(HAS_REQUIRED_KEYS)
        .filter(is_unpadded)
    )


@pytest.fixture(scope="module")
def lenders(spark, awkward_tables):
    return read_table(spark, awkward_tables, "lenders")


@pytest.fixture(scope="module")
def star(records, lenders, tmp_path_factory):
    return build_star(records, tmp_path_factory.mktemp("star"), {LENDER: lenders})


@pytest.fixture(scope="module")
def report(star) -> Report:
    return Report(star)


def assert_visual_matches_table(actual, expected) -> None:
    common_columns = [column for column in expected.columns if column in actual.columns]
    assert len(common_columns) > 2
    assert_same_table(
        actual.select(common_columns).toArrow(),
        expected.select(common_columns).toArrow(),
    )


def test_published_pages_match_summary_tables(star, records, lenders, tmp_path):
    published = publish_pages(star, tmp_path, slicers={"application_year": [2025]})
    assert len(published) == sum(map(len, PAGES.values()))

    records = records.filter("activity_year = 2025")
    keyed_records = add_aggregate_keys(records)
    assert_visual_matches_table(
        published["states_scorecard"], scorecards.by_state(keyed_records)
    )
    assert_visual_matches_table(
        published["decisions_counties"], scorecards.denials_by_county(keyed_records)
    )
    assert_visual_matches_table(
        published["borrowers_income_bands"], borrowers.outcomes_by_income(records)
    )
    assert_visual_matches_table(
        published["borrowers_races"], borrowers.outcomes_by_race(records)
    )
    scorecard = top_lenders.scorecard(keyed_records, lenders).filter(
        "scope_year = 2025"
    )
    scorecard = scorecard.withColumnRenamed("volume_rank", "lender_rank")
    assert_visual_matches_table(
        published["lenders_scorecard"], scorecard.filter("lender_rank > 0")
    )
    assert_visual_matches_table(
        published["lenders_scorecard_total"], scorecard.filter("lender_rank = 0")
    )
    share_totals = (
        published["lenders_purpose_mix"].groupBy("lei").sum("volume_share").collect()
    )
    assert [total for _, total in share_totals] == pytest.approx([1.0] * 10)


def test_yoy_change_uses_prior_year_outside_year_slicer(report, records):
    yoy_changes = trends.compute_yoy_changes(
        add_aggregate_keys(records), ["state_code"]
    )
    visual = Visual([*trends.YOY_EXPRESSIONS], ["state_code"])
    assert_visual_matches_table(
        report.evaluate(visual), yoy_changes.filter("is_latest")
    )
    result_2024 = report.evaluate(visual, {"application_year": [2024]})
    assert_visual_matches_table(
        result_2024, yoy_changes.filter("application_year = 2024")
    )
    assert ("2024 vs 2023",) in collect_tuples(result_2024, "comparison_label")
    assert_visual_matches_table(
        report.evaluate(
            Visual([*trends.YOY_EXPRESSIONS], ["application_year", "state_code"])
        ),
        yoy_changes,
    )


def test_member_counts_are_filtered_only_by_their_own_dimension(report, records, star):
    visual = Visual(["distinct_lenders", "distinct_counties"], ["state_code"])
    result = report.evaluate(
        visual, {"state_code": ["CA", "TX"], "application_year": [2025]}
    )
    county_states = collect_tuples(
        add_aggregate_keys(records).select("state_code", "county_code").distinct(),
        "state_code",
    )
    lender_count = star.dimensions[LENDER].rows.count()
    assert collect_tuples(result) == [
        (s, lender_count, county_states.count((s,))) for s in ("CA", "TX")
    ]


def test_slicer_matches_nulls_and_card_reports_record_variance(report, records):
    card = report.evaluate(
        Visual(["total_records"], expected_records=5), {"income": [None, 50]}
    )
    count = records.filter("income IS NULL OR income = 50").count()
    assert collect_tuples(card) == [(count, count - 5)]


def test_rejects_unknown_measures_and_fields(report):
    with pytest.raises(InvalidInputError, match=r"\['colour', 'profit', 'size'\]"):
        report.evaluate(Visual(["profit"], ["colour"]), {"size": [1]})


def test_scorecard_check_fails_on_rank_gap(records, lenders):
    scorecard = top_lenders.scorecard(add_aggregate_keys(records), lenders).filter(
        "volume_rank <> 3"
    )
    with pytest.raises(SparkRuntimeException, match="ranks have gaps"):
        top_lenders.check_scorecard(scorecard).collect()


def test_segment_check_fails_when_segments_do_not_sum_to_total(records):
    segments = top_lenders.segment_mix(add_aggregate_keys(records)).filter(
        "segment_code <> 'TX'"
    )
    with pytest.raises(SparkRuntimeException, match="miss its total"):
        top_lenders.check_segments(segments).collect()
