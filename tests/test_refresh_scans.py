"""Tests for the scans behind a full refresh's aggregates, using synthetic edge-case data."""

from lienhouse.plans.dashboard.aggregates import GRAINS, refresh_from_warehouse
from lienhouse.plans.refresh.job import refresh_all
from lienhouse.plans.warehouse.dimensions import GEOGRAPHY, LENDER
from tests.support import (
    LEI,
    assert_same_table,
    frame,
    make_raw_row,
    find_scan_plans,
    recorded_plans,
    collect_tuples,
    write_csv,
    find_write_plan,
)


def test_full_refresh_matches_warehouse_aggregates_without_scanning_geography(
    spark, tmp_path, whole_paths
):
    rows = [
        make_raw_row(),
        make_raw_row(),
        make_raw_row(county_code="NA", income="", action_taken="6"),
        make_raw_row(county_code="", census_tract="", lei="B", loan_amount=""),
        make_raw_row(state_code=" tx", loan_purpose="ALL"),
        make_raw_row(loan_type=""),
    ]
    write_csv(tmp_path / "raw" / "hmda_2024_TX.csv", rows)
    with recorded_plans(spark) as plans:
        refreshed = refresh_all(spark, tmp_path / "raw", tmp_path)

    assert not find_scan_plans(
        [find_write_plan(plans, table) for table in GRAINS], GEOGRAPHY.table
    )
    expected = refresh_from_warehouse(
        spark, tmp_path / "warehouse", tmp_path / "joined"
    )
    for table_pair in zip(refreshed, expected, strict=True):
        assert_same_table(
            *(table.drop("refreshed_at").toArrow() for table in table_pair)
        )


def test_fact_is_counted_for_each_lender_sharing_its_surrogate_key(spark, tmp_path):
    write_csv(tmp_path / "raw" / "hmda_2024_TX.csv", [make_raw_row()])
    lenders = frame(
        spark, "lenders", [{"lei_key": 1, "lei": LEI}, {"lei_key": 1, "lei": "B"}]
    )
    refreshed = refresh_all(spark, tmp_path / "raw", tmp_path, {LENDER: lenders})
    assert dict(
        collect_tuples(refreshed.lender_volume, "lei", "application_volume")
    ) == {LEI: 1, "B": 1}
