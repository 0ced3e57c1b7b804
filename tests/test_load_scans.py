"""Tests for full-record scans in a warehouse load and their temporary Spark config overrides."""

from contextlib import ExitStack

import pytest

from lienhouse.functions.records import profile_hash
from lienhouse.operators.joins import (
    measure_column_bytes,
    measure_column_bytes_per_table,
)
from lienhouse.plans.warehouse.dimensions import (
    CODED_DIMENSIONS,
    PROFILE,
    count_codes,
    get_new_members,
)
from lienhouse.plans.warehouse.load import load_warehouse
from lienhouse.plans.warehouse.quarantine import QUARANTINE
from lienhouse.plans.warehouse.staging import STAGING
from lienhouse.plans.warehouse.star import FACT
from lienhouse.session import preferring
from lienhouse.sources.releases import Release
from lienhouse.sources.tables import read_records
from tests.support import (
    assert_same_table,
    frame,
    find_scan_plans,
    make_record,
    recorded_plans,
    collect_tuples,
    find_write_plan,
    write_tables,
)

MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

# Synthetic rows covering a duplicate ID, null and empty codes, and profile hash collisions.
EDGE_CASE_ROWS = [
    make_record(1),
    make_record(1),
    make_record(2, lei=None, loan_purpose="31", action_taken=3),
    make_record(3, lei="", loan_type=None, action_taken=None),
    make_record(4, reverse_mortgage=None, applicant_race_1="5|", applicant_race_2="3"),
    make_record(5, reverse_mortgage="", applicant_race_1="5", applicant_race_2="|3"),
    make_record(6, reverse_mortgage=None, applicant_sex=" 2 ", applicant_age=None),
]


def test_quarantine_write_materializes_only_quarantined_rows(
    spark, tmp_path, default_writers
):
    rows = [make_record(1), make_record(2, loan_type=None)]
    records = read_records(spark, write_tables(tmp_path / "in", loan_applications=rows))
    with recorded_plans(spark) as plans:
        star = load_warehouse(records, tmp_path / "out")

    assert "ColumnarToRow" in find_write_plan(plans, QUARANTINE)
    assert "Sort" not in find_write_plan(plans, FACT)
    assert collect_tuples(star.fact, "record_id") == [(1,)]
    assert collect_tuples(
        Release.open(spark, tmp_path / "out").read(QUARANTINE), "record_id"
    ) == [(2,)]
    assert spark.conf.get(MIN_PARTITIONS_SETTING, None) is None


def test_load_scans_staging_once_for_lenders_products_and_actions(
    spark, tmp_path, whole_paths
):
    records = read_records(
        spark, write_tables(tmp_path / "in", loan_applications=[make_record(1)])
    )
    with recorded_plans(spark) as plans:
        load_warehouse(records, tmp_path / "out")

    # One scan each for codes, geography, profiles, first record per profile, facts and checks.
    assert len(find_scan_plans(plans, STAGING)) == 6
    # One scan each for measuring the dimension's size, building facts and running checks.
    assert len(find_scan_plans(plans, PROFILE.table)) == 3


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_code_counts_and_records_yield_same_dimension_members(spark, rows):
    records = frame(spark, "loan_applications", rows)
    code_counts = count_codes(records)
    for dimension in CODED_DIMENSIONS:
        assert_same_table(
            *(
                get_new_members(dimension, None, df).toArrow()
                for df in (code_counts, records)
            )
        )


def test_new_profile_hashes_match_their_fields(spark):
    members = get_new_members(
        PROFILE, None, frame(spark, "loan_applications", EDGE_CASE_ROWS[1:])
    )
    assert (
        collect_tuples(members.selectExpr(f"profile_hash = {profile_hash()} AS same"))
        == [(True,)] * 4
    )


def test_batched_column_sizes_match_individual_measurements(spark):
    records = frame(spark, "loan_applications", EDGE_CASE_ROWS)
    tables = [
        records.select("lei", "income"),
        records.select("lei").limit(0),
        spark.range(3),
    ]
    assert measure_column_bytes_per_table(tables) == [
        measure_column_bytes(table) for table in tables
    ]
    assert measure_column_bytes_per_table([]) == []


def test_config_override_lasts_until_last_context_exits_and_respects_session_value(
    spark,
):
    with ExitStack() as stack:
        with preferring(spark, MIN_PARTITIONS_SETTING, 7):
            stack.enter_context(preferring(spark, MIN_PARTITIONS_SETTING, 7))
        assert spark.conf.get(MIN_PARTITIONS_SETTING) == "7"
    assert spark.conf.get(MIN_PARTITIONS_SETTING, None) is None

    spark.conf.set(MIN_PARTITIONS_SETTING, 3)
    try:
        with preferring(spark, MIN_PARTITIONS_SETTING, 7):
            assert spark.conf.get(MIN_PARTITIONS_SETTING) == "3"
        assert spark.conf.get(MIN_PARTITIONS_SETTING) == "3"
    finally:
        spark.conf.unset(MIN_PARTITIONS_SETTING)
