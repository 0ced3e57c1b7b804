"""Tests that incremental load cycles match a full load, even after failures and reruns."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lienhouse.errors import DataQualityError, InvalidInputError
from lienhouse.plans.warehouse.checks import require_pass, validate_warehouse
from lienhouse.plans.warehouse.cycles import describe_cycles, load_cycle
from lienhouse.plans.warehouse.dimensions import DIMENSIONS, LENDER, LOAN
from lienhouse.plans.warehouse.load import build_star
from lienhouse.plans.warehouse.staging import STAGING
from lienhouse.plans.warehouse.star import FACT, FACT_PARTITIONS, Star
from lienhouse.sources.releases import Release, compact
from tests.support import (
    make_arrow_table,
    frame,
    find_scan_plans,
    make_record,
    recorded_plans,
    collect_tuples,
)

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 1, tzinfo=UTC) for month in (1, 2, 3))
ROWS = [
    make_record(5, received_at=JANUARY, lei="M"),
    make_record(2, received_at=JANUARY, state_code=None),
    make_record(
        3, received_at=FEBRUARY, lei="A", activity_year=2023, applicant_sex="2"
    ),
    make_record(4, received_at=FEBRUARY, lei="M", loan_amount=None),
]


def test_cycles_load_facts_and_dimension_members_exactly_once(
    spark, tmp_path, monkeypatch
):
    records = frame(spark, "loan_applications", ROWS)
    warehouse = tmp_path / "cycles"
    assert load_cycle(records, warehouse, FEBRUARY) == 1
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Release, "publish", lambda *_: 1 / 0)
        load_cycle(records, warehouse, MARCH)
    batch_ids = [
        load_cycle(records, warehouse, cutoff) for cutoff in (FEBRUARY, MARCH, MARCH)
    ]
    assert batch_ids == [None, 2, None]

    expected = [
        (1, 1, 1, 0, 1, 1, 1, 1, 1, 200000),
        (2, 0, 2, 1, 1, 0, 0, 1, 3, 400000),
    ]
    assert collect_tuples(describe_cycles(spark, warehouse)) == expected
    release = Release.open(spark, warehouse)
    assert collect_tuples(release.read(LENDER.table), "lei_key", "lei") == [
        (1, "M"),
        (2, "A"),
    ]
    assert collect_tuples(release.read(FACT, [release.path(FACT)]), "record_id") == [
        (3,),
        (4,),
    ]
    assert not Path(release.path("dim_loan")).exists()
    require_pass(validate_warehouse(spark, warehouse))

    compact(spark, warehouse, FACT, FACT_PARTITIONS)
    release = Release.open(spark, warehouse)
    assert (
        len(release.parts(FACT)) == 1 and load_cycle(records, warehouse, MARCH) is None
    )
    natural_keys = [column for dimension in DIMENSIONS for column in dimension.identity]
    incremental_rows, full_load_rows = (
        collect_tuples(
            star.records(natural_keys),
            "record_id",
            "application_year",
            "income",
            *natural_keys,
        )
        for star in (Star.read(release), build_star(records, tmp_path / "full"))
    )
    assert incremental_rows == full_load_rows
    with pytest.raises(InvalidInputError, match="no watermark"):
        load_cycle(records, tmp_path / "full", MARCH)


def test_cycle_collects_dimension_codes_in_one_scan_and_counts_facts_during_validation(
    spark, tmp_path, whole_paths
):
    rows = [
        make_record(1, received_at=JANUARY, lei="", reverse_mortgage=None),
        make_record(2, received_at=JANUARY, lei="", reverse_mortgage=None),
        make_record(3, received_at=JANUARY, lei="Q", loan_type=None),
        make_record(4, received_at=JANUARY, lei=None, loan_purpose="31"),
    ]
    with recorded_plans(spark) as plans:
        load_cycle(frame(spark, "loan_applications", rows), tmp_path, FEBRUARY)

    assert (
        len(find_scan_plans(plans, STAGING)),
        len(find_scan_plans(plans, FACT)),
    ) == (6, 2)
    release = Release.open(spark, tmp_path)
    assert collect_tuples(release.read(LENDER.table), "lei") == [("",)]
    assert collect_tuples(
        release.read(LOAN.table), "reverse_mortgage", "first_load_records"
    ) == [(None, 2)]


def test_publishes_empty_cycle_but_rejects_duplicate_ids(spark, tmp_path):
    records = frame(
        spark, "loan_applications", [make_record(1, received_at=FEBRUARY)] * 2
    )
    assert load_cycle(records, tmp_path, JANUARY) == 1
    with pytest.raises(DataQualityError, match="Staging row ids are unique"):
        load_cycle(records, tmp_path, MARCH)
    assert collect_tuples(describe_cycles(spark, tmp_path)) == [(1, *[0] * 8, None)]


def test_cycle_fails_on_null_received_at(spark, tmp_path):
    records = frame(spark, "loan_applications", [make_record(1, received_at=None)])
    with pytest.raises(DataQualityError, match="1 records are due or undated"):
        load_cycle(records, tmp_path, MARCH)
    assert Release.latest(spark, tmp_path) is None


def test_cycle_concentrated_in_few_files_is_staged_in_parallel(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    warehouse = tmp_path / "cycles"
    landing_dir.mkdir()
    for file in range(4 * spark.sparkContext.defaultParallelism):
        row_count, received_at = (100, JANUARY) if file < 4 else (1, MARCH)
        rows = [
            make_record(100 * file + n, received_at=received_at)
            for n in range(row_count)
        ]
        pq.write_table(
            make_arrow_table("loan_applications", rows), landing_dir / f"{file}.parquet"
        )
    load_cycle(spark.read.parquet(str(landing_dir)), warehouse, FEBRUARY)

    staging = Release.open(spark, warehouse).read(STAGING)
    assert collect_tuples(staging, "record_id") == [(n,) for n in range(400)]
    assert staging.select("_metadata.file_name").distinct().count() == 4
