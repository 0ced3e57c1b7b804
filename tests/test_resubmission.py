"""Tests for overwriting resubmitted slices (year/state partitions) of the stored records."""

from pathlib import Path

import pytest

from lienhouse.plans.warehouse import resubmission
from lienhouse.plans.warehouse.resubmission import (
    merge_folder,
    store_records,
    read_latest_slices,
)
from lienhouse.session import OPEN_FILES_SETTING
from lienhouse.sources.releases import Release
from tests.support import (
    frame,
    make_raw_row,
    make_record,
    recorded_plans,
    collect_tuples,
    write_csv,
    find_write_plan,
)


def test_merge_overwrites_only_resubmitted_partitions_idempotently(
    spark, tmp_path, monkeypatch
):
    raw_dir = tmp_path / "raw"
    target_dir = tmp_path / "target"
    states = ["CA", "tx", "", None, "TX", "TX"]
    existing_rows = [
        make_record(n, state_code=state, income=n) for n, state in enumerate(states, 1)
    ]
    store_records(frame(spark, "loan_applications", existing_rows), target_dir)
    incoming_rows = [
        make_raw_row(state_code=" tx", income="70"),
        make_raw_row(state_code="CA"),
        make_raw_row(lei=""),
    ]
    write_csv(raw_dir / "hmda_2024_TX.csv", incoming_rows)
    write_csv(
        raw_dir / "hmda_2024_CA.csv",
        [make_raw_row(activity_year="2023", state_code="CA")],
    )

    def read_target_rows() -> list[tuple]:
        return collect_tuples(
            read_latest_slices(Release.open(spark, target_dir)),
            "record_id",
            "state_code",
            "income",
        )

    original_rows = read_target_rows()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Release, "publish", lambda release: 1 / 0)
        merge_folder(spark, raw_dir, target_dir)
    assert read_target_rows() == original_rows

    summary = merge_folder(spark, raw_dir, target_dir).filter("replaced")
    assert collect_tuples(summary, "state_code", "rows_before", "rows_after") == [
        ("TX", 2, 1)
    ]
    assert read_target_rows() == [*original_rows[:4], (5, "TX", 70)]
    release = Release.open(spark, target_dir)
    partition_dirs = Path(release.path(resubmission.RECORDS)).glob("slice_year=*/*")
    assert [folder.name for folder in partition_dirs] == ["slice_state=TX"]
    assert collect_tuples(
        release.read(resubmission.QUARANTINE), "rejection_reason"
    ) == [
        ("missing_lei",),
        ("state_contradicts_file",),
        ("year_contradicts_file",),
    ]

    merged_rows = collect_tuples(read_latest_slices(release))
    merge_folder(spark, raw_dir, target_dir)
    assert (
        collect_tuples(read_latest_slices(Release.open(spark, target_dir)))
        == merged_rows
    )


@pytest.mark.parametrize("own_limit", [None, "2"])
def test_interleaved_partitions_are_written_without_sort(
    spark, tmp_path, monkeypatch, default_writers, own_limit
):
    monkeypatch.setattr(resubmission, "idle_cores", lambda scan: 0)
    if own_limit:
        spark.conf.set(OPEN_FILES_SETTING, own_limit)
    rows = [
        make_record(n, state_code=state)
        for n, state in enumerate(["TX", "CA", None, "NY"] * 5)
    ]
    records = frame(spark, "loan_applications", rows).coalesce(1)
    with recorded_plans(spark) as plans:
        release = store_records(records, tmp_path)

    assert "Sort" not in find_write_plan(plans, resubmission.RECORDS)
    assert collect_tuples(read_latest_slices(release)) == collect_tuples(records)
    assert len(list(tmp_path.rglob("*.parquet"))) == 4
    assert own_limit in (None, spark.conf.get(OPEN_FILES_SETTING))
