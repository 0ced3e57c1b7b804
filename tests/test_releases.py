"""Tests for atomic publishing of releases."""

import pytest

from lienhouse.errors import DataQualityError, InvalidInputError
from lienhouse.session import CHECKPOINT_SETTING, scratch_folder
from lienhouse.sources import releases
from lienhouse.sources.releases import Release, compact_small_parts
from tests.support import collect_tuples


def publish(spark, folder, source="", **row_counts: int) -> Release:
    release = Release.draft(spark, folder)
    for table, row_count in row_counts.items():
        release.write(table, spark.range(row_count))
    release.publish(source)
    return release


def test_draft_is_not_visible_to_readers(spark, tmp_path):
    Release.draft(spark, tmp_path).write("numbers", spark.range(9))
    with pytest.raises(InvalidInputError, match="Nothing has been published"):
        Release.open(spark, tmp_path)
    publish(spark, tmp_path, numbers=1)
    Release.draft(spark, tmp_path).write("numbers", spark.range(9))
    assert Release.open(spark, tmp_path).read("numbers").count() == 1


def test_missing_tables_fall_back_to_earlier_releases(spark, tmp_path):
    publish(spark, tmp_path, "first", kept=1, replaced=2)
    publish(spark, tmp_path, "second", replaced=3)
    latest = Release.open(spark, tmp_path)
    assert [latest.read(table).count() for table in ("kept", "replaced")] == [1, 3]
    sources = [latest.source_of(table) for table in ("kept", "replaced", "none")]
    assert sources == ["first", "second", ""]


def test_reader_keeps_its_snapshot_after_new_release_is_published(spark, tmp_path):
    publish(spark, tmp_path, numbers=1)
    snapshot = Release.open(spark, tmp_path)
    publish(spark, tmp_path, numbers=2)
    assert snapshot.read("numbers").count() == 1


def test_stale_draft_is_rejected_after_concurrent_publish(spark, tmp_path):
    stale_draft = Release.draft(spark, tmp_path)
    publish(spark, tmp_path, numbers=1)
    with pytest.raises(DataQualityError, match="in the meantime"):
        stale_draft.publish()


def test_tiered_compaction_merges_small_parts_without_rewriting_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(releases, "PARTS_PER_MERGE", 2)
    base_path = publish(spark, tmp_path, numbers=1).path("numbers")
    part_counts = []
    for batch_id in range(1, 6):
        release = Release.draft(spark, tmp_path)
        release.append("numbers", spark.range(batch_id, batch_id + 1, numPartitions=1))
        release.publish(f"batch {batch_id}")
        before = Release.open(spark, tmp_path)
        compact_small_parts(spark, tmp_path, "numbers")
        latest = Release.open(spark, tmp_path)
        expected = [(row_id,) for row_id in range(batch_id + 1)]
        assert (
            collect_tuples(before.read("numbers"))
            == collect_tuples(latest.read("numbers"))
            == expected
        )
        assert latest.source_of("numbers") == f"batch {batch_id}"
        assert latest.parts("numbers")[-1] == base_path
        part_counts.append(len(latest.parts("numbers")))
    assert part_counts == [2, 2, 3, 2, 3]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    release = Release.draft(spark, tmp_path)
    release.write(
        "empty", spark.range(0).selectExpr("id", "id AS part"), partition_by=["part"]
    )
    assert release.read("empty").dtypes == [("id", "bigint"), ("part", "bigint")]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "job")
    second = scratch_folder(spark, "job")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second
    assert second.startswith(checkpoint_dir)
