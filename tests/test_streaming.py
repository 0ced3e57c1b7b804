"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lienhouse.plain_sql import plain_sql
from lienhouse.plans.ingest.rules import validate_rows
from lienhouse.plans.lenders.enrichment import enrich_lenders
from lienhouse.schema import RECORD_FIELDS
from lienhouse.sources import releases
from lienhouse.sources.releases import Release, compact
from lienhouse.sources.tables import read_records, read_table
from lienhouse.streaming import facts, ingest, metrics, queries
from lienhouse.streaming.running import read_table_stream
from tests.support import (
    make_arrow_table,
    assert_same_table,
    frame,
    make_record,
    run_sql,
    read_table_rows,
    collect_tuples,
)


class FileArrivalSimulator:
    """Write a table's shuffled rows to a landing folder as four files, one per micro-batch."""

    def __init__(self, spark, tables_dir: str, table: str, folder: Path):
        self._spark = spark
        self._table = table
        self._folder = folder
        self._rows = read_table_rows(tables_dir, table)
        random.Random(5).shuffle(self._rows)
        folder.mkdir()

    def after_landing(self, *part_ids: int):
        for part_id in part_ids:
            arrow_table = make_arrow_table(self._table, self._rows[part_id::4])
            pq.write_table(arrow_table, self._folder / f"part-{part_id}.parquet")
        return read_table_stream(
            self._spark, str(self._folder), self._table, files_per_batch=1
        )


def run_with_a_crash(
    start_query, arrivals: FileArrivalSimulator, monkeypatch, after_publishing: bool
) -> None:
    """Process one file, crash before the next micro-batch is checkpointed, then restart and finish."""
    original_publish = Release.publish

    def failing_publish(release, *args):
        if after_publishing:
            original_publish(release, *args)
        raise OSError("planted crash")

    start_query(arrivals.after_landing(0)).awaitTermination()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planted"
    ):
        patch.setattr(Release, "publish", failing_publish)
        start_query(arrivals.after_landing(1, 2)).awaitTermination()
    start_query(arrivals.after_landing(3)).awaitTermination()


def test_raw_rows_are_appended_exactly_once(spark, awkward_tables, tmp_path):
    arrivals = FileArrivalSimulator(
        spark, awkward_tables, "extract_rows", tmp_path / "in"
    )
    output = str(tmp_path / "out")
    ingest.follow_extracts(arrivals.after_landing(0), output).awaitTermination()
    failing_stream = arrivals.after_landing(1, 2).filter(
        "assert_true(row_id < 0, 'planted crash') IS NULL"
    )
    with pytest.raises(StreamingQueryException, match="planted"):
        ingest.follow_extracts(failing_stream, output).awaitTermination()
    for part_ids in ([3], []):
        ingest.follow_extracts(
            arrivals.after_landing(*part_ids), output
        ).awaitTermination()

    validated = validate_rows(
        read_table(spark, awkward_tables, "extract_rows"), RECORD_FIELDS
    )
    for verdict, read_output in {
        "clean": ingest.clean_table,
        "rejected": ingest.rejected_table,
    }.items():
        actual = read_output(spark, output)
        expected = validated.filter(validated.verdict == verdict).select(actual.columns)
        assert_same_table(actual.toArrow(), expected.toArrow())


@pytest.mark.parametrize(
    ("follow", "table", "query", "after_publishing"),
    [
        (
            metrics.follow_county_metrics,
            metrics.COUNTY_METRICS,
            queries.stream_geography_metrics,
            True,
        ),
        (
            metrics.follow_daily_loads,
            metrics.DAILY_LOADS,
            queries.stream_daily_load_monitor,
            False,
        ),
    ],
)
def test_incremental_aggregates_match_full_rebuild(
    spark, awkward_tables, tmp_path, monkeypatch, follow, table, query, after_publishing
):
    arrivals = FileArrivalSimulator(
        spark, awkward_tables, "loan_applications", tmp_path / "in"
    )
    output = str(tmp_path / "out")
    run_with_a_crash(
        lambda stream: follow(stream, output), arrivals, monkeypatch, after_publishing
    )
    actual = Release.open(spark, output).read(table)
    assert_same_table(actual.toArrow(), run_sql(plain_sql(query), awkward_tables))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize("after_publishing", [False, True])
def test_facts_are_appended_exactly_once_with_stable_surrogate_keys(
    spark, awkward_tables, tmp_path, monkeypatch, after_publishing
):
    arrivals = FileArrivalSimulator(
        spark, awkward_tables, "loan_applications", tmp_path / "in"
    )
    output = str(tmp_path / "out")
    seed_lenders = read_table(spark, awkward_tables, "lenders")
    start_query = partial(facts.follow_facts, output=output, lenders=seed_lenders)
    run_with_a_crash(start_query, arrivals, monkeypatch, after_publishing)
    stored_facts, lenders = facts.read_facts(spark, output)
    expected = collect_tuples(read_records(spark, awkward_tables), "record_id", "lei")
    assert (
        collect_tuples(
            stored_facts.join(lenders, "lei_key", "left"), "record_id", "lei"
        )
        == expected
    )
    keys, leis, _ = zip(*collect_tuples(lenders))
    assert len(set(keys)) == len(set(leis)) == len(keys)
    assert set(collect_tuples(seed_lenders)) < set(collect_tuples(lenders))


def test_appends_compact_parts_and_still_skip_replayed_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(releases, "PARTS_PER_MERGE", 2)
    output = str(tmp_path / "out")
    for batch_id in (0, 1, 1, 2, 3, 3):
        batch = frame(
            spark, "loan_applications", [make_record(batch_id, lei=f"L{batch_id}")]
        )
        facts.append_batch(batch, batch_id, output, None)
    latest = Release.open(spark, output)
    assert len(latest.parts(facts.FACTS)) == 1 and len(latest.parts("dim_lender")) < 4
    stored_facts, lenders = facts.read_facts(spark, output)
    joined_rows = collect_tuples(
        stored_facts.join(lenders, "lei_key"), "record_id", "lei", "lei_key"
    )
    assert joined_rows == [(i, f"L{i}", i + 1) for i in range(4)]


def test_append_writes_only_new_lenders_and_resumes_after_enrichment_and_compaction(
    spark, tmp_path
):
    output = str(tmp_path / "out")

    def append_record(batch_id: int, lei: str) -> Release:
        batch = frame(spark, "loan_applications", [make_record(batch_id, lei=lei)])
        facts.append_batch(batch, batch_id, output, None)
        return Release.open(spark, output)

    append_record(0, "AAA")
    assert not Path(append_record(1, "AAA").path("dim_lender")).exists()
    # The institution is synthetic test data.
    body = '{"institutions": [{"lei": "AAA", "name": "Oak Bank", "period": 2025}]}'
    responses = frame(spark, "filer_responses", [{"response_id": 1, "body": body}])
    enrich_lenders(spark, output, tmp_path / "cache", responses, apply=True)
    assert facts.read_facts(spark, output)[0].count() == 2
    compact(spark, output, facts.FACTS)
    append_record(1, "AAA")
    latest = append_record(2, "BBB")
    assert collect_tuples(
        latest.read("dim_lender", [latest.path("dim_lender")]), "lei"
    ) == [("BBB",)]
    assert len(latest.parts(facts.FACTS)) == 2

    stored_facts, lenders = facts.read_facts(spark, output)
    joined_rows = collect_tuples(
        stored_facts.join(lenders, "lei_key"), "record_id", "lei_key", "lender_name"
    )
    assert joined_rows == [(0, 1, "Oak Bank"), (1, 1, "Oak Bank"), (2, 2, None)]


def test_micro_batches_do_not_buffer_raw_rows(
    spark, awkward_tables, tmp_path, default_writers
):
    arrivals = FileArrivalSimulator(
        spark, awkward_tables, "extract_rows", tmp_path / "in"
    )
    query = ingest.follow_extracts(arrivals.after_landing(0, 1), str(tmp_path / "out"))
    query.awaitTermination()

    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert [stage.peakExecutionMemory() for stage in stages] == [0, 0]
