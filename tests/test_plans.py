"""Tests for the physical plan properties that queries need in order to scale."""

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from lienhouse.catalog import discover_queries
from lienhouse.operators.parallel import spread
from lienhouse.plans.ingest.rules import validate_rows
from lienhouse.plans.warehouse import checks, staging
from lienhouse.plans.warehouse.load import build_star
from lienhouse.plans.warehouse.star import Star
from lienhouse.plans.warehouse.views import build_analytical_views
from lienhouse.schema import RECORD_FIELDS
from lienhouse.sources.releases import Release
from lienhouse.sources.tables import read_records, read_table
from tests.support import make_arrow_table, make_record, collect_tuples

QUERIES = discover_queries()

# Query name -> (max scans of its large table, max columns read per scan).
SCAN_BUDGETS = {
    "executive_cube": (2, 6),
    "executive_top_lenders": (1, 5),
    "extract_file_agreement": (1, 3),
    "geography_metrics_table": (1, 6),
    "governed_measures": (3, 4),
    "load_calendar": (1, 1),
    "state_scorecard": (2, 3),
    "top_lender_segment_mix": (1, 5),
    "warehouse_data_quality": (1, 4),
}


def final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]


@pytest.mark.parametrize("name", SCAN_BUDGETS)
def test_large_table_scans_stay_within_budget(
    spark, awkward_tables, as_if_large, capsys, name
):
    plan = final_plan(QUERIES[name](spark, awkward_tables), capsys)
    scans = set(re.findall(r"FileScan parquet \[(.*?)\]", plan))
    large_table_scans = [
        scan for scan in scans if not re.search("lender_name|file_name", scan)
    ]
    max_scans, max_columns = SCAN_BUDGETS[name]
    assert 0 < len(large_table_scans) <= max_scans
    assert max(scan.count("#") for scan in large_table_scans) <= max_columns
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|percentile", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_tables, capsys):
    plan = final_plan(
        QUERIES["top_counties_and_lenders"](spark, awkward_tables), capsys
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_raw_rows_are_cast_and_validated_in_one_projection(
    spark, awkward_tables, capsys
):
    validated_df = validate_rows(
        read_table(spark, awkward_tables, "extract_rows"), RECORD_FIELDS
    )
    assert final_plan(validated_df, capsys).count("Project") == 1


def test_records_are_numbered_without_shuffle(
    spark, awkward_tables, capsys, monkeypatch
):
    monkeypatch.setattr(staging, "spread", lambda df, *_: df)
    plan = final_plan(
        staging.build_staging_rows(read_records(spark, awkward_tables)), capsys
    )
    assert "Exchange" not in plan.split("FileScan")[0]


@pytest.mark.parametrize("overlapping", [False, True])
def test_large_input_is_shuffled_only_when_file_id_ranges_overlap(
    spark, tmp_path, as_if_large, capsys, overlapping
):
    id_ranges = [
        range(10_000 * n, 10_000 * n + 64 * (30 + 7 * n % 11), 64) for n in range(20)
    ]
    if overlapping:
        id_ranges.append(range(30_001, 31_000, 64))
    for file_index, ids in enumerate(id_ranges):
        table = make_arrow_table("loan_applications", [make_record(n) for n in ids])
        pq.write_table(table, tmp_path / f"{file_index}.parquet")
    staged_df = staging.build_staging_rows(
        spark.read.parquet(str(tmp_path)).filter("record_id % 7 > 0")
    )

    expected_ids = sorted(n for ids in id_ranges for n in ids if n % 7)
    assert collect_tuples(staged_df, "stg_row_id", "record_id") == [
        *enumerate(expected_ids, 1)
    ]
    assert ("Exchange hashpartitioning" in final_plan(staged_df, capsys)) == overlapping


def test_large_views_are_lazy_and_checks_shuffle_facts_once(
    spark, awkward_tables, tmp_path, request, capsys
):
    records = read_records(spark, awkward_tables)
    fact = build_star(records, tmp_path).fact
    request.getfixturevalue("as_if_large")
    fail_on_read_df = fact.filter(
        "assert_true(record_id IS NULL, 'a fact was read') IS NULL"
    )
    star = replace(Star.read(Release.open(spark, tmp_path)), fact=fail_on_read_df)
    assert len(build_analytical_views(star)) == 6

    counts = checks._mapping_counts(
        staging.build_staging_rows(records, keep_ids=True), fact
    )
    assert final_plan(counts, capsys).count("Exchange hashpartitioning") == 1


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread(df, "id") is df
