"""End-to-end CLI tests, from CSV extracts to responses, including resuming a full refresh."""

import json

import pyarrow.parquet as pq
import pytest

from lienhouse.catalog import discover_queries
from lienhouse.cli import main
from lienhouse.plans.refresh import job
from lienhouse.sources.releases import Release
from lienhouse.sources.tables import table_path
from tests.support import LEI, make_raw_row, collect_tuples, write_csv
from tests.test_counties import write_gazetteer

ROWS = [
    make_raw_row(),
    make_raw_row(),
    make_raw_row(action_taken="3"),
    make_raw_row(lei=""),
    make_raw_row(loan_type="NA"),
]
STAGES = ("ingest", "warehouse", "aggregates")


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("root")
    write_csv(root / "raw" / "hmda_2024_TX.csv", ROWS)
    assert main(["refresh", str(root / "raw"), str(root)]) == 0
    return root


def test_refresh_resumes_from_failed_stage(spark, tmp_path, monkeypatch, run):
    def get_latest_releases() -> list:
        return [Release.latest(spark, tmp_path / stage) for stage in STAGES]

    raw_dir = tmp_path / "raw"
    write_csv(raw_dir / "hmda_2024_TX.csv", ROWS)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job, "refresh_from_star", lambda *_, **__: 1 / 0)
        job.refresh_all(spark, raw_dir, tmp_path)
    ingest_release, warehouse_release, aggregates_release = get_latest_releases()
    assert aggregates_release is None

    aggregates = job.refresh_all(spark, raw_dir, tmp_path)
    assert collect_tuples(aggregates.geography_metrics, "total_records", "denials") == [
        (3, 1)
    ]
    completed_releases = get_latest_releases()
    assert completed_releases[:2] == [ingest_release, warehouse_release]
    job.refresh_all(spark, raw_dir, tmp_path)
    write_csv(raw_dir / "hmda_2024_CA.csv", ROWS)
    assert "hmda_2024_CA.csv is mislabelled" in run(
        "refresh", raw_dir, tmp_path, status=1
    )
    assert get_latest_releases() == completed_releases

    write_csv(raw_dir / "hmda_2024_CA.csv", [make_raw_row(state_code="CA")])
    aggregates = job.refresh_all(spark, raw_dir, tmp_path)
    counts = collect_tuples(aggregates.geography_metrics, "state_code", "total_records")
    assert counts == [("CA", 1), ("TX", 3)]


def test_pipeline_stages_run_individually(root, tmp_path, run):
    assert "validation_report.txt" in run("ingest", root / "raw", tmp_path / "clean")
    assert run("stage", tmp_path / "clean", tmp_path / "staging") == "Staged 4 rows\n"
    assert run("load", tmp_path / "clean", tmp_path / "star") == "Published 3 facts\n"
    assert run("validate", tmp_path / "star").count("PASS") == 13
    assert "executive_metrics" in run(
        "aggregates", tmp_path / "star", tmp_path / "tables"
    )


def test_store_and_resubmit_commands(root, tmp_path, run):
    run("store", root / "ingest", tmp_path / "slices")
    write_csv(tmp_path / "late" / "hmda_2024_TX.csv", [make_raw_row()])
    assert "|4          |1         |" in run(
        "resubmit", tmp_path / "late", tmp_path / "slices"
    )
    assert run("load", tmp_path / "slices", tmp_path / "star") == "Published 1 facts\n"
    assert f"|{LEI}|1 " in run("query", "lender_performance", tmp_path / "slices")


def test_refresh_accepts_year_and_state_overrides(spark, tmp_path, run):
    row = make_raw_row(activity_year="2026", state_code="WA")
    write_csv(tmp_path / "raw" / "hmda_2026_WA.csv", [row])
    assert "outside the years" in run("refresh", tmp_path / "raw", tmp_path, status=1)
    run(
        "refresh",
        tmp_path / "raw",
        tmp_path,
        "--years",
        2025,
        2026,
        "--states",
        "TX",
        "WA",
    )
    metrics = Release.open(spark, tmp_path / "aggregates").read("geography_metrics")
    assert collect_tuples(
        metrics, "application_year", "state_code", "total_records"
    ) == [(2026, "WA", 1)]
    assert "outside the years" in run("refresh", tmp_path / "raw", tmp_path, status=1)


def test_load_cycle_compact_and_quarantine_commands(
    awkward_tables, root, tmp_path, run
):
    records_path = table_path(awkward_tables, "loan_applications")
    output = run(
        "load-cycle", records_path, tmp_path / "star", "--until", "2025-01-01T00:00Z"
    )
    assert "|1       |" in output
    run("compact", tmp_path / "star", "staging")
    assert (
        run("quarantine", root / "ingest", tmp_path / "aside")
        == "Quarantined 1 of 4 records\n"
    )


def test_reconcile_checks_expected_metrics(root, run):
    args = (
        "reconcile",
        root / "warehouse",
        root / "aggregates",
        "--scope",
        "state_code=TX",
    )
    assert (
        run(*args, "--expect", "denials=1", "denial_rate=0.333333")
        == "All scopes match\n"
    )
    assert "Not as expected" in run(*args, "--expect", "denials=2", status=1)


def test_answer_and_export_commands(root, awkward_tables, tmp_path, run):
    input_dirs = (root / "warehouse", root / "aggregates")
    counties_dir = tmp_path / "counties"
    gazetteer_path = write_gazetteer(tmp_path / "list.txt")
    assert run("counties", gazetteer_path, counties_dir) == "Published 543 counties\n"
    lenders = json.loads(
        run("answer", *input_dirs, "--endpoint", "lenders", "--search", "test")
    )
    assert [lender["lei"] for lender in lenders] == [LEI]
    assert "Invalid parameters: state" in run(
        "answer", *input_dirs, "--filter", "state=WA", status=1
    )
    assert (
        run("export-executive", *input_dirs, tmp_path / "json")
        == "Published 168 documents\n"
    )
    lines = [
        line
        for part_file in tmp_path.glob("json/*/*.jsonl/part*")
        for line in part_file.open(encoding="utf-8")
    ]
    assert sum(json.loads(line)["hasData"] for line in lines) == 8
    requests_path = table_path(awkward_tables, "dashboard_requests")
    assert "documents" in run(
        "export-geography", *input_dirs, counties_dir, requests_path, tmp_path / "json"
    )
    response = run(
        "answer", *input_dirs, "--exports", tmp_path / "json", "--filter", "state=TX"
    )
    assert json.loads(response)["kpis"]["applicationVolume"] == {"value": 3}
    selections_path = table_path(awkward_tables, "report_selections")
    assert "figures" in run(
        "export-report", root / "warehouse", selections_path, tmp_path / "pages"
    )


def test_visual_sql_and_report_commands(root, tmp_path, run):
    visual_args = (
        "--measures",
        "denials",
        "--by",
        "state_name",
        "--slice",
        "application_year=2024",
    )
    assert "|Texas     |1      |" in run("visual", root / "warehouse", *visual_args)
    assert "|3" in run(
        "sql", root / "warehouse", "SELECT application_count FROM vw_lender_performance"
    )
    assert "lenders_scorecard" in run(
        "report", root / "warehouse", tmp_path, "--pages", "lenders"
    )


def test_named_queries_run_on_published_warehouse(spark, root, monkeypatch):
    warehouse = str(root / "warehouse")
    queries = discover_queries()
    assert collect_tuples(
        queries["business_headline_figures"](spark, warehouse), "denials"
    ) == [(1,)]
    assert collect_tuples(
        queries["lender_display_ranking"](spark, warehouse), "lei"
    ) == [(LEI,)]
    assert collect_tuples(queries["repeated_records"](spark, warehouse), "copies") == [
        (2,)
    ]
    monkeypatch.setattr(
        Release, "write", lambda *_, **__: pytest.fail("the star was rebuilt")
    )
    assert collect_tuples(
        queries["report_visual_query"](spark, warehouse), "total_records"
    ) == [(3,)]


def test_query_and_follow_commands(spark, awkward_tables, tmp_path, run):
    run("query", "denial_reason_slots", awkward_tables, "--output", tmp_path / "slots")
    assert pq.read_table(tmp_path / "slots").num_rows == 4
    assert "state_scorecard" in run("query", "nonsense", awkward_tables, status=1)
    source_path = table_path(awkward_tables, "loan_applications")
    run("follow", source_path, tmp_path / "out", "--job", "facts")
    assert Release.latest(spark, tmp_path / "out") is not None
