"""Tests for the CSV ingest jobs. Invalid values and files are synthetic."""

import gzip
from pathlib import Path

import pytest

from lienhouse.domain import STATES
from lienhouse.errors import InvalidInputError
from lienhouse.plans.ingest import job
from lienhouse.plans.ingest.job import (
    read_valid_records,
    ingest_file,
    ingest_folder,
    rejected_rows,
)
from lienhouse.schema import RECORD_FIELDS
from lienhouse.session import OPEN_FILES_SETTING
from lienhouse.sources.extracts import read_landed_delivery
from lienhouse.sources.releases import Release
from tests.support import (
    LEI,
    assert_same_table,
    make_raw_row,
    find_scan_plans,
    recorded_plans,
    read_table_rows,
    collect_tuples,
    write_csv,
    find_write_plan,
    write_tables,
)

EXPECTED_REPORT = """\
HMDA ETL Validation Report
Total rows processed: 8
Valid rows: 6
Rejected rows: 2
Reconciliation difference: 0
Failed activity_year (missing): 0
Failed lei (missing): 1
Failed loan_amount (invalid): 1
Failed action_taken (invalid): 1

Counts by source file:
  hmda_2023_multi_state.csv: total=5, valid=5, rejected=0
  hmda_2024_tx.csv: total=3, valid=1, rejected=2

Counts by year:
  2023: total=5, valid=5, rejected=0
  2024: total=3, valid=1, rejected=2

Counts by state:
  CA: total=1, valid=1, rejected=0
  FL: total=1, valid=1, rejected=0
  IL: total=1, valid=1, rejected=0
  NY: total=1, valid=1, rejected=0
  TX: total=4, valid=2, rejected=2
"""


def make_rows_for_all_states(year: str) -> list[dict]:
    return [make_raw_row(activity_year=year, state_code=state) for state in STATES]


def test_ingest_folder_splits_casts_and_reports_rows(spark, tmp_path):
    raw_dir = tmp_path / "raw files"
    hyphenated_header = [field.replace("_", "-") for field in RECORD_FIELDS]
    write_csv(
        raw_dir / "hmda_2023_multi_state.csv",
        make_rows_for_all_states("2023"),
        header=hyphenated_header,
    )
    texas_rows = [
        make_raw_row(
            activity_year="2024.0", lei=f" {LEI}\t", income="Exempt", aus_1='a, "b" \\'
        ),
        make_raw_row(lei=" nan ", loan_amount="0"),
        make_raw_row(action_taken="9", state_code=" tx"),
    ]
    write_csv(raw_dir / "hmda_2024_tx.csv", texas_rows, fields=RECORD_FIELDS[::-1])
    (raw_dir / "notes.csv").write_text("anything\n")

    release = ingest_folder(spark, raw_dir, tmp_path / "out")

    valid_rows = read_valid_records(release).orderBy("record_id").collect()
    assert [row.state_code for row in valid_rows] == [*STATES, "TX"]
    last = valid_rows[-1]
    assert (last.activity_year, last.lei, last.income, last.aus_1) == (
        2024,
        LEI,
        None,
        'a, "b" \\',
    )
    assert collect_tuples(rejected_rows(release), "rejection_reason") == [
        ("invalid_action_taken",),
        ("missing_lei;invalid_loan_amount",),
    ]
    assert Path(release.path(job.REPORT_FILE)).read_text() == EXPECTED_REPORT


@pytest.mark.parametrize(
    ("delivery", "message"),
    [
        (
            {"hmda_2022_TX.csv": [], "hmda_2024_TX.csv": []},
            r"outside.*\['hmda_2022_TX.csv'\]",
        ),
        ({"HMDA_2024_TX.csv": [make_raw_row()]}, "No extract is named"),
        ({}, "No extract is named"),
        ({"hmda_2024_TX.csv": [], "hmda_2024_multi_state.csv": []}, "both by state"),
        (
            {"hmda_2025_TX.csv": [make_raw_row()]},
            r"hmda_2025_TX.csv is mislabelled.*year \[2024\]",
        ),
        (
            {
                "hmda_2024_CA.csv": [make_raw_row()],
                "hmda_2024_TX.csv": [make_raw_row()],
            },
            r"CA.csv.*state \[TX\]$",
        ),
        (
            {"hmda_2024_multi_state.csv": make_rows_for_all_states("2024")[2:]},
            r"no rows of CA\|FL",
        ),
        ({"hmda_2024_multi_state.csv": []}, r"no rows of CA\|FL\|IL"),
        (
            {"hmda_2024_TX.csv": [make_raw_row(state_code="NA")] * 2},
            r"2 rows of state \[NA\]",
        ),
        (
            {"hmda_2024_TX.csv": [make_raw_row(activity_year="2024.5")]},
            r"1 rows of year \[2024.5\]",
        ),
        (
            {"hmda_2024_TX.csv": [make_raw_row(), make_raw_row(activity_year="")]},
            r"1 rows of year \[\]",
        ),
    ],
)
def test_rejects_invalid_delivery_without_publishing(
    spark, tmp_path, delivery, message
):
    (tmp_path / "raw").mkdir()
    for name, rows in delivery.items():
        write_csv(tmp_path / "raw" / name, rows)
    with pytest.raises(InvalidInputError, match=message):
        ingest_folder(spark, tmp_path / "raw", tmp_path / "out")
    assert Release.latest(spark, tmp_path / "out") is None


@pytest.mark.parametrize(
    ("fields", "message"),
    [
        (RECORD_FIELDS[:-1], "missing columns"),
        ((*RECORD_FIELDS, "note"), "unexpected columns"),
        ((*RECORD_FIELDS, "LEI"), "duplicate columns"),
    ],
)
def test_rejects_schema_mismatch(spark, tmp_path, fields, message):
    write_csv(tmp_path / "raw" / "hmda_2024_TX.csv", [make_raw_row()], fields)
    with pytest.raises(InvalidInputError, match=f"hmda_2024_TX.csv has {message}"):
        ingest_folder(spark, tmp_path / "raw", tmp_path / "out")


def test_ingest_folder_parses_and_counts_rows_once(spark, tmp_path, whole_paths):
    write_csv(
        tmp_path / "raw" / "hmda_2024_TX.csv",
        [make_raw_row(), make_raw_row(), make_raw_row(lei="")],
    )
    write_csv(tmp_path / "raw" / "hmda_2025_TX.csv", [])
    with recorded_plans(spark) as plans:
        release = ingest_folder(spark, tmp_path / "raw", tmp_path / "out")

    assert "Scan csv" not in find_write_plan(plans, "files")
    assert find_scan_plans(plans, "rows") == [
        find_write_plan(plans, job.ROW_COUNTS_TABLE)
    ]
    row_counts = release.read(job.ROW_COUNTS_TABLE)
    assert collect_tuples(row_counts, "tally", "rejection_reason") == [
        (1, "missing_lei"),
        (2, None),
    ]
    assert collect_tuples(release.read("files"), "status") == [("loaded",)] * 2


def test_accepts_configured_state_matching_null_marker(spark, tmp_path):
    write_csv(tmp_path / "raw" / "hmda_2024_NA.csv", [make_raw_row(state_code="NA")])
    release = ingest_folder(spark, tmp_path / "raw", tmp_path / "out", states=["NA"])
    assert collect_tuples(read_valid_records(release), "state_code") == [(None,)]


def test_ingest_folder_rejects_line_with_extra_fields(spark, tmp_path):
    path = Path(write_csv(tmp_path / "raw" / "hmda_2024_TX.csv", [make_raw_row()]))
    path.write_text(f"{path.read_text().rstrip()},9\n")
    with pytest.raises(InvalidInputError, match="hmda_2024_TX.csv has a line .*,9$"):
        ingest_folder(spark, path.parent, tmp_path / "out")
    assert Release.latest(spark, tmp_path / "out") is None


def test_rerun_replaces_outputs_only_on_success(spark, tmp_path, monkeypatch):
    extract = tmp_path / "raw" / "hmda_2024_TX.csv"
    output = tmp_path / "out"
    write_csv(extract, [make_raw_row()])
    ingest_folder(spark, extract.parent, output)
    write_csv(extract, [make_raw_row()] * 3)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(job, "render_report", lambda lines: 1 / 0)
        ingest_folder(spark, extract.parent, output)
    assert read_valid_records(Release.open(spark, output)).count() == 1
    assert read_valid_records(ingest_folder(spark, extract.parent, output)).count() == 3


def test_row_ids_preserve_file_and_line_order_across_splits(spark, tmp_path):
    for year in (2023, 2024):
        rows = [
            make_raw_row(activity_year=year, income=1000 * year + line)
            for line in range(300)
        ]
        write_csv(tmp_path / "raw" / f"hmda_{year}_TX.csv", rows)
    settings = {
        "spark.sql.files.maxPartitionBytes": "9000",
        "spark.sql.files.openCostInBytes": "1",
    }
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        release = ingest_folder(spark, tmp_path / "raw", tmp_path / "out")
    finally:
        for name in settings:
            spark.conf.unset(name)
    ids, incomes = zip(
        *collect_tuples(read_valid_records(release), "record_id", "income")
    )
    assert len(set(ids)) == 600
    assert list(incomes) == sorted(incomes)


def test_ingest_file_accepts_arbitrary_name_and_partial_schema(spark, tmp_path):
    rows = [make_raw_row(note="two\nlines"), make_raw_row(activity_year="", lei="<NA>")]
    path = write_csv(
        tmp_path / "export [final] (2).csv", rows, ["activity_year", "lei", "note"]
    )
    release = ingest_file(spark, path, tmp_path / "out", multiline=True)
    assert collect_tuples(read_valid_records(release), "activity_year", "note") == [
        (2024, "two\nlines")
    ]
    assert collect_tuples(rejected_rows(release), "rejection_reason") == [
        ("missing_activity_year;missing_lei",)
    ]
    report = Path(release.path(job.REPORT_FILE)).read_text()
    assert "  export [final] (2).csv: total=2, valid=1, rejected=1\n" in report
    assert report.endswith("Counts by year:\n\nCounts by state:\n")


@pytest.mark.parametrize(
    ("name", "message"),
    [("hmda_2024_WA.csv", "unsupported"), ("hmda_2024_CA.csv", "mislabelled")],
)
def test_ingest_file_rejects_unsupported_or_mislabelled_file(
    spark, tmp_path, name, message
):
    with pytest.raises(InvalidInputError, match=f"{name} is {message}"):
        ingest_file(
            spark, write_csv(tmp_path / name, [make_raw_row()]), tmp_path / "out"
        )
    assert Release.latest(spark, tmp_path / "out") is None


def test_pads_missing_fields_in_compressed_file(spark, tmp_path):
    csv_text = 'activity_year,lei,note\n2024,A,x\n2024,"B, ""b"", b"\n2024\n'
    (tmp_path / "short.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    release = ingest_file(spark, tmp_path / "short.csv.gz", tmp_path / "out")
    assert collect_tuples(read_valid_records(release), "lei", "note") == [
        ("A", "x"),
        ('B, "b", b', None),
    ]
    assert collect_tuples(rejected_rows(release), "rejection_reason") == [
        ("missing_lei",)
    ]


def test_validates_file_names_and_rows_against_configured_years_and_states(
    spark, tmp_path
):
    rows = [
        make_raw_row(activity_year="2026", state_code=state) for state in ("WA", "TX")
    ]
    path = write_csv(tmp_path / "raw" / "hmda_2026_multi_state.csv", rows)
    output = tmp_path / "out"
    with pytest.raises(InvalidInputError, match=r"outside the years \(2025,\)"):
        ingest_folder(spark, tmp_path / "raw", output, years=[2025])
    with pytest.raises(InvalidInputError, match=r"state \[TX\], no rows of OR$"):
        ingest_folder(
            spark, tmp_path / "raw", output, years=[2026], states=["WA", "OR"]
        )
    with pytest.raises(InvalidInputError, match="two letters"):
        ingest_file(spark, path, output, states=["Texas"])
    release = ingest_file(spark, path, output, years=[2026], states=["wa", "TX"])
    assert read_valid_records(release).count() == 2


@pytest.mark.parametrize("line", ["2024,B,", "2024,B,9"])
def test_ingest_file_rejects_line_with_extra_fields(spark, tmp_path, line):
    (tmp_path / "ragged.csv").write_text(f"activity_year,lei\n2024,A\n{line}\n")
    with pytest.raises(InvalidInputError, match=f"ragged.csv has a line .*: {line}$"):
        ingest_file(spark, tmp_path / "ragged.csv", tmp_path / "out")
    assert Release.latest(spark, tmp_path / "out") is None


def test_loads_header_only_file(spark, tmp_path):
    release = ingest_file(
        spark, write_csv(tmp_path / "hmda_2024_TX.csv", []), tmp_path / "out"
    )
    assert read_valid_records(release).isEmpty()
    assert (
        "Total rows processed: 0\n" in Path(release.path(job.REPORT_FILE)).read_text()
    )


def test_csv_and_landed_table_ingest_match_for_sample_delivery(
    spark, sample_tables, tmp_path
):
    rows = sorted(
        read_table_rows(sample_tables, "extract_rows"), key=lambda row: row["row_id"]
    )
    for file in read_table_rows(sample_tables, "extract_files"):
        if file["folder"] == "main":
            file_rows = [row for row in rows if row["file_id"] == file["file_id"]]
            write_csv(
                tmp_path / "raw" / file["file_name"],
                file_rows,
                header=file["header_line"].split(","),
            )
    delivery = read_landed_delivery(spark, sample_tables, "main")
    releases = [
        ingest_folder(spark, tmp_path / "raw", tmp_path / "from csv"),
        job.ingest_run(delivery, job.audit_folders(delivery), tmp_path / "from tables"),
    ]
    assert_same_table(
        *(r.read("rows").drop("row_id", "file_id").toArrow() for r in releases)
    )
    assert (
        len({Path(release.path(job.REPORT_FILE)).read_text() for release in releases})
        == 1
    )


def test_ingest_runs_writes_only_accepted_runs(spark, awkward_tables, tmp_path):
    delivery = read_landed_delivery(spark, awkward_tables)
    release = job.ingest_runs(delivery, job.audit_folders(delivery), tmp_path)
    written_df = release.read("rows").join(release.read("files"), "file_id")
    assert collect_tuples(written_df.select("folder", "status").distinct()) == [
        ("main", "loaded")
    ]
    (report,) = Path(release.path("reports")).glob("*/part-*")
    main_delivery = read_landed_delivery(spark, awkward_tables, "main")
    main_release = job.ingest_run(
        main_delivery, job.audit_folders(main_delivery), tmp_path / "alone"
    )
    assert report.parent.name == "run_id=10"
    assert report.read_text() == Path(main_release.path(job.REPORT_FILE)).read_text()


def test_partitions_rows_by_validity_without_sort(spark, tmp_path, default_writers):
    rows = [make_raw_row(income=line, lei="" if line % 2 else LEI) for line in range(6)]
    with recorded_plans(spark) as plans:
        release = ingest_file(
            spark, write_csv(tmp_path / "export.csv", rows), tmp_path / "out"
        )
    assert "Sort" not in find_write_plan(plans, "rows")
    assert collect_tuples(read_valid_records(release), "income") == [(0,), (2,), (4,)]
    assert collect_tuples(rejected_rows(release), "income") == [(1,), (3,), (5,)]


def test_writes_one_report_file_per_run_when_runs_exceed_open_file_limit(
    spark, tmp_path, default_writers
):
    run_ids = range(1, 8)
    tables = write_tables(
        tmp_path / "landed",
        extract_files=[
            {"file_id": n, "folder": "drop", "file_name": f"{n}.csv"} for n in run_ids
        ],
        extract_rows=[make_raw_row(row_id=n, file_id=n) for n in run_ids],
    )
    spark.conf.set(OPEN_FILES_SETTING, 2)
    delivery = read_landed_delivery(spark, tables)
    release = job.ingest_runs(delivery, job.audit_files(delivery), tmp_path / "out")
    for run_id in run_ids:
        (report,) = Path(release.path(f"reports/run_id={run_id}")).glob("*.txt")
        text = report.read_text()
        assert text.startswith("HMDA ETL Validation Report\nTotal rows processed: 1\n")
        assert text.endswith(
            f"Counts by source file:\n  {run_id}.csv: total=1, valid=1, rejected=0\n"
            "\nCounts by year:\n\nCounts by state:\n"
        )
