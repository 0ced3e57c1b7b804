"""Tests for the legacy CSV ingest and code lookups. All lookup entries are synthetic."""

from pathlib import Path

import pytest

from lienhouse.plain_sql import plain_sql
from lienhouse.plans.ingest.job import read_valid_records, rejected_rows
from lienhouse.plans.legacy import decode
from lienhouse.plans.legacy.job import SUMMARY_FILE, ingest_legacy_file
from lienhouse.plans.legacy.queries import code_lookup_decode
from lienhouse.schema import RECORD_FIELDS
from tests.support import (
    assert_same_table,
    frame,
    make_raw_row,
    make_record,
    recorded_plans,
    run_sql,
    collect_tuples,
    write_csv,
    find_write_plan,
)


@pytest.fixture
def code_lists(tmp_path) -> Path:
    folder = tmp_path / "lists"
    folder.mkdir()
    (folder / "loan_type.csv").write_text(
        "note,description,code\nx, Conventional , 1\ny,Later,1\n"
    )
    (folder / "race.csv").write_text("id,text\n5,White\n")
    return folder


def test_casts_decodes_validates_and_summarizes_rows(
    spark, tmp_path, code_lists, caplog
):
    rows = [
        make_raw_row(
            applicant_race_1=" 5", applicant_age="25-34", aus_1="N/A", aus_2="NA"
        ),
        make_raw_row(loan_purpose="31", rate_spread="31", census_tract="NA"),
    ]
    header = [f" {field.upper().replace('_', ' - ')}" for field in RECORD_FIELDS]
    path = write_csv(tmp_path / "extract.csv", rows, header=header)

    release = ingest_legacy_file(spark, path, code_lists, tmp_path / "out")

    (record,) = read_valid_records(release).collect()
    assert (record.loan_type, record.loan_type_description) == (1, "Conventional")
    assert (record.applicant_race_1_description, record.lien_status_description) == (
        "White",
        None,
    )
    assert (record.applicant_age, record.aus_1, record.aus_2, record.aus_3) == (
        None,
        "N/A",
        None,
        "",
    )
    assert collect_tuples(rejected_rows(release), "rejection_reason") == [
        ("required_not_null; rate_spread; loan_purpose",)
    ]
    summary = Path(release.path(SUMMARY_FILE)).read_text().splitlines()
    assert summary[:3] == ["Total rows read: 2", "Valid rows: 1", "Rejected rows: 1"]
    assert {"Failed loan_purpose: 1", "Failed lei: 0"} < set(summary[3:])
    assert "No code list for action_taken" in caplog.text


def test_rejects_all_rows_when_loan_purpose_and_lien_status_are_missing(
    spark, tmp_path
):
    fields = ["activity_year", "lei", "census_tract", "loan_amount", "action_taken"]
    path = write_csv(tmp_path / "extract.csv", [make_raw_row()], fields)
    release = ingest_legacy_file(spark, path, tmp_path / "no lists", tmp_path / "out")
    assert collect_tuples(rejected_rows(release), "rejection_reason") == [
        ("loan_purpose; lien_status",)
    ]


def test_join_fallback_for_large_code_lists_matches_sql(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(decode, "MAX_INLINE_ENTRIES", 3)
    expected = run_sql(plain_sql(code_lookup_decode), awkward_tables)
    assert_same_table(code_lookup_decode(spark, awkward_tables).toArrow(), expected)


def test_decodes_codes_containing_commas(spark):
    entry = {
        "entry_id": 1,
        "lookup_name": "loan_type",
        "code": "1,2",
        "description": "Both",
    }
    records = frame(
        spark, "loan_applications", [make_record(1, loan_type="1,2"), make_record(2)]
    )
    decoded_df = decode.add_code_descriptions(
        records.select("record_id", "loan_type"),
        frame(spark, "code_lookups", [entry]),
        "record_id",
    )
    assert collect_tuples(decoded_df) == [(1, "1,2", "Both"), (2, "1", None)]


def test_writes_decoded_rows_without_sort(spark, tmp_path, code_lists, default_writers):
    rows = [
        make_raw_row(income=line, loan_purpose="31" if line % 2 else "1")
        for line in range(6)
    ]
    path = write_csv(tmp_path / "extract.csv", rows)
    with recorded_plans(spark) as plans:
        release = ingest_legacy_file(spark, path, code_lists, tmp_path / "out")
    assert "Sort" not in find_write_plan(plans, "rows")
    assert collect_tuples(read_valid_records(release), "income") == [(0,), (2,), (4,)]
    assert collect_tuples(rejected_rows(release), "income") == [(1,), (3,), (5,)]
