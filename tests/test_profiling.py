"""Tests for the CSV profiling jobs."""

from pathlib import Path

import pytest

from lienhouse.plans.profiling.jobs import (
    DICTIONARY_FILE,
    PROFILE_REPORT_FILE,
    document_file,
    profile_file,
)
from lienhouse.plans.profiling.keys import find_duplicate_records
from lienhouse.sources.releases import Release
from tests.support import frame, make_record, collect_tuples


@pytest.fixture
def extract(tmp_path) -> str:
    path = tmp_path / "extract.csv"
    path.write_text(
        "Loan-Type,interest_rate,a.b\n1,6.5,NA\n1.0,Exempt,\n1,NA,2.5\n1,NA,2.5\n"
    )
    return str(path)


def test_profile_reports_shape_rankings_keys_and_frequent_values(
    spark, tmp_path, extract
):
    profile = profile_file(spark, extract, tmp_path / "out")
    assert collect_tuples(
        profile, "missing_rank", "column_name", "missing_count", "distinct_count"
    ) == [
        (1, "a.b", 2, 1),
        (2, "interest_rate", 2, 2),
        (3, "loan_type", 0, 2),
    ]
    release = Release.open(spark, tmp_path / "out")
    report = Path(release.path(PROFILE_REPORT_FILE)).read_text()
    assert "4 rows, 3 columns" in report
    assert "| a.b | 2 | 50.00 |\n| interest_rate | 2 | 50.00 |" in report
    assert collect_tuples(release.read("candidate_keys")) == [
        ("all_fields", 4, 3, 1, 2, False)
    ]
    frequent_values = collect_tuples(
        release.read("frequent_values"), "field_value", "row_count"
    )
    assert frequent_values == [("1", 3), ("1.0", 1)]


def test_data_dictionary_is_markdown_in_column_order(spark, tmp_path, extract):
    document_file(spark, extract, tmp_path / "out")
    dictionary_path = Path(Release.open(spark, tmp_path / "out").path(DICTIONARY_FILE))
    assert dictionary_path.read_text().splitlines()[2:] == [
        "| loan_type | integer | integer (coded) | Field: loan_type |",
        "| interest_rate | string | numeric | Field: interest_rate |",
        "| a.b | numeric | string | Field: a.b |",
    ]


def test_concatenation_collisions_are_not_reported_as_duplicates(spark):
    pairs = [
        ("a", "b"),
        ("a", "b"),
        ("ab", ""),
        ("ab", None),
        (None, "ab"),
        ("ab", "null"),
    ]
    for delimiter in ',|\x00\x1f"':
        pairs += [(f"a{delimiter}", "b"), ("a", f"{delimiter}b")]
    pairs += [("ab", "\x00"), ("ab", "\x1e")]
    rows = [
        make_record(n, aus_1=first, aus_2=second)
        for n, (first, second) in enumerate(pairs)
    ]
    duplicates_df = find_duplicate_records(frame(spark, "loan_applications", rows))
    assert collect_tuples(
        duplicates_df, "first_record_id", "last_record_id", "copies"
    ) == [(0, 1, 2)]


def test_profile_rerun_replaces_all_previous_outputs(spark, tmp_path, extract):
    profile_file(spark, extract, tmp_path / "out")
    (tmp_path / "uncoded.csv").write_text("note\nx\n")
    profile_file(spark, tmp_path / "uncoded.csv", tmp_path / "out")
    assert Release.open(spark, tmp_path / "out").read("frequent_values").isEmpty()
