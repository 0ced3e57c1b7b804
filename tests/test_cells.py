"""Tests for raw value parsing and number formatting. The malformed values are synthetic."""

import hashlib
import sys

import pytest

from lienhouse.functions import cells, records, wording
from lienhouse.functions.sql import literal
from lienhouse.schema import PROFILE_FIELDS, RECORD_FIELDS, STAGED_FIELDS
from lienhouse.sources.tables import create_small_dataframe
from tests.support import frame, make_record, collect_tuples


def evaluate(spark, build_expr, inputs, sql_type="string") -> dict:
    df = create_small_dataframe(
        spark, [[value] for value in inputs], f"value {sql_type}"
    )
    return dict(df.selectExpr("value", build_expr("value")).collect())


def test_field_groups_have_expected_sizes():
    groups = (RECORD_FIELDS, STAGED_FIELDS, PROFILE_FIELDS)
    assert [len(set(group)) for group in groups] == [99, 98, 33]


def test_whitespace_matches_unicode_definition():
    whitespace = {
        char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    }
    assert set(cells.WHITESPACE) == whitespace - set("\x1c\x1d\x1e\x1f")


def test_parses_numbers(spark):
    valid = {
        "+85000": 85000,
        " 03 ": 3,
        ".5": 0.5,
        "5.": 5,
        "2.55E5": 255000,
        "-1e-2": -0.01,
    }
    invalid = [
        None,
        "",
        ".",
        "1d",
        "1f",
        "0x1p3",
        "1,200",
        "80%",
        "inf",
        "NaN",
        "1e999",
        "1\n",
        "\t1",
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert evaluate(spark, cells.number, expected) == expected


def test_parses_integers(spark):
    expected = {
        "2024.0": 2024,
        " +7 ": 7,
        "2.024e3": 2024,
        "-0": 0,
        "9007199254740993": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "1e19": None,
        "2024.5": None,
        "1d": None,
    }
    assert evaluate(spark, cells.whole_number, expected) == expected


def test_null_markers_are_matched_before_trimming(spark):
    non_markers = [" NA", "na", "exempt", "0", "N"]
    expected = {
        **dict.fromkeys(cells.NULL_MARKERS),
        **{text: text for text in non_markers},
    }
    assert evaluate(spark, cells.unless_missing, expected) == expected
    assert evaluate(spark, cells.cell_value, expected) == expected


def test_normalizes_whitespace_in_names(spark):
    expected = {
        " Oak \t\n Bank\N{NO-BREAK SPACE}": "Oak Bank",
        "\N{EM SPACE}": None,
        None: None,
    }
    assert evaluate(spark, cells.normal_name, expected) == expected


@pytest.mark.parametrize("text", ["it's", "back\\slash", "${spark.master}", "100%\n"])
def test_sql_literals_round_trip(spark, text):
    assert spark.sql(f"SELECT {literal(text)}").first()[0] == text


def test_profile_hash_ignores_padding_but_not_case_or_column_position(spark):
    variants = [
        {"applicant_age": "a"},
        {"applicant_age": "\N{NO-BREAK SPACE}a\t", "applicant_sex": ""},
        {"applicant_age": "A"},
        {"co_applicant_age": "a"},
        {"applicant_age": "é b"},
    ]
    df = frame(
        spark,
        "loan_applications",
        [make_record(n, **v) for n, v in enumerate(variants)],
    )
    payloads = (
        "|".join(variant.get(f, "").strip() for f in PROFILE_FIELDS)
        for variant in variants
    )
    expected = [hashlib.sha256(payload.encode()).hexdigest() for payload in payloads]
    assert collect_tuples(
        df.selectExpr("record_id", f"{records.profile_hash()} AS hash")
    ) == [*enumerate(expected)]
    assert len(set(expected)) == 4


def test_formats_counts_in_compact_notation(spark):
    expected = {
        0: "0",
        999: "999",
        1000: "1K",
        1250: "1.3K",
        10049: "10K",
        999949: "999.9K",
        999950: "1M",
        3 * 10**9: "3B",
    }
    assert evaluate(spark, wording.compact, expected, "bigint") == expected
