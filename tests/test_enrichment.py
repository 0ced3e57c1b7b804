"""Tests for the lender enrichment job using saved responses. All institutions are fictional."""

import json

import pytest

from lienhouse.plans.lenders.enrichment import (
    UNUSABLE_RESPONSES_TABLE,
    enrich_lenders,
    read_cache,
)
from lienhouse.plans.lenders.filers import (
    parse_institution_records,
    read_saved_responses,
)
from lienhouse.plans.warehouse.dimensions import LENDER
from lienhouse.sources.releases import Release
from lienhouse.sources.tables import create_small_dataframe
from tests.support import frame, collect_tuples

LENDER_NAMES = [
    ("AAA", 'Oak "New", Inc.'),
    ("BBB", None),
    ("CCC", None),
    ("DDD", None),
    ("aaa", None),
]


@pytest.fixture
def warehouse(spark, tmp_path) -> str:
    release = Release.draft(spark, tmp_path / "warehouse")
    lenders = [(key, lei) for key, (lei, _) in enumerate(LENDER_NAMES)]
    release.write(
        LENDER.table,
        create_small_dataframe(spark, lenders, "lei_key bigint, lei string"),
    )
    release.publish()
    return release.folder


@pytest.fixture
def responses(spark, tmp_path):
    institutions_by_file = {
        "filers_2025.json": [
            {"lei": " aaa", "name": 'Oak  "New", Inc.'},
            {"LEI": "AAA", "institutionName": 'Oak "New", Inc.'},
            {"lei": "BBB", "name": "Elm Bank"},
            {"lei": "BBB", "name": "ELM BANK"},
            {"lei": "CCC", "name": " "},
            {"lei": "ZZZ", "name": "Not Ours"},
        ],
        "filers_2024.json": [
            {"lei": "AAA", "name": "Oak Old"},
            {"lei": "CCC", "name": "Ash Old"},
        ],
    }
    responses_dir = tmp_path / "responses"
    responses_dir.mkdir()
    for filename, institutions in institutions_by_file.items():
        (responses_dir / filename).write_text(
            json.dumps({"institutions": institutions}, indent=1)
        )
    (responses_dir / "filers_2023.json").write_text('{"error": "try later"}')
    return read_saved_responses(spark, str(responses_dir))


def read_lender_names(spark, warehouse) -> list[tuple]:
    return collect_tuples(
        Release.open(spark, warehouse).read(LENDER.table), "lei", "lender_name"
    )


def test_dry_run_caches_and_reports_without_updating_warehouse(
    spark, tmp_path, warehouse, responses
):
    original_release = Release.open(spark, warehouse)
    result = enrich_lenders(spark, warehouse, tmp_path / "cache", responses)
    assert collect_tuples(result.choices, "lei", "source_year", "status") == [
        ("AAA", 2025, "matched"),
        ("BBB", 2025, "duplicate_name_conflict"),
        ("CCC", 2025, "blank_name"),
        ("DDD", None, "unmatched"),
    ]
    assert tuple(result.summary) == (4, 1, 3, 1, 1, 25.0)
    unusable_responses = Release.open(spark, tmp_path / "cache").read(
        UNUSABLE_RESPONSES_TABLE
    )
    assert collect_tuples(unusable_responses) == [
        ("filers_2023.json", 2023, "no institutions list")
    ]
    assert Release.open(spark, warehouse) == original_release


def test_update_from_cache_is_idempotent(spark, tmp_path, warehouse, responses):
    enrich_lenders(spark, warehouse, tmp_path / "cache", responses)
    for _ in range(2):
        enrich_lenders(spark, warehouse, tmp_path / "cache", apply=True)
        assert read_lender_names(spark, warehouse) == LENDER_NAMES


def test_year_order_determines_match_priority(spark, tmp_path, warehouse, responses):
    enrich_lenders(
        spark, warehouse, tmp_path / "cache", responses, apply=True, years=[2024, 2025]
    )
    assert read_lender_names(spark, warehouse)[:3] == [
        ("AAA", "Oak Old"),
        ("BBB", None),
        ("CCC", "Ash Old"),
    ]


def test_blank_values_in_csv_cache_are_read_as_null(spark, tmp_path):
    cache_path = tmp_path / "names.csv"
    cache_path.write_text('lei,lender_name,source_year,source,status\n abc ,"",,,\n')
    assert collect_tuples(read_cache(spark, str(cache_path)).drop("source")) == [
        ("ABC", None, None, "unknown")
    ]


def test_duplicate_json_key_uses_last_value_with_default_spark_config(spark):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    body = '{"x": 1, "x": 2, "institutions": [{"lei": "AAA", "name": "First", "name": "Last"}]}'
    df = frame(spark, "filer_responses", [{"response_id": 1, "body": body}])
    assert collect_tuples(parse_institution_records(df), "lei", "lender_name") == [
        ("AAA", "Last")
    ]
