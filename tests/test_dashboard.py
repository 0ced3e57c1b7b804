"""Tests for the dashboard's aggregate refresh, reconciliation and response documents."""

import json
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product

import pytest

from lienhouse.errors import DataQualityError, InvalidInputError
from lienhouse.operators.scopes import add_aggregate_keys
from lienhouse.plain_sql import plain_sql
from lienhouse.plans.dashboard import queries
from lienhouse.plans.dashboard.aggregates import read_aggregates, refresh_aggregates
from lienhouse.plans.dashboard.answers import Dashboard, read_exports
from lienhouse.plans.dashboard.executive_export import export_executive
from lienhouse.plans.dashboard.geography_export import export_geography
from lienhouse.plans.dashboard.reconciliation import compare_with_expected, reconcile
from lienhouse.plans.dashboard.requests import PARAMETERS, validate_request
from lienhouse.plans.warehouse.counties import parse_gazetteer
from tests.support import (
    LEI,
    NOON,
    frame,
    make_record,
    run_sql,
    read_table_rows,
    collect_tuples,
)

# (county code, application count, denial count). Applications that are not denied are originated.
TEXAS = [("48001", 1500, 300), ("48003", 900, 270), ("48005", 600, 240)]


def expected_rows(query, tables) -> list[dict]:
    return run_sql(plain_sql(query), tables).to_pylist()


@pytest.fixture(scope="module")
def records(spark):
    cases = [
        (county, 3 if n < denials else 1)
        for county, total, denials in TEXAS
        for n in range(total)
    ]
    rows = [
        make_record(n, county_code=c, action_taken=action)
        for n, (c, action) in enumerate(cases)
    ]
    return frame(spark, "loan_applications", rows)


@pytest.fixture(scope="module")
def dashboard(spark, records, tmp_path_factory) -> Dashboard:
    lenders = frame(
        spark, "lenders", [{"lei_key": 1, "lei": LEI, "lender_name": "Oak Bank"}]
    )
    names = {"48001": "Ash County", "48003": "Elm County"}
    counties = [
        {"geoid": code, "usps": "TX", "county_name": name}
        for code, name in names.items()
    ]
    aggregates = refresh_aggregates(
        records, lenders, tmp_path_factory.mktemp("tables"), NOON
    )
    return Dashboard(
        aggregates, lenders, parse_gazetteer(frame(spark, "county_gazetteer", counties))
    )


def test_refresh_reports_stats_for_each_table(spark, tables):
    query_by_table = {
        "executive_metrics": queries.executive_cube,
        "county_volume": queries.county_volume_table,
        "lender_volume": queries.lender_volume_table,
        "geography_metrics": queries.geography_metrics_table,
    }
    table_stats = queries.web_aggregates_refresh_job(spark, tables).collect()
    assert len(table_stats) == 4
    for name, *counts, refreshed_at in table_stats:
        volumes = [
            row["application_volume"]
            for row in expected_rows(query_by_table[name], tables)
        ]
        assert counts == [len(volumes), volumes.count(0), sum(volumes), max(volumes)]
        assert refreshed_at is not None


def test_refresh_keeps_previous_tables_on_grain_violation(
    spark, records, dashboard, tmp_path
):
    refresh_aggregates(records.limit(1), dashboard.lenders, tmp_path)
    with pytest.raises(DataQualityError, match="lender_volume"):
        refresh_aggregates(
            records, dashboard.lenders.union(dashboard.lenders), tmp_path
        )
    assert collect_tuples(
        read_aggregates(spark, tmp_path).county_volume, "application_volume"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("fault", "mismatches"),
    [
        (
            lambda df: df.replace("48005", "48007"),
            [("county", "48005"), ("county", "48007")],
        ),
        (
            lambda df: df.replace(240, 241, "denials"),
            [("all", None), ("county", "48005"), ("lender", None), ("state", None)],
        ),
    ],
)
def test_reconciliation_detects_stale_aggregate(records, dashboard, fault, mismatches):
    result = reconcile(
        add_aggregate_keys(records), fault(dashboard.aggregates.geography_metrics)
    )
    assert (
        collect_tuples(result.filter("NOT matches"), "scope_kind", "county_code")
        == mismatches
    )


def test_compares_scope_with_expected_metrics(dashboard):
    expected = {
        "credit_decisions": 3000,
        "denial_rate": 0.2700001,
        "origination_rate": 0.5,
    }
    scope = {"application_year": 2024, "state_code": "TX"}
    results = compare_with_expected(
        dashboard.aggregates.geography_metrics, scope, expected
    )
    assert [(r.actual, r.matches) for r in results] == [
        (3000, True),
        (0.27, True),
        (0.73, False),
    ]


def test_executive_documents_include_all_panels(spark, tables):
    def group_by_scope(query, sort_column: str) -> dict:
        groups = defaultdict(list)
        for row in sorted(
            expected_rows(query, tables), key=lambda row: row[sort_column]
        ):
            groups[row["scope_year"], row["scope_state"], row["scope_purpose"]].append(
                row
            )
        return groups

    kpis = group_by_scope(queries.executive_kpis, "has_data")
    breakdowns = group_by_scope(queries.executive_breakdowns, "sort_order")
    outcomes = group_by_scope(queries.executive_outcome_distribution, "action_taken")
    lenders = group_by_scope(queries.executive_top_lenders, "volume_rank")
    counties = group_by_scope(queries.executive_top_counties, "volume_rank")

    exported = queries.executive_response_export(spark, tables).collect()

    assert sorted(row[:3] for row in exported) == sorted(kpis)
    for row in exported:
        scope, response = row[:3], json.loads(row.document)
        (expected_kpis,) = kpis[scope]
        assert response["hasData"] == row.has_data == expected_kpis["has_data"]
        assert response["context"]["totalHmdaRecords"] == expected_kpis["total_records"]
        kpi_names = ["application_volume", "origination_rate", "denial_rate"]
        kpi_names += ["average_originated_amount", "median_income"]
        actual_kpis = [kpi["value"] for kpi in response["kpis"].values()]
        assert actual_kpis == pytest.approx([expected_kpis[name] for name in kpi_names])
        codes = {
            kind: [b["code"] for b in breakdowns[scope] if b["breakdown"] == kind]
            for kind in ("year", "purpose", "state")
        }
        assert [str(item["year"]) for item in response["trend"]] == codes["year"]
        assert [item["code"] for item in response["loanPurposes"]] == codes["purpose"]
        assert [item["code"] for item in response["states"]] == codes["state"]
        assert [item["value"] for item in response["outcomes"]] == [
            outcome["record_count"] for outcome in outcomes[scope]
        ]
        assert [item["label"] for item in response["topLenders"]] == [
            lender["lender_label"] for lender in lenders[scope]
        ]
        assert [item["label"] for item in response["topCounties"]] == [
            county["county_label"] for county in counties[scope]
        ]


def test_geography_documents_cover_all_valid_requests(spark, tables):
    filters = ("scope_year", "scope_state", "scope_county", "scope_lei", "metric")
    valid_rows = [
        row
        for row in expected_rows(queries.request_validation, tables)
        if row["metric"]
    ]
    request_ids = {
        tuple(row[name] for name in filters): row["request_id"] for row in valid_rows
    }
    metrics = {
        row["request_id"]: row
        for row in expected_rows(queries.geography_scope_metrics, tables)
    }
    labels = {
        row["request_id"]: row
        for row in expected_rows(queries.geography_scope_labels, tables)
    }
    peers = defaultdict(list)
    for row in expected_rows(queries.geography_state_comparison, tables):
        scope_key = row["scope_year"] or None, None, row["scope_lei"]
        peers[scope_key].append((-row["application_volume"], row["state_fips"]))
    for row in expected_rows(queries.geography_county_comparison, tables):
        scope_key = row["scope_year"] or None, row["state_code"], row["scope_lei"]
        peers[scope_key].append((-row["application_volume"], row["county_code"]))

    exported = queries.geography_response_export(spark, tables).collect()

    assert len(exported) == len(request_ids)
    request_counts = Counter(tuple(row[name] for name in filters) for row in valid_rows)
    assert {row[:5]: row.request_count for row in exported} == request_counts
    for row in exported:
        request_id, response = request_ids[row[:5]], json.loads(row.document)
        assert tuple(response["filters"].values()) == row[:5]
        assert (
            response["metrics"]["applicationVolume"]
            == metrics[request_id]["application_volume"]
        )
        parent_metrics = response["parentMetrics"] or {}
        assert (
            parent_metrics.get("denialRate")
            == metrics[request_id]["parent_denial_rate"]
        )
        assert response["scope"]["name"] == labels[request_id]["scope_name"]
        lender = response["options"]["selectedLender"] or {}
        assert lender.get("label") == labels[request_id]["lender_label"]
        actual_peers = [
            (-item["applicationVolume"], item["code"]) for item in response["rows"]
        ]
        assert actual_peers == sorted(
            peers[row.scope_year, row.scope_state, row.scope_lei]
        )
        for observation, field in product(
            response["observations"], ["label", "detail"]
        ):
            assert "null" not in observation[field]


def observation_tuples(response: dict) -> list[tuple]:
    return [tuple(observation.values()) for observation in response["observations"]]


def test_state_level_observations(dashboard):
    response = dashboard.geography(state="tx", metric="denialRate")
    assert response["refreshedAt"] == "2025-03-01T12:00:00.000Z"
    assert observation_tuples(response) == [
        (
            "metric-leader",
            "Unmapped county (48005) has the highest denial rate",
            "40.0%, on 600 credit decisions.",
        ),
        (
            "volume-concentration",
            "The three largest areas hold 100.0%",
            "That is 3K of 3K applications.",
        ),
        (
            "decision-spread",
            "Denial rates lie 20.0 points apart",
            "Of the areas with the most decisions, Unmapped county (48005) is highest and "
            "Ash County lowest.",
        ),
    ]


def test_county_level_observations(dashboard):
    assert observation_tuples(
        dashboard.geography(year="2024", state="TX", county="48001", lender=LEI)
    ) == [
        (
            "selected-rank",
            "Ash County ranks #1",
            "Its application volume is 1.5K; 3 counties are compared.",
        ),
        (
            "selected-share",
            "50.0% of the volume in Texas",
            "Ash County has 1.5K applications.",
        ),
        (
            "selected-denial-gap",
            "Denial rate -7.0 points against Texas",
            "20.0% of credit decisions are denials here, and 27.0% in the whole state.",
        ),
    ]


def test_handles_individual_requests(dashboard):
    denial_rate = dashboard.executive(year="2024", state=" tx", purpose="all")["kpis"][
        "denialRate"
    ]
    assert denial_rate == {"value": 0.27, "numerator": 810, "denominator": 3000}
    empty_response = dashboard.executive(state="CA")
    assert (empty_response["hasData"], empty_response["trend"]) == (False, [])
    assert empty_response["kpis"]["denialRate"]["value"] is None
    unknown_lender = dashboard.geography(lender="Z" * 20)
    assert (unknown_lender["rows"], unknown_lender["refreshedAt"]) == (
        [],
        "2025-03-01T12:00:00.000Z",
    )
    assert dashboard.search("o_k") == [
        {"lei": LEI, "label": "Oak Bank", "applicationVolume": 3000}
    ]
    with pytest.raises(InvalidInputError, match="year,county"):
        dashboard.geography(year="2022", county="48001")


def test_single_request_validation_matches_batch_validation(tables):
    requests = {
        row["request_id"]: row for row in read_table_rows(tables, "dashboard_requests")
    }
    for expected in expected_rows(queries.request_validation, tables):
        request = requests[expected["request_id"]]
        args = request["endpoint"], {
            name: request[f"{name}_param"] for name in PARAMETERS
        }
        if expected["is_valid"]:
            scope = validate_request(*args)
            assert scope == {
                name: expected[name] and str(expected[name]) for name in scope
            }
        else:
            with pytest.raises(
                InvalidInputError, match=f": {expected['invalid_fields']}$"
            ):
                validate_request(*args)


def test_exported_scopes_are_looked_up_and_others_computed_without_writing(
    spark, dashboard, tmp_path, monkeypatch
):
    request_params = [
        {"endpoint": "executive", "year_param": "2024"},
        {"endpoint": "geography", "state_param": "tx", "county_param": "48003"},
        {"endpoint": "geography", "state_param": "TX", "county_param": "48999"},
        {"endpoint": "geography", "year_param": "1999"},
    ]
    request_rows = [
        {"request_id": n, **params} for n, params in enumerate(request_params)
    ]
    requests = frame(spark, "dashboard_requests", request_rows)
    aggregates = dashboard.aggregates
    lenders = dashboard.lenders
    export_executive(aggregates, lenders, tmp_path)
    requests_to_export = requests.filter("request_id < 2")
    export_geography(
        requests_to_export,
        aggregates.geography_metrics,
        dashboard.counties,
        lenders,
        tmp_path,
    )
    exports = read_exports(spark, tmp_path)

    monkeypatch.setattr(
        type(requests), "checkpoint", lambda _: pytest.fail("a file was written")
    )
    exports_only_dashboard = Dashboard(aggregates=None, lenders=None, exports=exports)
    assert exports_only_dashboard.executive(year="2024") == dashboard.executive(
        year="2024"
    )
    filters = {"state": "TX", "county": "48003"}
    assert exports_only_dashboard.geography(**filters) == dashboard.geography(**filters)
    assert collect_tuples(replace(dashboard, exports=exports).answer_all(requests)) == [
        (0, "executive", "ok", 3000, 3000, 3000, 0.73, 0.27, LEI),
        (1, "geography", "ok", 900, 900, 900, 0.7, 0.3, "48001"),
        (2, "geography", "empty", 0, 0, 0, None, None, "48001"),
        (3, "geography", "invalid", None, None, None, None, None, None),
    ]
