"""Tests that approximate aggregations stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from itertools import product

from lienhouse.domain import STATES
from lienhouse.operators.scopes import add_aggregate_keys
from lienhouse.plans.estimates import queries, reach, sketches
from lienhouse.plans.profiling.columns import PROFILE_MISSING_MARKERS
from lienhouse.schema import RECORD_FIELDS
from lienhouse.sources.tables import read_records
from tests.support import collect_dicts, read_table_rows


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_medians_are_within_one_percent_rank_error(spark, tables):
    groups = defaultdict(list)
    for row in collect_dicts(add_aggregate_keys(read_records(spark, tables))):
        year = row["application_year"]
        state = row["state_code"]
        purpose = row["loan_purpose"]
        keys = product(
            [(0, year), (4, 0)], [(0, state), (2, "ALL")], [(0, purpose), (1, "ALL")]
        )
        for grouping_bits, values in (zip(*key) for key in keys):
            groups[(sum(grouping_bits), *values)].append(row)
    estimates = queries.approx_median_cube(spark, tables).collect()
    assert {row[:4]: row.total_records for row in estimates} == {
        k: len(v) for k, v in groups.items()
    }
    for estimate, field in product(estimates, ["income", "loan_amount"]):
        values = sorted(
            row[field] for row in groups[estimate[:4]] if row[field] is not None
        )
        median = estimate[f"median_{field}"]
        count = len(values)
        if values:
            low = max(1, math.floor(0.49 * count))
            high = min(count, math.ceil(0.51 * count) + 1)
            assert values[low - 1] <= median <= values[high - 1]
        else:
            assert median is None


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    rows = read_table_rows(tables, "extract_rows")
    estimates = queries.approx_column_distincts(spark, tables).collect()
    assert sorted(row.column_name for row in estimates) == sorted(RECORD_FIELDS)
    for name, count, estimate in estimates:
        values = [
            row[name]
            for row in rows
            if row[name] not in (None, *PROFILE_MISSING_MARKERS)
        ]
        assert count == len(values)
        assert is_close(estimate, len(set(values))) if values else estimate == 0


def test_approx_market_reach_is_within_tolerance(spark, tables):
    rows_by_area = defaultdict(list)
    for row in collect_dicts(
        add_aggregate_keys(read_records(spark, tables)).filter("action_taken <> 6")
    ):
        state = row["state_code"]
        county = row["county_code"]
        for area in [
            ("county", state, county),
            ("state", state, None),
            ("national", None, None),
        ]:
            rows_by_area[area].append(row)
    estimates = queries.approx_market_reach(spark, tables).collect()
    assert {row[:3]: row.application_volume for row in estimates} == {
        k: len(v) for k, v in rows_by_area.items()
    }
    for estimate in estimates:
        rows = rows_by_area[estimate[:3]]
        assert is_close(estimate.lender_estimate, len({row["lei"] for row in rows}))
        assert is_close(
            estimate.tract_estimate, len({row["census_tract"] for row in rows} - {None})
        )


def assert_heavy_hitters(records, estimates) -> None:
    applications = collect_dicts(
        records.filter("action_taken <> 6").select("state_code", "lei")
    )
    volumes = Counter(
        tuple(row.values()) for row in applications if row["state_code"] in STATES
    )
    state_totals = Counter(row["state_code"] for row in applications)
    heavy_hitters = {
        key for key, volume in volumes.items() if volume >= 0.01 * state_totals[key[0]]
    }
    assert heavy_hitters <= {row[:2] for row in estimates}
    for state, lei, state_volume, estimate in estimates:
        assert state_volume == state_totals[state]
        assert (
            volumes[state, lei]
            >= 0.005 * state_volume
            >= abs(estimate - volumes[state, lei])
        )


def test_finds_heavy_hitter_lenders(spark, tables):
    estimates = queries.approx_heavy_lenders(spark, tables).collect()
    assert_heavy_hitters(read_records(spark, tables), estimates)


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    df = spark.range(200_000, numPartitions=7).selectExpr(
        "2023 + id % 3 AS application_year",
        "'TX' AS state_code",
        "'48001' AS county_code",
        "'1' AS loan_purpose",
        "string(IF(id % 100 < 30, id % 100, id + 100)) AS lei",
        "string(id % 50000) AS census_tract",
        "1 AS action_taken",
        "double(id) AS income",
        "double(id * id) AS loan_amount",
    )
    assert_heavy_hitters(df, sketches.find_heavy_hitter_lenders(df).collect())
    assert all(
        98_000 < row.median_income < 102_000
        for row in sketches.median_cube(df).collect()
    )
    for area in reach.market_reach(reach.publish_summaries(df, tmp_path)).collect():
        assert is_close(area.lender_estimate, 140_030)
        assert is_close(area.tract_estimate, 50_000)
