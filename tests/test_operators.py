"""Tests that compare generic operators with brute-force results on small- and large-data plans."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id

from lienhouse.errors import InvalidInputError
from lienhouse.operators.assertions import assert_rows
from lienhouse.operators.components import connected_components
from lienhouse.operators.joins import measure_column_bytes, lookup_join
from lienhouse.operators.measures import MEASURES, roll_up, summarize
from lienhouse.operators.median import with_medians
from lienhouse.operators.numbering import number_by_id, number_rows
from lienhouse.sources.tables import read_records, create_small_dataframe
from tests.support import assert_same_table, collect_tuples


@pytest.fixture(params=["small", "large"], autouse=True)
def plan_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def test_weighted_medians_are_exact(spark):
    rng = random.Random(1)
    samplers = {
        "spread": lambda: rng.lognormvariate(0, 30) * rng.choice([-1, 1]),
        "one bucket": lambda: 100 + rng.random() / 1e6,
        "ties": lambda: float(rng.choice([-1, 0, -0.0, 2])),
        "two far clusters": lambda: rng.choice([1.0, 1e9]),
        "some missing": lambda: rng.choice([None, rng.random()]),
        None: lambda: None,
    }
    rows, values = [], defaultdict(list)
    for name, sampler in samplers.items():
        for size in (1, 2, 3, 4, 50, 51):
            for value in (sampler() for _ in range(size)):
                weight = 0 if value is None else rng.randint(1, 3)
                rows.append((name, size, value, weight))
                values[name, size] += [value] * weight
    df = create_small_dataframe(
        spark, rows, "name string, size int, value double, weight bigint"
    )
    groups = df.groupBy("name", "size").agg(count("*").alias("n"))
    result = with_medians(groups, df, ["name", "size"], {"m": ("value", "weight")})
    assert {(row.name, row.size): (row.n, row.m) for row in result.collect()} == {
        key: (key[1], statistics.median(group) if group else None)
        for key, group in values.items()
    }


def test_summarize_handles_empty_input(spark, awkward_tables):
    empty_df = read_records(spark, awkward_tables).filter("false")
    measures = ["total_records", "denial_rate", "total_income", "median_income"]
    assert collect_tuples(summarize(empty_df, [], measures)) == [(0, None, None, None)]


def test_roll_up_matches_direct_aggregation(spark, awkward_tables):
    records = read_records(spark, awkward_tables)
    rollup_df = roll_up(
        records, ["state_code", "lei"], lambda sums: sums, ["state_code"], MEASURES
    )
    assert_same_table(
        rollup_df.toArrow(), summarize(records, ["state_code"], MEASURES).toArrow()
    )


def test_rows_are_numbered_in_order(spark):
    words = [f"{random.Random(n).random():.6f}" for n in range(500)]
    df = create_small_dataframe(
        spark, [[word] for word in words], "word string"
    ).repartition(5)
    numbered_df = number_rows(df, [desc("word")], "n", after=10)
    assert collect_tuples(numbered_df, "n", "word") == [
        *enumerate(sorted(words, reverse=True), 11)
    ]
    assert number_rows(df.limit(0), ["word"], "n").isEmpty()


def test_ids_with_gaps_are_numbered_in_order(spark):
    ids = [
        -(2**63),
        2**63 - 1,
        *range(-130, 130),
        *random.Random(2).sample(range(130, 9000), 400),
    ]
    df = create_small_dataframe(
        spark, [[value] for value in ids], "id bigint"
    ).repartition(5)
    assert collect_tuples(number_by_id(df, df, "n"), "n", "id") == [
        *enumerate(sorted(ids), 1)
    ]


@pytest.mark.parametrize("ids", [[1, 2, 2], [1, None]])
def test_rejects_duplicate_or_null_ids(spark, ids):
    df = create_small_dataframe(spark, [[value] for value in ids], "id bigint")
    with pytest.raises(InvalidInputError, match="unique"):
        number_by_id(df, df, "n")


@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join_matches_left_join(spark, null_safe):
    keys = ["hot"] * 60 + [None] * 30 + ["rare", "absent"]
    df = create_small_dataframe(spark, [*enumerate(keys)], "id int, key string")
    lookup = {"hot": "H", None: "N", "rare": "R", "unused": "U"}
    lookup_df = create_small_dataframe(
        spark, [*lookup.items()], "key string, meaning string"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], salt_by=["id"], null_safe=null_safe)
    assert collect_tuples(joined_df, "id", "key", "meaning") == [
        (n, key, lookup.get(key) if key or null_safe else None)
        for n, key in enumerate(keys)
    ]


def test_lookup_join_distributes_skewed_key_across_partitions(spark):
    df = spark.range(800, numPartitions=8).selectExpr("id", "'hot' AS key")
    lookup_df = create_small_dataframe(spark, [("hot", 1)], "key string, meaning int")
    joined_df = lookup_join(df, lookup_df, ["key"], salt_by=["id"])
    partition_sizes = (
        joined_df.groupBy(spark_partition_id()).agg(F.sum("meaning")).collect()
    )
    assert max(size for _, size in partition_sizes) < 250


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, n) for n in range(1400, 1600)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_tuples(
            connected_components(create_small_dataframe(spark, edges, "a int, b int"))
        )
        == expected
    )


def test_failed_row_assertion_aborts_query(spark):
    assert assert_rows(spark.range(3), "id < 3", "too large").count() == 3
    with pytest.raises(SparkRuntimeException, match="too large"):
        assert_rows(spark.range(4), "id < 3", "too large").count()


def test_broadcast_size_includes_binary_and_nested_values(spark):
    long_text = "IF(id = 0, repeat('x', 10000), NULL)"
    df = spark.range(2).selectExpr(
        f"binary({long_text}) AS payload",
        f"array(array({long_text}), NULL) AS item",
        f"named_struct('a b', {long_text}) AS `dotted.name`",
        f"map(id, {long_text}) AS by_id",
    )
    sizes = measure_column_bytes(df)
    assert list(sizes) == df.columns
    assert all(10_000 < size < 10_500 for size in sizes.values())
    assert set(measure_column_bytes(df.limit(0)).values()) == {0}
