"""Compare exact and approximate vector search with brute-force pairwise scoring."""

from itertools import product

import numpy as np
import pytest

from lienhouse.errors import InvalidInputError
from lienhouse.llm import curve_search, kd_search, queries
from lienhouse.llm.curve_search import CurveIndex, approximate_top_k
from lienhouse.llm.hilbert import hilbert_keys
from lienhouse.llm.kd_search import TopKMatches, KdTree, exact_top_k, quantize
from lienhouse.sources.tables import create_small_dataframe
from tests.llm.support import with_columns
from tests.support import read_table_rows, collect_tuples

NAN, INF = float("nan"), float("inf")
INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [NAN, 1.0]),
    (93, [-INF, 1.0]),
    (None, [9.0, 9.0]),
]


def vectors(spark, rows, element_type="double"):
    df = create_small_dataframe(
        spark, list(rows), f"vec_id bigint, embedding array<{element_type}>"
    )
    return with_columns(df, ["score", "query_id", "shard", "curve", "_place"])


def brute_force_neighbours(points: dict[int, list], query_ids, k: int) -> list[tuple]:
    ids = np.array(list(points))
    matrix = np.array(list(points.values()))
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * points[query_id], axis=1)[:, -1]
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    return sorted(neighbours)


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of true neighbours retrieved with exactly the expected score."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    matches = [{(row[0], *row[2:]) for row in rows} for rows in (actual, expected)]
    return len(matches[0] & matches[1]) / len(expected)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)), np.uint16)
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)].astype(int)
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_approximate_search_meets_recall_target_on_sample_embeddings(
    spark, sample_tables
):
    points = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(sample_tables, "embeddings")
    }
    expected = brute_force_neighbours(points, [i for i in points if i % 20 == 0], 20)
    assert (
        recall(
            collect_tuples(queries.approximate_neighbours(spark, sample_tables)),
            expected,
        )
        >= 0.95
    )


def test_fit_window_stays_small_for_clustered_vectors_with_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(curve_search, "BLOCK_ROWS", 500)
    monkeypatch.setattr(curve_search, "TILE_QUERIES", 100)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(100, 24)).repeat(30, axis=0) + rng.normal(
        0, 0.05, (3000, 24)
    )
    matrix *= rng.uniform(0.98, 1, (3000, 1)) / np.linalg.norm(
        matrix, axis=1, keepdims=True
    )
    matrix[::3] = np.eye(24)[0]
    points = dict(enumerate(matrix.tolist()))
    vectors_df = vectors(spark, points.items())

    index = CurveIndex.build(vectors_df, vectors_df.filter("vec_id % 5 = 0"), curves=8)
    window = index.fit_window(k=5, recall=0.96, sample_size=150)
    assert window < 50
    assert (
        recall(
            collect_tuples(index.search(5, window)),
            brute_force_neighbours(points, range(0, 3000, 5), 5),
        )
        >= 0.9
    )


def test_approximate_search_returns_all_valid_candidates_when_fewer_than_k(spark):
    points = {
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [-2.0, 0.5],
        4: [1e150, 1.0],
        5: [3.0, 0.0],
    }
    edge_cases = [
        (5, [3.0]),
        (2, [1.0, 0.0]),
        (3, [7.0, 7.0]),
        (6, [0.0, -0.0]),
        (7, []),
    ]
    vectors_df = vectors(
        spark, [*list(points.items())[:4], *edge_cases, *INVALID_VECTORS]
    )
    assert collect_tuples(
        approximate_top_k(vectors_df, vectors_df, 20)
    ) == brute_force_neighbours(points, points, 20)
    assert approximate_top_k(vectors_df.limit(0), vectors_df, 20, curves=1).isEmpty()


def test_kd_tree_is_exact_and_prunes_most_leaves_in_low_dimensions():
    rng = np.random.default_rng(1)
    matrix = rng.integers(-40, 40, (4000, 3))
    tree = KdTree(np.arange(4000), matrix.astype(float), leaf_rows=16)

    def search(min_score: float) -> list[tuple]:
        top_k = TopKMatches(np.arange(50), np.full(50, min_score), 7)
        tree.search(matrix[:50].astype(float), top_k)
        return [tuple(match.values()) for match in top_k.table().to_pylist()]

    ranked = brute_force_neighbours(dict(enumerate(matrix.tolist())), range(50), 7)
    expected = [(query_id, vec_id, score) for query_id, _, vec_id, score in ranked]
    assert search(-INF) == expected
    assert tree.leaves_visited < 50 * 256 / 10

    visited_before = tree.leaves_visited
    assert search(1e6) == []
    assert tree.leaves_visited == visited_before

    min_score = expected[3][2]
    assert search(float(min_score)) == [
        match for match in expected if match[2] >= min_score
    ]


def test_sharded_search_is_exact_with_ties_and_duplicates(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(kd_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(kd_search, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(kd_search, "LEAF_ROWS", 3)
    matrix = np.random.default_rng(2).integers(-2, 3, (600, 4))
    matrix[::3] = [2, -1, 0, 2]
    points = dict(enumerate(matrix.tolist()))
    vectors_df = vectors(spark, points.items(), "int")
    neighbours_df = exact_top_k(vectors_df, vectors_df.filter("vec_id % 4 = 0"), 5)
    assert collect_tuples(neighbours_df) == brute_force_neighbours(
        points, range(0, 600, 4), 5
    )


def test_quantized_exact_search_floors_components_and_skips_invalid_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr(kd_search, "SHARD_ROWS", 2)
    rows = [
        (1, [0.5, -0.001]),
        (2, [0.0, 0.0]),
        (3, [1.0]),
        (3, [1.0]),
        (4, []),
        (5, [2e5, 1.0]),
    ]
    quantized_points = {
        1: [128, -1],
        2: [0, 0],
        3: [256, 0],
        4: [0, 0],
        5: [51_200_000, 256],
    }
    vectors_df = quantize(vectors(spark, [*rows, *INVALID_VECTORS]), 256)
    assert collect_tuples(
        exact_top_k(vectors_df, vectors_df, 5)
    ) == brute_force_neighbours(quantized_points, quantized_points, 5)
    assert exact_top_k(vectors_df.limit(0), vectors_df, 5).isEmpty()


def test_exact_search_preserves_integer_precision_and_rejects_floats(spark):
    bigint_df = vectors(
        spark, [(1, [2**61 + 1, 0]), (2, [1, 1]), (3, [0, -(2**61)])], "bigint"
    )
    assert collect_tuples(exact_top_k(bigint_df, bigint_df, 1)) == [
        (1, 1, 2, 2**61 + 1),
        (2, 1, 1, 2**61 + 1),
        (3, 1, 1, 0),
    ]
    with pytest.raises(InvalidInputError):
        exact_top_k(vectors(spark, [(1, [0.5])]), bigint_df, 1)
