"""Exact maximum inner product search (MIPS) over integer vectors, with one KD-tree per shard.

Each query first searches one shard. Its kth score there is used as a lower bound to prune bounding
boxes in all other shards. Pruning is effective in low dimensions; in high dimensions the search
degrades to a blockwise scan. The result is exact either way.
"""

import heapq
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, floor, transform, when

from lienhouse.errors import InvalidInputError
from lienhouse.llm.tasks import map_cogroups
from lienhouse.llm.vectors import (
    as_matrix,
    deduplicate_vectors,
    rank_matches,
    filter_valid_vectors,
)
from lienhouse.session import checkpoint

# A task holds one shard of the vectors and one block of the queries at a time.
SHARD_ROWS = 8192
BLOCK_QUERIES = 8192
LEAF_ROWS = 256

_MATCH_DDL = "query_id bigint, vec_id bigint, score bigint"
_MIN_SCORE = -math.inf


class TopKMatches:
    """The running top `k` matches of each query, ordered by descending score, then ascending id.

    Empty slots hold the query's minimum score, so the last slot is always the pruning threshold.
    """

    def __init__(self, query_ids: np.ndarray, min_scores: np.ndarray, k: int):
        self.scores = min_scores[:, None].repeat(k, axis=1)
        self._ids = np.full(self.scores.shape, np.iinfo(np.int64).max)
        self._entered = np.zeros(len(min_scores), np.int64)
        self._query_ids = query_ids

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidate `scores` into the top k of each query in `rows`; `ids` must be sorted."""
        scores[self._query_ids[rows, None] == ids] = _MIN_SCORE
        while len(rows):
            best_idx = np.arange(len(rows)), scores.argmax(axis=1)
            score = scores[best_idx][:, None]
            vec_id = ids[best_idx[1], None]
            scores[best_idx] = _MIN_SCORE
            top_scores = self.scores[rows]
            ranks_higher = (top_scores > score) | (top_scores == score) & (
                self._ids[rows] < vec_id
            )
            accepted = ~ranks_higher[:, -1] & (score[:, 0] > _MIN_SCORE)
            rows = rows[accepted]
            scores = scores[accepted]
            ranks_higher = ranks_higher[accepted]
            for buffer, new in (
                (self.scores, score[accepted]),
                (self._ids, vec_id[accepted]),
            ):
                shifted = np.hstack(
                    [new, np.where(ranks_higher, new, buffer[rows])[:, :-1]]
                )
                buffer[rows] = np.where(ranks_higher, buffer[rows], shifted)
            self._entered[rows] += 1

    def table(self) -> pa.Table:
        """Return `(query_id, vec_id, score)` for all filled slots."""
        filled = np.nonzero(np.arange(self.scores.shape[1]) < self._entered[:, None])
        cols = (
            self._query_ids[filled[0]],
            self._ids[filled],
            self.scores[filled].astype(np.int64),
        )
        return pa.table(list(cols), ["query_id", "vec_id", "score"])


class KdTree:
    """A KD-tree with median splits on the widest dimension and a tight bounding box per node.

    Node 1 is the root, and node n has children 2n and 2n + 1.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int):
        depth = max(math.ceil(math.log2(len(ids) / max(leaf_rows, 2))), 0)
        self._boxes = np.zeros((2 << depth, 2 * points.shape[1]), points.dtype)
        self._leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.leaves_visited = 0

        stack = [(1, ids, points)]
        while stack:
            node, ids, points = stack.pop()
            box_max = points.max(axis=0)
            box_min = points.min(axis=0)
            self._boxes[node] = np.concatenate([box_max, box_min])
            if node >> depth:
                id_order = np.argsort(ids)
                self._leaves[node] = ids[id_order], points[id_order]
                continue
            mid = len(ids) // 2
            order = np.argpartition(points[:, np.argmax(box_max - box_min)], mid)
            for child, rows in enumerate((order[:mid], order[mid:]), 2 * node):
                stack.append((child, ids[rows], points[rows]))

    def search(self, queries: np.ndarray, top_k: TopKMatches) -> None:
        """Update `top_k` with each query's matches, using best-first branch and bound.

        Each query visits nodes in descending order of their bounding box's score upper bound. A
        node whose bound equals the kth score is still visited, since it may contain a smaller id.
        Queries advance in lockstep, so those at the same node share one matrix product.
        """
        box_weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        frontier = np.full((len(queries), len(self._boxes)), _MIN_SCORE, queries.dtype)
        frontier[:, 1] = box_weights @ self._boxes[1]
        active = np.arange(len(queries))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            upper_bounds = frontier[active, nodes]
            can_improve = (upper_bounds > _MIN_SCORE) & (
                upper_bounds >= top_k.scores[active, -1]
            )
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier[active, nodes] = _MIN_SCORE
            for node in np.unique(nodes).tolist():
                rows = active[nodes == node]
                if node in self._leaves:
                    ids, points = self._leaves[node]
                    top_k.offer(rows, ids, queries[rows] @ points.T)
                    self.leaves_visited += len(rows)
                else:
                    children = slice(2 * node, 2 * node + 2)
                    frontier[rows, children] = (
                        box_weights[rows] @ self._boxes[children].T
                    )


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Return valid `(vec_id, embedding)` rows, quantizing each component x to floor(scale * x)."""
    return filter_valid_vectors(vectors).withColumn(
        "embedding", transform("embedding", lambda x: floor(x.cast("double") * scale))
    )


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's exact top `k` inner products as `(query_id, rank, vec_id, score)`.

    Both inputs need `vec_id` and an integer `embedding` (see `quantize`); other columns are
    ignored. A query never matches its own id, and gets all candidates if there are fewer than `k`.
    Ties go to the smaller id. Arithmetic is exact; the job fails only if a result overflows int64.

    Rows with a null id, a null vector or a null component are dropped; zero vectors are kept.
    Duplicate ids keep the smallest vector. Short vectors are zero-padded. The result is empty if
    either input is empty.
    """
    if k < 1 or any(
        "int>" not in dict(df.dtypes)["embedding"] for df in (vectors, queries)
    ):
        raise InvalidInputError(
            "The exact search takes a positive k and integer vectors"
        )
    vectors, queries = (
        checkpoint(deduplicate_vectors(filter_valid_vectors(df)))
        for df in (vectors, queries)
    )
    (num_vectors, width), (num_queries, query_width) = (
        df.selectExpr("count(*)", "greatest(max(size(embedding)), 1)").first()
        for df in (vectors, queries)
    )
    num_shards = max(math.ceil(num_vectors / SHARD_ROWS), 1)
    search = partial(
        _search_shard, width=max(width, query_width), k=k, leaf_rows=LEAF_ROWS
    )

    def search_in_blocks(probes: DataFrame, queries_per_shard: float) -> DataFrame:
        num_blocks = max(math.ceil(queries_per_shard / BLOCK_QUERIES), 1)
        replicated_vectors = vectors.selectExpr(
            f"pmod(hash(vec_id), {num_shards}) AS shard",
            f"explode(sequence(0L, {num_blocks - 1})) AS block",
            "*",
        )
        probes = probes.withColumn(
            "block", expr(f"pmod(xxhash64(query_id), {num_blocks})")
        )
        return map_cogroups(
            replicated_vectors, probes, ["shard", "block"], search, _MATCH_DDL
        )

    initial_probes = queries.selectExpr(
        "vec_id AS query_id",
        "embedding AS query",
        f"pmod(hash(vec_id), {num_shards}) AS shard",
    )
    matches = search_in_blocks(
        initial_probes.withColumn("floor", expr("bigint(NULL)")),
        num_queries / num_shards,
    )
    if num_shards > 1:
        matches = checkpoint(matches)
        min_scores = matches.groupBy("query_id").agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        remaining_probes = initial_probes.join(min_scores, "query_id", "left").select(
            "query_id",
            "query",
            expr(
                f"explode(array_remove(sequence(0, {num_shards - 1}), shard)) AS shard"
            ),
            "floor",
        )
        matches = matches.union(search_in_blocks(remaining_probes, num_queries))
    return rank_matches(matches, k)


def _search_shard(
    shard: pa.Table, queries: pa.Table, width: int, k: int, leaf_rows: int
) -> pa.Table:
    points = as_matrix(shard["embedding"], width, np.int64)
    query_points = as_matrix(queries["query"], width, np.int64)
    # Doubles represent integers below 2^53 exactly, and multiply far faster than Python ints.
    dtype = (
        float
        if _max_abs_value(points) * _max_abs_value(query_points) * width < 2**53
        else object
    )
    min_scores = [
        _MIN_SCORE if score is None else score for score in queries["floor"].to_pylist()
    ]
    top_k = TopKMatches(queries["query_id"].to_numpy(), np.array(min_scores, dtype), k)
    if shard.num_rows and queries.num_rows:
        tree = KdTree(shard["vec_id"].to_numpy(), points.astype(dtype), leaf_rows)
        tree.search(query_points.astype(dtype), top_k)
    return top_k.table()


def _max_abs_value(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
