"""Approximate maximum inner product search (MIPS) using shifted space-filling curves.

An extra dimension maps all vectors onto a sphere, reducing MIPS to nearest-neighbour search. The
projected vectors are ordered along several Hilbert curves with a range-partitioned sort in Spark.
A query's candidates are the rows within a window around its key on each curve; they are scored on
the original vectors and merged.

The window is tuned to the data: it is the smallest that reaches the target recall on a bounded
sample of queries. Clustered vectors need only narrow windows. Unstructured vectors need wide ones,
in which case the search costs as much as an exact one.

See Liao, Lopez and Leutenegger, "High Dimensional Similarity Search with Space Filling Curves"
(2001).
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from lienhouse.errors import InvalidInputError
from lienhouse.llm.hilbert import Curve
from lienhouse.llm.ordering import with_prefix_sum
from lienhouse.llm.tasks import Batches, map_batches, map_cogroups
from lienhouse.llm.vectors import (
    as_matrix,
    deduplicate_vectors,
    rank_matches,
    filter_valid_vectors,
)
from lienhouse.operators.joins import lookup_join
from lienhouse.session import checkpoint

# A task holds one block of a curve's rows and one tile of its queries at a time.
BLOCK_ROWS = 8192
TILE_QUERIES = 8192

_QUERY_BATCH_SIZE = 64
_MATCH_DDL = "query_id bigint, vec_id bigint, score double"
_MATCH_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class CurveIndex:
    """An index of vectors and queries by their `position` on each curve.

    A row's position is the number of indexed vectors before it. For equal keys, queries sort first
    and vectors follow in id order, so a query with many duplicates matches the smallest ids.
    """

    vectors: DataFrame
    queries: DataFrame
    positions: DataFrame
    size: int
    width: int

    @classmethod
    def build(
        cls, vectors: DataFrame, queries: DataFrame, curves: int = 16, seed: int = 0
    ) -> "CurveIndex":
        """Build the index by sorting all valid vectors and queries along `curves` curves."""
        is_nonzero = "exists(embedding, x -> x <> 0)"
        vectors, queries = (
            checkpoint(deduplicate_vectors(filter_valid_vectors(df).filter(is_nonzero)))
            for df in (vectors, queries)
        )
        combined = vectors.selectExpr("*", "1 AS indexed").union(
            queries.selectExpr("*", "0")
        )
        squared_norm = "aggregate(embedding, 0D, (total, x) -> total + double(x) * x)"
        num_vectors, width, radius = combined.selectExpr(
            "coalesce(sum(indexed), 0)",
            "coalesce(max(size(embedding)), 1)",
            f"coalesce(sqrt(max({squared_norm}) FILTER (WHERE indexed = 1)), 1)",
        ).first()

        rng = np.random.default_rng(seed)
        hilbert_curves = [Curve.random(width + 1, rng) for _ in range(curves)]
        keys = map_batches(
            combined,
            partial(
                _compute_curve_keys, curves=hilbert_curves, width=width, radius=radius
            ),
            "curve int, key binary, indexed int, vec_id bigint",
        )
        sorted_keys, _ = with_prefix_sum(keys, keys.columns, "indexed", "before")
        positions = sorted_keys.selectExpr(
            "curve", "indexed", "vec_id", f"before - curve * {num_vectors}L AS position"
        )
        return cls(vectors, queries, checkpoint(positions), num_vectors, width)

    def fit_window(self, k: int, recall: float, sample_size: int) -> int:
        """Return the window half-width, in rows, that reaches `recall` at `k` on a query sample."""
        sample = (
            self.queries.orderBy(xxhash64("vec_id"), "vec_id")
            .limit(sample_size)
            .toArrow()
        )
        scan = partial(_scan_all, queries=sample, width=self.width, k=k)
        ground_truth = checkpoint(
            rank_matches(map_batches(self.vectors, scan, _MATCH_DDL), k)
        )
        query_positions = (
            self.positions.filter("indexed = 0")
            .selectExpr("vec_id AS query_id", "curve", "position AS origin")
            .join(broadcast(ground_truth), "query_id")
        )
        min_windows = (
            self.positions.filter("indexed = 1")
            .join(broadcast(query_positions), ["vec_id", "curve"])
            .groupBy("query_id", "vec_id")
            .agg(
                expr("min(greatest(position + 1 - origin, origin - position)) AS rows")
            )
        )
        windows = sorted(row.rows for row in min_windows.collect())
        return max(
            windows[math.ceil(recall * len(windows)) - 1] if windows else 0, k + 1
        )

    def search(self, k: int, window: int) -> DataFrame:
        """Return each query's top `k` matches within `window` rows on either side on any curve."""
        group_keys = ["curve", "block", "tile"]
        probes = checkpoint(
            self.positions.filter("indexed = 0")
            .selectExpr(
                "curve",
                "vec_id",
                f"greatest(position - {window}, 0) AS low",
                f"least(position + {window}, {self.size}) AS high",
            )
            .withColumn(
                "block",
                expr(
                    f"explode(sequence(low DIV {BLOCK_ROWS}, (high - 1) DIV {BLOCK_ROWS}))"
                ),
            )
        )
        tile_count = expr(f"ceil(count(*) / {TILE_QUERIES}) AS tiles")
        tiles_per_block = checkpoint(probes.groupBy("curve", "block").agg(tile_count))
        tiled_queries = (
            lookup_join(probes, tiles_per_block, ["curve", "block"], salt_by=["vec_id"])
            .join(self.queries, "vec_id")
            .withColumn("tile", expr("pmod(xxhash64(vec_id), tiles)"))
            .select(*group_keys, "low", "high", "vec_id", "embedding")
        )
        candidates = (
            self.positions.filter("indexed = 1")
            .withColumn("block", expr(f"position DIV {BLOCK_ROWS}"))
            .join(tiles_per_block, ["curve", "block"])
            .join(self.vectors, "vec_id")
            .withColumn("tile", expr("explode(sequence(0, tiles - 1))"))
            .select(*group_keys, "position", "vec_id", "embedding")
        )
        scan = partial(_scan_windows, width=self.width, k=k)
        matches = map_cogroups(candidates, tiled_queries, group_keys, scan, _MATCH_DDL)
        distinct_matches = matches.repartition("query_id").dropDuplicates(
            ["query_id", "vec_id"]
        )
        return rank_matches(distinct_matches, k)


def approximate_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    curves: int = 16,
    recall: float = 0.96,
    sample_size: int = 256,
) -> DataFrame:
    """Return each query's approximate top `k` inner products as `(query_id, rank, vec_id, score)`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Every vector is indexed,
    and up to `sample_size` queries are searched exactly to tune the window for `recall`. A query
    never matches its own id, and gets all candidates if there are fewer than `k`. Scores are exact
    in double precision, and ties go to the smaller id.

    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or
    non-finite component. Duplicate ids keep the smallest vector. Short vectors are zero-padded.
    The result is empty if either input is empty.
    """
    if min(k, curves, sample_size) < 1 or not 0 < recall <= 1:
        raise InvalidInputError(
            "k, curves and sample_size must be positive, and recall in (0, 1]"
        )
    index = CurveIndex.build(vectors, queries, curves)
    return index.search(k, index.fit_window(k, recall, sample_size))


def _compute_curve_keys(
    batches: Batches, curves: list[Curve], width: int, radius: float
) -> Batches:
    for batch in batches:
        points = as_matrix(batch["embedding"], width, np.float64)
        scales = np.where(
            batch["indexed"].to_numpy(), radius, np.linalg.norm(points, axis=1)
        )
        points /= np.maximum(scales, np.finfo(float).tiny)[:, None]
        extra_dim = np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))
        # Snap to zero so rounding errors in unit norms don't separate a query from its duplicates.
        extra_dim[extra_dim < 1e-3] = 0
        unit_vectors = np.column_stack([points, extra_dim])
        for curve_id, curve in enumerate(curves):
            keys = curve.keys(unit_vectors)
            key_array = pa.Array.from_buffers(
                pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
            )
            yield pa.record_batch(
                {
                    "curve": np.full(len(keys), curve_id, np.int32),
                    "key": key_array.cast(pa.binary()),
                    "indexed": batch["indexed"],
                    "vec_id": batch["vec_id"],
                }
            )


class _Rows(NamedTuple):
    """An in-memory batch of vectors with their ids and L2 norms."""

    ids: np.ndarray
    points: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, width: int) -> "_Rows":
        points = as_matrix(rows["embedding"], width, np.float64)
        return cls(rows["vec_id"].to_numpy(), points, np.linalg.norm(points, axis=1))

    def part(self, rows: slice) -> "_Rows":
        return _Rows(*(column[rows] for column in self))


def _scan_all(batches: Batches, queries: pa.Table, width: int, k: int) -> Batches:
    query_rows = _Rows.of(queries, width)
    for batch in batches:
        candidates = _Rows.of(batch, width)
        for query_slice in _query_batch_slices(len(queries)):
            yield _top_k_matches(query_rows.part(query_slice), candidates, True, k)


def _scan_windows(block: pa.Table, queries: pa.Table, width: int, k: int) -> pa.Table:
    block, queries = block.sort_by("position"), queries.sort_by("low")
    candidates = _Rows.of(block, width)
    query_rows = _Rows.of(queries, width)
    low, high = (
        np.searchsorted(block["position"].to_numpy(), queries[bound].to_numpy())
        for bound in ("low", "high")
    )
    matches = []
    for query_slice in _query_batch_slices(len(queries)):
        span = slice(low[query_slice].min(), high[query_slice].max())
        row_idx = np.arange(span.start, span.stop)
        mask = (low[query_slice, None] <= row_idx) & (row_idx < high[query_slice, None])
        matches.append(
            _top_k_matches(query_rows.part(query_slice), candidates.part(span), mask, k)
        )
    return pa.Table.from_batches(matches, _MATCH_ARROW_SCHEMA)


def _query_batch_slices(queries: int) -> list[slice]:
    return [
        slice(i, i + _QUERY_BATCH_SIZE) for i in range(0, queries, _QUERY_BATCH_SIZE)
    ]


def _top_k_matches(
    queries: _Rows, rows: _Rows, mask: np.ndarray | bool, k: int
) -> pa.RecordBatch:
    """Return each query's top `k` matches among the rows selected by `mask`.

    A matrix product shortlists the rows that reach the kth score, within rounding error. These are
    rescored in a fixed summation order, so identical vectors get identical scores in every task.
    """
    mask = mask & (queries.ids[:, None] != rows.ids)
    if len(rows.ids) > k:
        approx_scores = queries.points @ rows.points.T
        np.putmask(approx_scores, ~mask, -np.inf)
        tol = (
            4
            * rows.points.shape[1]
            * np.finfo(float).eps
            * queries.lengths
            * rows.lengths.max()
        )
        mask &= ~(
            approx_scores
            < (np.partition(approx_scores, -k, axis=1)[:, -k] - tol)[:, None]
        )
    query_idx, row_idx = np.divmod(np.flatnonzero(mask), len(rows.ids))
    scores = np.zeros(len(query_idx))
    for query_component, row_component in zip(
        queries.points.T, rows.points.T, strict=True
    ):
        scores += query_component[query_idx] * row_component[row_idx]
    order = np.lexsort((rows.ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    columns = [queries.ids[query_idx[top_k]], rows.ids[row_idx[top_k]], scores[top_k]]
    return pa.record_batch(columns, _MATCH_ARROW_SCHEMA)
