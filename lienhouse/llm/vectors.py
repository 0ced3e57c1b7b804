"""Shared vector search helpers: validation, deduplication, matrix conversion and ranking."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lienhouse.operators.ranking import top_per_group


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `(vec_id, embedding)` for rows with a non-null ID and only finite vector elements."""
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    return df.selectExpr("CAST(vec_id AS BIGINT) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite}"
    )


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by `vec_id`, keeping the row whose embedding sorts first."""
    return top_per_group(vectors, ["vec_id"], "embedding", 1, "_place").drop("_place")


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding those shorter than `width`."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(pc.list_flatten(vectors))
    return matrix


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top `k` of the distinct `matches` by score; the smaller ID wins ties."""
    top_matches = top_per_group(matches, ["query_id"], "score DESC, vec_id", k, "rank")
    return top_matches.select("query_id", "rank", "vec_id", "score")
