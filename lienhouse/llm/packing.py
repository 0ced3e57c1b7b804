"""Pack documents into as few fixed-length training sequences as possible.

The planner (`length_patterns`) only receives a histogram of chunk lengths. Its layouts become a
small slot table, which is joined to the chunks on length and rank.
"""

from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    struct,
    when,
)

from lienhouse.errors import InvalidInputError
from lienhouse.llm.length_patterns import PackingLayout, plan_layouts
from lienhouse.llm.text_encoders import ID_BYTES
from lienhouse.llm.tokens import token_ids
from lienhouse.operators.numbering import number_rows
from lienhouse.session import store
from lienhouse.sources.tables import create_small_dataframe

_SLOT_DDL = (
    "slot_length bigint, first_rank bigint, pieces bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint"
)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, sequence_length: int, end_id: int
) -> DataFrame:
    """Tokenize `(doc_id, text)` rows into `(doc_id, piece, start, length, ids)` chunks.

    `end_id` is appended to every document, so null or empty text yields a one-token chunk. Only
    documents longer than `sequence_length` are split, into full chunks plus any remainder. Rows
    with the same `doc_id` are chunked independently, and rows with a null `doc_id` are dropped.
    Other columns are ignored.
    """
    if sequence_length < 1:
        raise InvalidInputError("A sequence must hold at least one token")
    chunk_bytes = sequence_length * ID_BYTES
    last_chunk_expr = f"int((length(whole) - 1) DIV {chunk_bytes})"
    return (
        documents.filter("doc_id IS NOT NULL")
        .select("doc_id", token_ids("text", tokenizer_path, end_id).alias("whole"))
        .withColumn("piece", expr(f"explode(sequence(0, {last_chunk_expr}))"))
        .withColumn(
            "ids", expr(f"substring(whole, piece * {chunk_bytes} + 1, {chunk_bytes})")
        )
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {sequence_length}L AS start",
            f"length(ids) DIV {ID_BYTES} AS length",
            "ids",
        )
    )


def pack_chunks(chunks: DataFrame, sequence_length: int) -> DataFrame:
    """Assign each `(doc_id, piece, length)` row a `sequence_id` and an `offset` in that sequence.

    Sequences are numbered from zero and filled contiguously from offset zero. Chunks of equal
    length are assigned slots in `doc_id`, `piece` order; duplicate rows each get their own slot.
    Existing `sequence_id` and `offset` columns are replaced, and all others are preserved. Empty
    input gives an empty result. Raises `InvalidInputError` if any length is null or outside 1 to
    `sequence_length`.
    """
    input_df = chunks.drop("sequence_id", "offset")
    materialized = store(
        input_df.select(
            monotonically_increasing_id().alias("key"), struct("*").alias("row")
        ),
        "pieces",
    )
    chunk_lengths = materialized.select("key", "row.doc_id", "row.piece", "row.length")
    valid_length = when(col("length").between(1, sequence_length), col("length"))
    histogram = dict(chunk_lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise InvalidInputError(
            f"{histogram[None]} pieces are not 1 to {sequence_length} tokens long"
        )

    slots = _build_slots(plan_layouts(histogram, sequence_length), histogram)
    assignments = (
        number_rows(
            chunk_lengths, ["length", "doc_id", "piece", "key"], "rank", after=-1
        )
        .join(
            broadcast(create_small_dataframe(chunks.sparkSession, slots, _SLOT_DDL)),
            expr("length = slot_length AND rank - first_rank BETWEEN 0 AND pieces - 1"),
        )
        .selectExpr(
            "key",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    return materialized.join(assignments, "key").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return `(sequence_id, ids, pieces)` rows with each sequence's tokens and chunk positions."""
    sorted_chunks_expr = (
        "array_sort(collect_list(struct(offset, doc_id, piece, length, ids)))"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(expr(f"{sorted_chunks_expr} AS held"))
        .selectExpr(
            "sequence_id",
            "aggregate(held.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "transform(held, p -> struct(p.doc_id, p.piece, p.offset, p.length)) AS pieces",
        )
    )


def _build_slots(
    layouts: list[PackingLayout], histogram: dict[int, int]
) -> list[tuple[int, ...]]:
    """Build a `_SLOT_DDL` row per layout and chunk length; the sequence length bounds the count."""
    lengths = sorted(histogram)
    first_ranks = accumulate((histogram[length] for length in lengths), initial=0)
    next_rank = dict(zip(lengths, first_ranks, strict=False))
    slots, sequence_id = [], 0
    for layout in layouts:
        offset = 0
        for length, count in Counter(layout.lengths).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    count * layout.repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * layout.repeats
            offset += count * length
        sequence_id += layout.repeats
    return slots
