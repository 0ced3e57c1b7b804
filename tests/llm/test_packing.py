"""Test that sequence packing is valid, lossless and near-optimal in sequence count."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lienhouse.errors import InvalidInputError
from lienhouse.llm.length_patterns import (
    enumerate_packing_patterns,
    fit_pattern_counts,
    pack_residuals,
    plan_layouts,
    allocate_fitted_patterns,
)
from lienhouse.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from lienhouse.llm.queries import WORD_TOKENIZER
from lienhouse.llm.text_encoders import pack_ids
from lienhouse.llm.tokens import resolve_tokenizer_path
from lienhouse.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    prose,
    with_columns,
)
from tests.support import collect_tuples


def sequences(layouts) -> int:
    return sum(layout.repeats for layout in layouts)


def assert_gapless(packed_df, capacity: int) -> int:
    """Assert contiguous sequence IDs and offsets within capacity, and return the sequence count."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return len(lengths)


@settings(max_examples=150, deadline=None, database=None)
@given(data=st.data(), capacity=st.integers(1, 60) | st.sampled_from([513, 1025, 2048]))
def test_layouts_cover_any_histogram_exactly(data, capacity):
    counts = st.integers(1, 9) | st.integers(1, 10**11)
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), counts, max_size=12)
    )
    allocated = Counter()
    for padding, lengths, repeats in plan_layouts(histogram, capacity):
        assert repeats > 0 and 0 <= padding == capacity - sum(lengths) < capacity
        allocated.update(
            {length: count * repeats for length, count in Counter(lengths).items()}
        )
    assert allocated == histogram


def test_fit_satisfies_least_squares_optimality_conditions():
    patterns = enumerate_packing_patterns(40)
    weights = np.sqrt(np.arange(41) / 40)
    counts = np.random.default_rng(0).integers(0, 1000, 41).astype(float)
    matrix = (
        weights[:, None] * np.array([np.bincount(p, minlength=41) for p in patterns]).T
    )
    repeats = fit_pattern_counts(patterns, counts, weights)
    neg_grad = matrix.T @ (weights * counts - matrix @ repeats)
    assert (
        repeats.min() >= 0
        and neg_grad.max() < 0.01
        and np.abs(neg_grad[repeats > 0]).max() < 0.01
    )


def test_patterns_find_a_perfect_packing_that_best_fit_misses():
    histogram = {4: 1000, 3: 2000}
    assert sequences(plan_layouts(histogram, 10)) == 1000
    assert sequences(pack_residuals([], Counter(histogram), 10)) == 1167


def test_patterns_pack_most_chunks_of_large_corpus_with_minimal_padding():
    lengths = (
        np.random.default_rng(0).lognormal(6.6, 0.9, 300_000).astype(int) % 2048 + 1
    )
    remaining = Counter(lengths.tolist())
    fitted_layouts = allocate_fitted_patterns(remaining, 2048)
    assert remaining.total() < 0.2 * len(lengths)
    assert (
        sequences(pack_residuals(fitted_layouts, remaining, 2048))
        < 1.002 * lengths.sum() / 2048
    )


def test_packs_edge_case_long_and_duplicate_documents_losslessly(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(0, 5000),
        *(prose(i, i) for i in range(60)),
    ]
    rows = [*enumerate(texts), *[(7, "the same row")] * 40]
    docs_df = documents(spark, [*rows, (None, "no id")], ["piece", "whole", "length"])
    chunks_df = tokenize_and_chunk(
        docs_df, resolve_tokenizer_path(WORD_TOKENIZER), 64, end_id=0
    )
    packed_df = pack_chunks(
        with_columns(chunks_df, ["key", "rank", "row", "offset"]), 64
    )

    expected = []
    encoded = reference_token_ids(
        load_reference_tokenizer(WORD_TOKENIZER), [text for _, text in rows]
    )
    for (doc_id, _), ids in zip(rows, encoded, strict=True):
        for chunk_index, start in enumerate(range(0, len(ids) + 1, 64)):
            chunk = [*ids, 0][start : start + 64]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk),
                    pack_ids(chunk),
                    "key",
                    "rank",
                    "row",
                )
            )
    actual = collect_tuples(packed_df)
    assert [row[:-2] for row in actual] == sorted(expected)
    assert (
        assert_gapless(packed_df, 64)
        <= math.ceil(sum(row[3] for row in expected) / 64) + 1
    )

    tokens = dict(collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids"))
    for _, _, _, length, ids, *_, sequence_id, offset in actual:
        assert tokens[sequence_id][4 * offset : 4 * (offset + length)] == ids


def test_rejects_chunks_with_invalid_lengths(spark):
    rows = [(1, 0, 11), (2, 0, 0), (3, 0, None), (4, 0, 10)]
    with pytest.raises(InvalidInputError, match="3 pieces"):
        pack_chunks(
            create_small_dataframe(spark, rows, "doc_id long, piece int, length long"),
            10,
        )
