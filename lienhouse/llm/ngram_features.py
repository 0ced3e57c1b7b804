"""Hashed n-gram features for the quality classifier.

Features are word unigrams and bigrams, plus n-grams of up to three word shapes such as `Aa,` or
`a###`. Shapes generalise to words and languages not seen in training. When a word repeats the
previous word, its shape is replaced by the repeat count so far, bucketed by powers of two.
"""

import string

import numpy as np

from lienhouse.llm.tasks import run_start_mask
from lienhouse.llm.words import hash_texts, ngram_hashes, ngram_starts, word_hashes

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS

WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3)

_LOWERCASE_BYTES = string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
_SHAPE_TRANSLATION = bytes.maketrans(
    _LOWERCASE_BYTES + string.ascii_uppercase.encode() + string.digits.encode(),
    b"a" * len(_LOWERCASE_BYTES) + b"A" * 26 + b"0" * 10,
)
_IS_SHAPE_CLASS = np.isin(np.arange(256), list(b"aA0"))


def extract_binary_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature index) pairs as two parallel arrays."""
    words, text_indices = hash_texts([text.lower() for text in texts])
    pairs = []
    for hashes, lengths in (
        (words, WORD_NGRAMS),
        (_hash_word_shapes(texts, words, text_indices), SHAPE_NGRAMS),
    ):
        for length in lengths:
            starts = ngram_starts(text_indices, length)
            features = (ngram_hashes(hashes, length)[starts] >> 64 - FEATURE_BITS).view(
                np.int64
            )
            pairs.append(
                text_indices[starts].astype(np.int64) << FEATURE_BITS | features
            )
    sorted_pairs = np.sort(np.concatenate(pairs))
    sorted_pairs = sorted_pairs[run_start_mask(sorted_pairs)]
    return sorted_pairs >> FEATURE_BITS, sorted_pairs & NUM_FEATURES - 1


def _hash_word_shapes(
    texts: list[bytes], words: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    symbols = np.frombuffer(b" ".join(texts).translate(_SHAPE_TRANSLATION), np.uint8)
    # Invert the hash bits so the shape `a` does not collide with the word "a".
    shapes = ~word_hashes(
        symbols[run_start_mask(symbols) | ~_IS_SHAPE_CLASS[symbols]].tobytes()
    )
    positions = np.arange(len(words))
    repeat_counts = positions - np.maximum.accumulate(
        np.where(run_start_mask(words, text_indices), positions, 0)
    )
    return np.where(repeat_counts, np.frexp(repeat_counts)[1].astype(np.uint64), shapes)
