"""Word and n-gram hashing.

A word is a run of bytes other than ASCII whitespace (0x09 to 0x0D and 0x20), as returned by
`bytes.split`.
"""

import numpy as np
from xxhash import xxh3_64_intdigest


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram: the position-weighted sum of its word hashes."""
    ngram_count = max(len(hashes) - n + 1, 0)
    weighted_sums = np.zeros(ngram_count, np.uint64)
    for offset in range(n):
        weight = xxh3_64_intdigest(b"%d of %d" % (offset, n)) | 1
        weighted_sums += hashes[offset : offset + ngram_count] * np.uint64(weight)
    return weighted_sums


def hash_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and each word's source text index."""
    hashes = [word_hashes(text) for text in texts]
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(part) for part in hashes]
    )
    return np.concatenate([np.empty(0, np.uint64), *hashes]), text_indices


def ngram_starts(text_indices: np.ndarray, n: int) -> np.ndarray:
    """Return the start offsets of n-grams that do not cross a text boundary."""
    end_text_indices = text_indices[n - 1 :]
    return np.flatnonzero(text_indices[: len(end_text_indices)] == end_text_indices)
