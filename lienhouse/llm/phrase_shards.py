"""Per-shard passage deduplication for `repeats`. A shard is a few megabytes of whole documents.

Words are indexed consecutively across a shard's documents in `doc_id` order. Windows and passages
are identified by the index of their first word.
"""

import hashlib
from functools import cache, cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lienhouse.llm.tasks import (
    Batches,
    to_byte_strings,
    run_start_mask,
    find_run_slices,
)
from lienhouse.llm.words import hash_texts, ngram_hashes, ngram_starts

SEED_DDL = "shard int, seed bigint, occurrences bigint"
CANDIDATE_DDL = "route bigint, shard int, doc_id bigint, start int, stretch int, recurs boolean, hashes binary"
DUPLICATE_DDL = (
    "shard int, stretch int, start int, source_shard int, source_start int, windows int"
)
PASSAGE_DDL = "source_shard int, source_start int, words int, phrase binary"
REMOVAL_DDL = (
    "text string, n_words bigint, removed array<struct<start: bigint, end: bigint>>"
)

SEED_WORDS = 6
# An Aho-Corasick automaton uses about 80 bytes of memory per byte of phrase text.
AUTOMATON_BYTES = 1_200_000
# Longer words are replaced by their digest in phrases, which keeps the automata shallow.
MAX_WORD_BYTES = 64

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


class Shard:
    """The `(shard, doc_id, text)` rows of one shard and their sliding windows of `window` words."""

    def __init__(self, rows: pa.Table, window: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._number = np.int32(rows["shard"][0].as_py())
        self._texts = to_byte_strings(self.rows["text"])
        self._window = window

    def count_seeds(self) -> pa.Table:
        """Return each distinct window seed and how often its n-gram occurs in this shard."""
        ngrams, seeds = self._grams_and_seeds()
        ngrams = np.sort(ngrams)
        seeds = np.sort(seeds[run_start_mask(seeds)])
        seeds = seeds[run_start_mask(seeds)]
        occurrences = ngrams.searchsorted(seeds, "right") - ngrams.searchsorted(seeds)
        return pa.table(
            {
                "shard": self._number.repeat(len(seeds)),
                "seed": seeds,
                "occurrences": occurrences,
            }
        )

    def list_candidates(self, repeated_seeds: pa.Table) -> pa.Table:
        """Return the hash and first position in this shard of each window with a repeated seed.

        Each row holds consecutive windows that share a partition key (`route`). The key is the
        window's seed or, for high-frequency seeds, the window's own hash.
        """
        _, seeds = self._grams_and_seeds()
        is_candidate = _is_in(seeds, repeated_seeds["seed"])
        seeds = seeds[is_candidate]
        starts = self._window_starts[is_candidate].astype(np.int32)
        hashes = ngram_hashes(self._words[0], self._window)[starts].view(np.int64)
        first_idx, is_run_start, is_repeated = _find_window_runs(hashes, starts)
        seeds = seeds[first_idx]
        starts = starts[first_idx]
        hashes = hashes[first_idx]
        run_id = starts[is_run_start][np.cumsum(is_run_start) - 1]
        is_common = _is_in(
            seeds, repeated_seeds["seed"].filter(repeated_seeds["is_common"])
        )
        partition_key = np.where(is_common, hashes, seeds)

        group_starts = np.flatnonzero(run_start_mask(partition_key, run_id))
        offsets = (np.append(group_starts, len(hashes)) * hashes.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(hashes)]
        return pa.table(
            {
                "route": partition_key[group_starts],
                "shard": self._number.repeat(len(group_starts)),
                "doc_id": self.rows["doc_id"].take(
                    self._words[1][starts[group_starts]]
                ),
                "start": starts[group_starts],
                "stretch": run_id[group_starts],
                "recurs": is_repeated[group_starts],
                "hashes": pa.Array.from_buffers(
                    pa.binary(), len(group_starts), buffers
                ),
            }
        )

    def quote_passages(self, requests: pa.Table) -> pa.Table:
        """Extract the phrase for each requested passage, given its `source_start` and `words`."""
        doc_ends = np.cumsum([len(text.split()) for text in self._texts])
        starts = requests["source_start"].to_numpy()
        doc_indices = doc_ends.searchsorted(starts, "right")
        local_starts = starts - np.append(0, doc_ends)[doc_indices]
        local_ends = local_starts + requests["words"].to_numpy()
        get_words = cache(lambda doc_idx: _split_phrase_words(self._texts[doc_idx]))
        spans = zip(
            doc_indices.tolist(),
            local_starts.tolist(),
            local_ends.tolist(),
            strict=True,
        )
        phrases = [
            _build_padded_phrase(get_words(doc_idx)[start:end])
            for doc_idx, start, end in spans
        ]
        return pa.table(
            {
                "source_shard": requests["shard"],
                "source_start": starts,
                "words": requests["words"],
                "phrase": pa.array(phrases, pa.binary()),
            }
        )

    def remove_passages(self, passages: pa.Table) -> pa.Table:
        """Remove all occurrences of each passage from the texts, except its source occurrence."""
        padded_texts, word_counts = [], []
        for words in map(_split_phrase_words, self._texts):
            padded_texts.append(_build_padded_phrase(words) if words else b"")
            word_counts.append(len(words))
        doc_ends = np.cumsum(word_counts)
        # Documents are separated by two spaces, so no phrase matches across a document boundary.
        removal_mask = self._covered_words(b"".join(padded_texts), passages)

        texts = self.rows["text"].cast(pa.large_binary()).to_pylist()
        spans = []
        for row, doc_mask in enumerate(np.split(removal_mask, doc_ends[:-1])):
            bounds = (
                np.flatnonzero(np.diff(doc_mask, prepend=False, append=False))
                if doc_mask.any()
                else []
            )
            spans.append(list(zip(bounds[::2], bounds[1::2], strict=True)))
            if len(bounds):
                texts[row] = _remove_word_spans(texts[row], bounds)
        return pa.table(
            {
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": pa.array(word_counts, pa.int64()),
                "removed": pa.array(spans, _SPANS_TYPE),
            }
        )

    def _covered_words(self, shard_text: bytes, passages: pa.Table) -> np.ndarray:
        word_starts = _word_starts(shard_text)
        decoded_text = shard_text.decode("latin-1")
        lengths = passages["words"].to_numpy()
        is_local_source = passages["source_shard"].to_numpy() == self._number
        source_starts = np.where(
            is_local_source, passages["source_start"].to_numpy(), -1
        )

        coverage_deltas = np.zeros(len(word_starts) + 1, np.int32)
        phrase_sizes = pc.binary_length(passages["phrase"]).to_numpy()
        for batch_slice in find_run_slices(np.cumsum(phrase_sizes) // AUTOMATON_BYTES):
            last_byte, passage_idx = _find_phrase_matches(
                to_byte_strings(passages["phrase"][batch_slice]), decoded_text
            )
            passage_idx += batch_slice.start
            end = word_starts.searchsorted(last_byte)
            start = end - lengths[passage_idx]
            is_duplicate = start != source_starts[passage_idx]
            np.add.at(coverage_deltas, start[is_duplicate], 1)
            np.add.at(coverage_deltas, end[is_duplicate], -1)
        return np.cumsum(coverage_deltas[:-1]) > 0

    def _grams_and_seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all seed-length n-gram hashes and each window's seed (its minimum n-gram hash)."""
        length = min(SEED_WORDS, self._window)
        ngrams = ngram_hashes(self._words[0], length).view(np.int64)
        rolling_min, width = ngrams, 1
        while step := min(width, self._window - length + 1 - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        return ngrams, rolling_min[self._window_starts]

    @cached_property
    def _words(self) -> tuple[np.ndarray, np.ndarray]:
        return hash_texts(self._texts)

    @cached_property
    def _window_starts(self) -> np.ndarray:
        return ngram_starts(self._words[1], self._window)


def trace_sources(batches: Batches) -> Batches:
    """Convert `CANDIDATE_DDL` rows into runs of repeated windows, each with its first occurrence.

    Input must be sorted by `route` and position. When a route spans several batches, only its
    first occurrences then need to be carried over.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*carryover, batch])
        hashes = np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.int64)
        window_counts = pc.binary_length(rows["hashes"]).to_numpy() // hashes.itemsize
        row_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        partition_key, shard, doc_id, start, run_id, is_repeated = (
            rows[name].to_numpy()[row_idx]
            for name in ("route", "shard", "doc_id", "start", "stretch", "recurs")
        )
        start += (np.arange(len(row_idx)) - row_idx.searchsorted(row_idx)).astype(
            np.int32
        )

        order = np.lexsort((start, shard, doc_id, hashes, partition_key))
        is_first = run_start_mask(partition_key[order], hashes[order])
        first_idx = order[is_first]
        source_idx = np.empty_like(order)
        source_idx[order] = first_idx[np.cumsum(is_first) - 1]
        carryover = rows.take(
            np.unique(row_idx[first_idx[partition_key[first_idx] == partition_key[-1]]])
        ).to_batches()

        is_new = row_idx >= len(rows) - len(batch)
        match_idx = np.flatnonzero(
            is_new & (is_repeated | (source_idx != np.arange(len(row_idx))))
        )
        source_idx = source_idx[match_idx]
        rank = np.arange(len(match_idx))
        is_run_start = run_start_mask(
            row_idx[match_idx],
            match_idx - rank,
            shard[source_idx],
            start[source_idx] - rank,
        )
        run_starts = np.flatnonzero(is_run_start)
        yield pa.record_batch(
            {
                "shard": shard[match_idx[run_starts]],
                "stretch": run_id[match_idx[run_starts]],
                "start": start[match_idx[run_starts]],
                "source_shard": shard[source_idx[run_starts]],
                "source_start": start[source_idx[run_starts]],
                "windows": np.diff(run_starts, append=len(match_idx)).astype(np.int32),
            }
        )


def _find_window_runs(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each distinct window's first index, whether it starts a run, and whether it repeats.

    The windows of a run (the `stretch` column) always occur together and consecutively in the
    shard, so a phrase that spans several of them still matches every occurrence of each.
    """
    _, first_idx, window_ids, counts = np.unique(hashes, True, True, True)
    is_consecutive = ~run_start_mask(starts - np.arange(len(starts)))
    prev_ids = np.where(is_consecutive, np.roll(window_ids, 1), -1)
    same_prev_counts = np.bincount(
        window_ids[prev_ids == prev_ids[first_idx][window_ids]],
        minlength=len(first_idx),
    )
    continues_run = (
        is_consecutive[first_idx]
        & (same_prev_counts == counts)
        & (counts[prev_ids[first_idx]] == counts)
    )
    order = np.argsort(first_idx)
    return first_idx[order], ~continues_run[order], counts[order] > 1


def _find_phrase_matches(phrases: list[bytes], text: str) -> np.ndarray:
    """Return the last byte offset and phrase index of every match, including overlapping ones."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase_idx, phrase in enumerate(phrases):
        automaton.add_word(phrase.decode("latin-1"), phrase_idx)
    automaton.make_automaton()
    return np.fromiter(automaton.iter(text), np.dtype((np.int64, 2))).T


def _is_in(values: np.ndarray, value_set: pa.ChunkedArray) -> np.ndarray:
    return pc.is_in(values, value_set.combine_chunks()).to_numpy(zero_copy_only=False)


def _split_phrase_words(text: bytes) -> list[bytes]:
    words = text.split()
    if max(map(len, words), default=0) <= MAX_WORD_BYTES:
        return words
    return [
        (
            word
            if len(word) <= MAX_WORD_BYTES
            else b"#" + hashlib.sha256(word).hexdigest().encode()
        )
        for word in words
    ]


def _build_padded_phrase(words: list[bytes]) -> bytes:
    """Join words with spaces and pad both ends, so that only whole words match."""
    return b" %s " % b" ".join(words)


def _word_starts(text: bytes) -> np.ndarray:
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    return np.flatnonzero(is_space[:-1] & ~is_space[1:])


def _remove_word_spans(text: bytes, bounds: np.ndarray) -> bytes:
    """Remove word spans and their trailing whitespace; `bounds` alternates starts and ends."""
    offsets = [0, *np.append(_word_starts(text), len(text))[bounds].tolist(), len(text)]
    remaining = b"".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    )
    return remaining.rstrip() if offsets[-2] == len(text) else remaining
