"""Wrappers for using `tokenizers` in Spark tasks, either per text or once per distinct word.

Throughout this package, a text's token ids are packed into one binary value of little-endian
unsigned 32-bit integers, which Spark can slice, concatenate and hash without decoding each id.
"""

import json
import os
import re
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

ID_TYPE = np.dtype("<u4")
ID_BYTES = ID_TYPE.itemsize

# Capacity of each Python worker's word-to-ids cache, at about 150 bytes per entry.
CACHED_WORDS = 650_000

_WORDS_PER_CALL = 200

# The pipeline of a lowercasing word tokenizer, as serialized in its JSON definition.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Matches words that the pipeline above neither modifies nor splits.
_PLAIN_WORD_PATTERN = re.compile("[a-zß-öø-ÿ]+")
# The lowest UTF-8 lead byte of any combining mark.
_FIRST_MARK_BYTE = 0xCC


def pack_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, ID_TYPE).tobytes()


def trim_cache(cache: dict) -> None:
    """Evict the newest entries from a full cache. Frequent words appear early, so they are kept."""
    if len(cache) > CACHED_WORDS:
        for _ in range(len(cache) - CACHED_WORDS * 7 // 8):
            cache.popitem()


class TextEncoder:
    """Encodes whole texts with any tokenizer, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self._definition = definition

    @staticmethod
    def of(definition: str) -> "TextEncoder":
        """Return the fastest encoder guaranteed to produce the same ids as this tokenizer."""
        supports_word_encoding = WordEncoder.suits(json.loads(definition))
        return (WordEncoder if supports_word_encoding else TextEncoder)(definition)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each UTF-8 text."""
        return [
            _ids(self._tokenizer, text.decode(errors="replace")).tobytes()
            for text in texts
        ]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class WordEncoder(TextEncoder):
    """Caching encoder for lowercasing word tokenizers, which encode each word independently.

    Texts are split only where the tokenizer is guaranteed to split them too, and words are passed
    to the tokenizer only on a cache miss.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        added_tokens = json.loads(definition)["added_tokens"]
        self._added = [token["content"].encode().lower() for token in added_tokens]
        self._known: dict[bytes, bytes] = {}

    @staticmethod
    def suits(definition: dict) -> bool:
        """Return whether the tokenizer uses the supported pipeline and marks every word ending."""
        model = definition["model"]
        suffix = model.get("end_of_word_suffix")
        return bool(
            (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (definition["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRETOKENIZERS
            and not any(token["normalized"] for token in definition["added_tokens"])
            and not model.get("dropout")
            and suffix
            and all(
                byte + suffix in model["vocab"]
                for byte in pre_tokenizers.ByteLevel.alphabet()
            )
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        words, word_offsets = _split_into_words(texts)
        dict_array = words.dictionary_encode()
        ids = self._look_up(dict_array.dictionary.to_numpy(zero_copy_only=False)).take(
            dict_array.indices
        )
        _, byte_offsets, data = ids.buffers()
        bounds = np.frombuffer(byte_offsets, np.int64)[word_offsets].tolist()
        encoded = [
            data[start:end].to_pybytes() for start, end in zip(bounds, bounds[1:])
        ]
        for row, text in enumerate(texts):
            # Added tokens must not be split or lowercased, so fall back to whole-text encoding.
            if any(map(text.lower().__contains__, self._added)):
                (encoded[row],) = super().encode([text])
        return encoded

    def _look_up(self, words: np.ndarray) -> pa.Array:
        trim_cache(self._known)
        ids = list(map(self._known.get, words))
        cache_misses = [i for i, cached in enumerate(ids) if cached is None]
        plain_words, other_words = {}, {}
        for word in words[cache_misses]:
            text = word.decode(errors="replace")
            (plain_words if _PLAIN_WORD_PATTERN.fullmatch(text) else other_words)[
                word
            ] = text
        for texts, encode in (
            (plain_words, self._encode_plain),
            (other_words, self._encode_others),
        ):
            for batch in batched(texts, _WORDS_PER_CALL):
                batch_ids, word_ends = encode([texts[word] for word in batch])
                offsets = [0, *(word_ends * ID_BYTES).tolist()]
                packed = batch_ids.tobytes()
                ids_per_word = map(packed.__getitem__, map(slice, offsets, offsets[1:]))
                self._known.update(zip(batch, ids_per_word, strict=True))
        for i in cache_misses:
            ids[i] = self._known[words[i]]
        return pa.array(ids, pa.large_binary())

    def _encode_plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = _ids(self._bare_tokenizer, " ".join(words))
        return ids, np.flatnonzero(self._ends_a_word[ids]) + 1

    def _encode_others(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        word_ends = np.searchsorted(encoding.word_ids, np.arange(len(words)), "right")
        return np.array(encoding.ids, ID_TYPE), word_ends

    @cached_property
    def _bare_tokenizer(self) -> Tokenizer:
        """A tokenizer that skips the expensive pipeline steps, which are no-ops for plain words."""
        tokenizer = Tokenizer(self._tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        whitespace_split = pre_tokenizers.WhitespaceSplit()
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [whitespace_split, byte_level]
        )
        return tokenizer

    @cached_property
    def _ends_a_word(self) -> np.ndarray:
        vocab = self._tokenizer.get_vocab()
        suffix = self._tokenizer.model.end_of_word_suffix
        is_word_end = np.zeros(max(vocab.values()) + 1, bool)
        is_word_end[
            [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
        ] = True
        return is_word_end


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, ID_TYPE)


def _split_into_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words, and each text's offset into it followed by the word count.

    A word ends at ASCII whitespace, or where an ASCII non-letter follows an ASCII letter.
    A-Z are lowercased unless a combining mark may follow, as that would change how they compose.
    """
    joined = b" ".join([b"", *texts, b""])
    original = np.frombuffer(joined, np.uint8)
    data = np.frombuffer(joined.lower(), np.uint8).copy()
    is_letter = data - ord("a") < 26
    is_word_byte = (data != ord(" ")) & (data - ord("\t") > 4)
    before_marks = np.flatnonzero(data[1:] >= _FIRST_MARK_BYTE)
    data[before_marks] = original[before_marks]

    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1] | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )
    offsets = np.flatnonzero(np.append(is_word_start[is_word_byte], True))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[is_word_byte])]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    text_bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return words, np.flatnonzero(is_word_start).searchsorted(text_bounds)
