"""Byte-level BPE by dynamic programming over prefixes, matching the `tokenizers` library's ids.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of that pair's text. Each prefix of a pre-token therefore has exactly one valid last token: among
the tokens ending there, found with an Aho-Corasick automaton, the one compatible with the last
token of the preceding prefix. The ids are recovered by backtracking from the end. No merges are
applied, and the running time is linear in the length of the pre-token.

See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

import json
import re
import sys
from functools import cache, cached_property
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Regex, normalizers

from lienhouse.errors import InvalidInputError
from lienhouse.llm.tasks import map_bytes, find_run_slices
from lienhouse.llm.text_encoders import ID_BYTES, ID_TYPE, trim_cache

# Byte-level pre-tokenizer regex, with placeholders for the letter, number and whitespace classes.
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# Bytes that map to their own code point in a vocabulary; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_BMP_SIZE = 0x10000
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
_NO_MERGE_RANK = sys.maxsize


class BpeCodec:
    """Column functions that encode and decode text with a byte-level BPE tokenizer file.

    Token ids are packed as in `text_encoders`. Text is not truncated and no special tokens are
    added, though any that appear literally in the text get their ids. Null text or ids are treated
    as empty. Each function transforms one column row by row, without deduplicating rows or
    affecting other columns.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        definition = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        self._shared = spark.sparkContext.broadcast(Vocabulary(definition))

    def encode(self, text: str | Column) -> Column:
        """Encode a text column to packed token ids."""
        vocab_bc = self._shared
        return map_bytes(
            text,
            lambda texts: pa.array(map(vocab_bc.value.encode, texts), pa.binary()),
            "binary",
        )

    def decode(self, ids: str | Column) -> Column:
        """Decode packed token ids. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        vocab_bc = self._shared
        return map_bytes(
            ids,
            lambda values: pa.array(map(vocab_bc.value.decode, values), pa.string()),
            "string",
        )

    def round_trip(self, text: str | Column) -> Column:
        """Encode and decode in one pass, returning a struct of `ids` and the decoded `text`."""
        vocab_bc = self._shared

        def encode_and_decode(texts: list[bytes]) -> pa.Array:
            ids = [vocab_bc.value.encode(text) for text in texts]
            cols = pa.array(ids, pa.binary()), pa.array(
                map(vocab_bc.value.decode, ids), pa.utf8()
            )
            return pa.StructArray.from_arrays(cols, ["ids", "text"])

        return map_bytes(text, encode_and_decode, "ids binary, text string")


class Vocabulary:
    """The tokens and merges of a tokenizer file, with an encoder built lazily on the executors."""

    def __init__(self, definition: dict):
        _check_supported(definition)
        vocab = definition["model"]["vocab"]
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        vocab_size = max(*vocab.values(), *self._added.values()) + 1

        unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        to_latin_1 = dict(enumerate(unprintable, 256))
        self._bytes = np.full(vocab_size + 1, b"", object)
        for token, token_id in vocab.items():
            if token not in self._added:
                self._bytes[token_id] = token.translate(to_latin_1).encode("latin-1")
        self._usable = {
            token_id for token_id in vocab.values() if len(self._bytes[token_id]) == 1
        }
        if len(self._usable) != 256:
            raise InvalidInputError("The vocabulary needs a token for each byte")
        for token, token_id in self._added.items():
            self._bytes[token_id] = token.encode()

        # A token has the rank of the merge that produces it; single-byte tokens rank first (-1).
        self._rank, self._left_part, self._right_part = (
            [-1] * vocab_size for _ in range(3)
        )
        self._merge_rank: list[dict[int, int]] = [{} for _ in range(vocab_size)]
        for rank, merge in enumerate(definition["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._add_merge(rank, vocab[left], vocab[right], vocab[left + right])

        self._patterns = _build_pretokenizer_pattern(
            _BMP_SIZE
        ), _build_pretokenizer_pattern(sys.maxunicode + 1)

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text to packed token ids."""
        id_cache = self._known
        parts = self._added_pattern.split(text.decode(errors="replace"))
        trim_cache(id_cache)
        for i, part in enumerate(parts):
            if i % 2:
                parts[i] = self._packed[self._added[part]]
            else:
                pretokenizer = self._splitters[bool(_NON_BMP_PATTERN.search(part))]
                parts[i] = b"".join(
                    map(id_cache.__getitem__, pretokenizer.findall(part))
                )
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """Decode packed token ids to text."""
        tokens = self._bytes.take(np.frombuffer(ids, ID_TYPE), mode="clip")
        return b"".join(tokens.tolist()).decode(errors="replace")

    def is_compatible(
        self, left: int, right: int, rank_limit: int = _NO_MERGE_RANK
    ) -> bool:
        """Return whether no merge ranked below `rank_limit` crosses the boundary of two tokens.

        Undoes the merges that built the tokens, latest first. At each step, the two subtokens at
        the boundary must not have a merge that precedes the one that consumed either of them.
        Merges of equal rank apply left to right.
        """
        rank, merge_rank = self._rank, self._merge_rank
        while merge_rank[left].get(right, _NO_MERGE_RANK) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit = rank[left]
                left = self._right_part[left]
            elif rank[right] >= 0:
                rank_limit = rank[right] + 1
                right = self._left_part[right]
            else:
                return True
        return False

    def _add_merge(self, rank: int, left: int, right: int, merged: int) -> None:
        parts_exist = all(
            self._rank[part] >= 0 or part in self._usable for part in (left, right)
        )
        if not parts_exist or self._rank[merged] >= 0:
            raise InvalidInputError(
                "Each token must come from one merge of earlier tokens"
            )
        if {left, right} <= self._usable and self.is_compatible(left, right, rank):
            self._usable.add(merged)
        self._rank[merged], self._left_part[merged], self._right_part[merged] = (
            rank,
            left,
            right,
        )
        self._merge_rank[left][right] = rank

    def _encode_piece(self, pretoken: str) -> bytes:
        symbols = (
            pretoken if pretoken.isascii() else pretoken.encode().decode("latin-1")
        )
        is_compatible = self.is_compatible
        last_token: list[tuple[int, int] | None] = [None] * len(symbols)
        for end, match in self._automaton.iter(symbols):
            if last_token[end] is None:
                token_id, length = match
                if length > end or is_compatible(last_token[end - length][0], token_id):
                    last_token[end] = match

        reversed_ids, end = [], len(symbols) - 1
        while end >= 0:
            token_id, length = last_token[end]
            reversed_ids.append(self._packed[token_id])
            end -= length
        return b"".join(reversed(reversed_ids))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token_id in self._usable:
            symbols = self._bytes[token_id].decode("latin-1")
            automaton.add_word(symbols, (token_id, len(symbols)))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _packed(self) -> list[bytes]:
        return [
            token_id.to_bytes(ID_BYTES, "little")
            for token_id in range(len(self._bytes))
        ]

    @cached_property
    def _known(self) -> dict[str, bytes]:
        return _MemoCache(self._encode_piece)

    @cached_property
    def _splitters(self) -> list[re.Pattern]:
        """Pre-tokenizer regexes: a much faster one for BMP-only text, and one for all Unicode."""
        return [re.compile(pattern) for pattern in self._patterns]

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        longest_first = sorted(self._added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")


class _MemoCache(dict):
    """A dict that memoizes a function, computing each value on first lookup."""

    def __init__(self, function):
        self._function = function

    def __missing__(self, key):
        self[key] = result = self._function(key)
        return result


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pretokenizer = definition["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type", "BPE") != "BPE"
        or any(model.get(option) for option in unsupported)
        or definition["normalizer"]
        or pretokenizer.get("type") != "ByteLevel"
        or pretokenizer["add_prefix_space"]
        or not pretokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in definition["added_tokens"]
        )
    ):
        raise InvalidInputError("Only plain byte-level BPE files are supported")


def _build_pretokenizer_pattern(code_point_limit: int) -> str:
    char_classes = {}
    for name, members in _get_class_code_points().items():
        members = members[members < code_point_limit]
        ranges = (
            members[run] for run in find_run_slices(members - np.arange(len(members)))
        )
        char_classes[name] = "".join(
            f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in ranges
        )
    return _PRETOKENIZER_TEMPLATE.format(**char_classes)


@cache
def _get_class_code_points() -> dict[str, np.ndarray]:
    """Get each class's code points from `tokenizers`, as Python's Unicode version differs."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    class_code_points = {}
    for name, pattern in _CHAR_CLASSES.items():
        class_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        class_code_points[name] = np.frombuffer(class_chars.encode("utf-32-le"), "<u4")
    return class_code_points
