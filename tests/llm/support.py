"""Helpers for building small test corpora. All words, pages and URLs are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from lienhouse.llm.tokens import resolve_tokenizer_path
from lienhouse.sources.tables import create_small_dataframe

SYLLABLES = [
    "an",
    "ble",
    "co",
    "dé",
    "er",
    "fu",
    "gi",
    "ho",
    "in",
    "ka",
    "lo",
    "mu",
    "ñe",
    "or",
]

# Covers empty and blank texts, unusual whitespace, combining marks and non-Latin scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  WORDS",
    "no break em\x85next\x1cfield line",
    "É é É ́lone ΟΔΟΣ İ ß",
    "it's they're I'LL 12345 ½ ٣",
    "nul\x00byte 😀 𝔘𝔫𝔦 漢字 \U00016d43Ɤ",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|ENDOFTEXT|>",
    "  leading and trailing  \n\n",
]

_TABLES = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}


def prose(seed: int, words: int) -> str:
    """Generate synthetic text, deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(SYLLABLES, k=3)) + rng.choice(["", "", "", ",", "."])

    return " ".join(generate_word() for _ in range(words))


def junk(seed: int, words: int) -> str:
    """Generate low-quality text using one of four corruptions, selected by the seed."""
    clean_words = prose(seed, words).split()
    return [
        " | ".join(clean_words),
        " ".join(f"{word}###" for word in clean_words),
        " ".join(f"{word.upper()}!!" for word in clean_words),
        " ".join(clean_words[i // 20] for i in range(words)),
    ][seed % 4]


def documents(spark, rows, extra_columns=()):
    """Create a `(doc_id, text)` DataFrame, with `extra_columns` for testing name collisions."""
    return with_columns(
        create_small_dataframe(spark, list(rows), "doc_id bigint, text string"),
        extra_columns,
    )


def with_columns(df, names):
    """Add a literal column for each of `names`, with the column name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def load_reference_tokenizer(name: str) -> Tokenizer:
    """Load a tokenizer directly with the `tokenizers` library."""
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    """Return the token IDs that the reference tokenizer produces for each full text."""
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write all corpus tables and return the directory path. Omitted tables are written empty."""
    for name, fields in _TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), pa.schema(fields))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
