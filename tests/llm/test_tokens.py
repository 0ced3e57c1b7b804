"""Test that both encoders match the `tokenizers` library and that token files round-trip."""

import io
import json
import random
import struct
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from lienhouse.errors import DataQualityError, InvalidInputError
from lienhouse.llm import ordering, text_encoders
from lienhouse.llm.bpe import BpeCodec, Vocabulary
from lienhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from lienhouse.llm.text_encoders import TextEncoder, WordEncoder, pack_ids
from lienhouse.llm.token_files import TokenFile, read_token_files, write_token_files
from lienhouse.llm.tokens import resolve_tokenizer_path, unpack_ids
from lienhouse.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    prose,
)
from tests.support import collect_tuples

FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x1f",
        "'s",
        "'",
        "'LL",
        "aa",
        "th",
        "1",
        "!",
        ".",
        "<",
        "=",
    ),
    *("J", "E", "É", "ß", "ÿ", "́", "̌", "̸", "<|endoftext|>", "<|ENDOFTEXT|>", "</w>"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join)


@pytest.fixture(scope="module")
def byte_level():
    reference = load_reference_tokenizer(BYTE_TOKENIZER)
    return reference, Vocabulary(json.loads(reference.to_str()))


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def cached(request):
    reference = load_reference_tokenizer(request.param)
    encoder = TextEncoder.of(reference.to_str())
    assert isinstance(encoder, WordEncoder) == (request.param == WORD_TOKENIZER)
    return reference, encoder


@settings(max_examples=500, deadline=None, database=None)
@given(text=TEXTS)
def test_encode_matches_reference_and_round_trips(byte_level, text):
    reference, vocabulary = byte_level
    ids = vocabulary.encode(text.encode())
    assert ids == pack_ids(reference_token_ids(reference, [text])[0])
    assert vocabulary.decode(ids) == text


@settings(max_examples=300, deadline=None, database=None)
@given(
    ids=st.lists(
        st.integers(0, 300) | st.integers(50_200, 50_300) | st.integers(0, 2**32 - 1)
    )
)
def test_decode_matches_reference_for_arbitrary_ids(byte_level, ids):
    reference, vocabulary = byte_level
    assert vocabulary.decode(pack_ids(ids)) == reference.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("seed", range(10))
def test_overlapping_and_unreachable_merges(seed):
    # Generate random merge rules so that many compete for the same characters.
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 40:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    token_to_id = {
        token: i
        for i, token in enumerate(pre_tokenizers.ByteLevel.alphabet() + tokens[2:])
    }
    reference = Tokenizer(models.BPE(token_to_id, merges))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    vocabulary = Vocabulary(json.loads(reference.to_str()))
    texts = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(500)]
    expected = list(map(pack_ids, reference_token_ids(reference, texts)))
    assert [vocabulary.encode(text.encode()) for text in texts] == expected


def test_codec_round_trips_edge_case_long_and_duplicate_texts(spark, byte_level):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        prose(1, 50_000),
        "a" * 30_000,
        " " * 5000,
    ]
    codec = BpeCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    encoded_df = documents(spark, enumerate(texts), ["ids"]).withColumn(
        "ids", codec.encode("text")
    )
    actual = collect_tuples(
        encoded_df.select("doc_id", unpack_ids("ids").alias("a"), codec.decode("ids"))
    )
    assert [row[1] for row in actual] == reference_token_ids(byte_level[0], texts)
    assert [row[2] for row in actual] == [text or "" for text in texts]


def test_codec_rejects_unsupported_tokenizer(spark):
    with pytest.raises(InvalidInputError):
        BpeCodec(spark, resolve_tokenizer_path(WORD_TOKENIZER))


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=3))
def test_word_cache_does_not_affect_token_ids(cached, texts):
    reference, encoder = cached
    expected = list(map(pack_ids, reference_token_ids(reference, texts)))
    assert encoder.encode([text.encode() for text in texts]) == expected


def test_encode_matches_reference_for_all_edge_case_fragment_triples(cached):
    reference, encoder = cached
    texts = ["".join(triple) for triple in product(FRAGMENTS, repeat=3)]
    expected = list(map(pack_ids, reference_token_ids(reference, texts)))
    assert encoder.encode([text.encode() for text in texts]) == expected


def test_full_word_cache_does_not_affect_token_ids(cached, monkeypatch):
    monkeypatch.setattr(text_encoders, "CACHED_WORDS", 20)
    reference, encoder = cached
    for text in (prose(seed, 300) for seed in range(5)):
        assert encoder.encode([text.encode()]) == [
            pack_ids(reference_token_ids(reference, [text])[0])
        ]


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_store_all_ids_in_order(
    spark, tmp_path, monkeypatch, end_id, id_type
):
    monkeypatch.setattr(ordering, "RANGE_UNIT_BYTES", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 40_000),
        *(prose(seed, 300) for seed in range(60)),
    ]
    rows = [
        *zip(range(-5, 999, 3), texts, strict=False),
        (900, "a"),
        (900, "a"),
        (900, "b"),
    ]
    docs_df = documents(spark, [(None, "no id"), *rows[::-1]], ["ids", "part", "start"])
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    manifest = write_token_files(
        docs_df, str(tmp_path), tokenizer_path, end_id=end_id, file_bytes=9000
    )

    encoded = reference_token_ids(
        load_reference_tokenizer(WORD_TOKENIZER), [text for _, text in rows]
    )
    encoded = [[*ids, end_id] for ids in encoded]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (i, offset, pack_ids(ids))
        for (i, _), ids, offset in zip(rows, encoded, offsets)
    ]
    assert len(manifest) > 5
    assert collect_tuples(read_token_files(spark, str(tmp_path))) == expected

    compressed = b"".join((tmp_path / entry["name"]).read_bytes() for entry in manifest)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert decompressed == np.concatenate(encoded).astype(id_type).tobytes()

    lookup_ids = [-99, -5, 0, 100, 100, 900, 10**9, None]
    lookup_df = create_small_dataframe(
        spark, [(i,) for i in lookup_ids], "doc_id bigint"
    )
    assert collect_tuples(read_token_files(spark, str(tmp_path), lookup_df)) == [
        row for row in expected if row[0] in lookup_ids
    ]


def test_corrupt_frame_fails_only_reads_that_access_it(spark, tmp_path):
    docs_df = documents(spark, [(i, prose(i, 20)) for i in range(3)])
    (entry,) = write_token_files(
        docs_df, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    file = Path(tmp_path, entry["name"])
    content = bytearray(file.read_bytes())
    assert struct.unpack("<IBI", content[-9:]) == (4, 0x80, 0x8F92EAB1)
    # Simulate corruption by flipping a bit in the first document's frame.
    content[30] ^= 1
    file.write_bytes(content)

    assert (
        read_token_files(spark, str(tmp_path), docs_df.filter("doc_id > 0")).count()
        == 2
    )
    with pytest.raises(PythonException, match="damaged: frame 0"):
        read_token_files(spark, str(tmp_path)).count()
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(DataQualityError):
            TokenFile(io.BytesIO(truncated))
