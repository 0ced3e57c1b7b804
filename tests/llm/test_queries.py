"""Compare query results on the sample tables with plain SQL or the `tokenizers` library."""

import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import pyarrow as pa
import pytest

from lienhouse.llm import queries
from lienhouse.llm.text_encoders import pack_ids
from lienhouse.operators.parallel import map_concurrently
from lienhouse.plain_sql import plain_sql
from tests.llm.support import (
    reference_token_ids,
    load_reference_tokenizer,
    write_corpus,
)
from tests.llm.test_packing import assert_gapless
from tests.support import assert_same_table, read_table_rows, collect_tuples

QUERIES_WITH_SQL = [
    queries.warc_round_trip,
    queries.repeated_passages,
    queries.exact_neighbours,
]
ALL = [
    *QUERIES_WITH_SQL,
    queries.simhash_groups,
    queries.approximate_neighbours,
    queries.quality_scores,
    queries.url_verdicts,
    queries.packed_pieces,
    queries.token_file_round_trip,
    queries.bpe_round_trip,
]


def digest(content: bytes) -> str:
    return sha256(content).hexdigest()


def sample_token_ids(tables_dir: str, tokenizer_name: str) -> dict[int, list[int]]:
    texts = dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(tables_dir, "documents")
        )
    )
    return dict(
        zip(
            texts,
            reference_token_ids(
                load_reference_tokenizer(tokenizer_name), texts.values()
            ),
            strict=True,
        )
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, sample_tables, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_tables}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(plain_sql(query)))
    assert expected.num_rows > 0
    assert_same_table(query(spark, sample_tables).toArrow(), expected)


def test_bpe_digests_match_reference(spark, sample_tables):
    decode = load_reference_tokenizer(queries.BYTE_TOKENIZER).decode
    assert collect_tuples(queries.bpe_round_trip(spark, sample_tables)) == [
        (i, len(ids), digest(pack_ids(ids)), digest(decode(ids, False).encode()))
        for i, ids in sample_token_ids(sample_tables, queries.BYTE_TOKENIZER).items()
    ]


def test_token_file_checksums_match_reference(spark, sample_tables):
    encoded = sample_token_ids(sample_tables, queries.WORD_TOKENIZER)
    offsets = accumulate((len(ids) + 1 for ids in encoded.values()), initial=0)
    assert collect_tuples(queries.token_file_round_trip(spark, sample_tables)) == [
        (i, offset, len(ids) + 1, zlib.crc32(pack_ids([*ids, 2])))
        for (i, ids), offset in zip(encoded.items(), offsets, strict=False)
    ]


def test_packed_piece_checksums_match_reference(spark, sample_tables):
    expected = []
    for doc_id, ids in sample_token_ids(sample_tables, queries.WORD_TOKENIZER).items():
        for piece_index, start in enumerate(range(0, len(ids) + 1, 2048)):
            piece_tokens = [*ids, 0][start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(pack_ids(piece_tokens)),
                )
            )
    packed_df = queries.packed_pieces(spark, sample_tables)
    assert collect_tuples(packed_df.drop("sequence_id", "offset")) == expected
    assert (
        assert_gapless(packed_df, 2048)
        <= 1.005 * sum(row[3] for row in expected) / 2048
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    tables_dir = write_corpus(tmp_path)
    results = map_concurrently(
        spark, lambda query: query(spark, tables_dir).collect(), ALL
    )
    assert results == [[]] * len(ALL)
