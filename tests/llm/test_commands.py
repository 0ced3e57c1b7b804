"""End-to-end CLI tests that chain commands through Parquet directories."""

import pytest

from lienhouse.llm.commands import main
from lienhouse.llm.queries import BYTE_TOKENIZER
from lienhouse.llm.text_encoders import pack_ids
from lienhouse.llm.tokens import resolve_tokenizer_path
from lienhouse.sources.tables import create_small_dataframe
from tests.llm.support import (
    junk,
    reference_token_ids,
    load_reference_tokenizer,
    prose,
    write_corpus,
)
from tests.support import collect_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Run a command with paths relative to `tmp_path` and assert its exit status."""

    def run_command(command: str, *paths: str, status: int = 0, **options) -> None:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert (
            main([command, *(str(tmp_path / path) for path in paths), *flags]) == status
        )

    return run_command


@pytest.fixture
def read(spark, tmp_path):
    return lambda name, *columns: collect_tuples(
        spark.read.parquet(str(tmp_path / name)), *columns
    )


def test_filters_with_saved_model_and_deduplicates(run, read, tmp_path):
    clean_texts = {i: prose(i, 80) for i in range(40)}
    texts = clean_texts | {i: junk(i, 80) for i in range(40, 80)}
    labels = [{"doc_id": i, "quality": int(i in clean_texts)} for i in texts]
    texts |= {80: clean_texts[1], 81: f"{prose(81, 200)} {clean_texts[2]}"}
    documents = [{"doc_id": i, "text": text} for i, text in texts.items()]
    write_corpus(tmp_path, documents=documents, labels=labels)

    run("train-quality", "documents.parquet", "labels.parquet", "model")
    run("keep-good", "documents.parquet", "model", "good")
    run("drop-near-duplicates", "good", "distinct")
    run("cut-repeats", "distinct", "clean")
    assert dict(read("clean", "doc_id", "text")) == clean_texts | {81: prose(81, 200)}
    run("keep-good", "documents.parquet", "labels.parquet", "refused", status=1)


def test_encoding_token_files_and_packing_are_lossless(run, read, tmp_path):
    texts = [prose(0, 30), "Ça va?"]
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    write_corpus(
        tmp_path, documents=[{"doc_id": i, "text": t} for i, t in enumerate(texts)]
    )
    first_ids, second_ids = reference_token_ids(
        load_reference_tokenizer(BYTE_TOKENIZER), texts
    )

    run("encode", "documents.parquet", tokenizer_path, "ids")
    assert read("ids") == [(0, pack_ids(first_ids)), (1, pack_ids(second_ids))]
    run("write-tokens", "documents.parquet", tokenizer_path, "files")
    run("read-tokens", "files", "read", wanted=tmp_path / "ids")
    run("decode", "read", tokenizer_path, "texts")
    assert read("texts") == list(enumerate(texts))
    run("pack", "documents.parquet", tokenizer_path, "sequences", end_id=7)
    assert read("sequences", "ids") == [(pack_ids([*first_ids, 7, *second_ids, 7]),)]


def test_warc_round_trip_and_url_filtering(spark, run, read, tmp_path):
    # The pages and their URLs are synthetic.
    pages = [
        {"page_id": i, "url": f"http://s{i}.net/", "html": prose(0, 300)}
        for i in range(2)
    ]
    write_corpus(tmp_path, pages=pages)
    rules_df = create_small_dataframe(
        spark, [("block", "b.net", "/")], "action string, host string, path string"
    )
    rules_df.write.parquet(str(tmp_path / "rules"))
    redirects_df = create_small_dataframe(
        spark, [("http://b.net/", "http://s1.net/")], "target string, url string"
    )
    redirects_df.write.parquet(str(tmp_path / "moves"))

    run("write-warc", "pages.parquet", "archives")
    run("read-warc", "archives", "restored")
    assert read("restored") == read("pages.parquet")
    run("judge-urls", "restored", "rules", "judged", redirects=tmp_path / "moves")
    assert read("judged", "page_id", "verdict") == [(0, "allow"), (1, "block")]


def test_neighbour_searches_match_on_integer_vectors(run, read, tmp_path):
    vectors = [[1.0, 0.0], [2.0, 1.0], [0.0, 3.0]]
    write_corpus(
        tmp_path,
        embeddings=[{"vec_id": i, "embedding": v} for i, v in enumerate(vectors)],
    )
    run("neighbours", "embeddings.parquet", "embeddings.parquet", "near", k=1)
    run(
        "exact-neighbours",
        "embeddings.parquet",
        "embeddings.parquet",
        "exact",
        k=1,
        scale=1,
    )
    assert read("near") == read("exact") == [(0, 1, 1, 2), (1, 1, 2, 3), (2, 1, 1, 3)]
