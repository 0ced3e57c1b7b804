"""Compare passage deduplication with a sequential sliding-window reference implementation."""

import random
import re

import pytest

from lienhouse.errors import InvalidInputError
from lienhouse.llm import repeats
from lienhouse.llm.repeats import remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_tuples


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_matches_reference_scan(spark, rows, window_size: int, **options) -> None:
    seen, expected = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0], (row[1] or "").encode())):
        words, removed_indices = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(ngram)
        retained_words = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
        expected.append((doc_id, len(words), len(removed_indices), retained_words))

    cleaned_rows = remove_repeated_passages(
        documents(spark, rows), window_size, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in cleaned_rows
    ]
    assert 0 < sum(row[2] for row in expected) < sum(row[1] for row in expected)
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(2, 9000), (7, 3000), (20, 3000), (20, 10**6)]
)
def test_removes_overlapping_partial_and_periodic_duplicates(
    spark, monkeypatch, small_batches, window, shard_bytes
):
    monkeypatch.setattr(repeats, "COMMON_SEED", 20)
    monkeypatch.setattr(repeats, "PASSAGE_WINDOWS", 32)
    rng = random.Random(window)
    shared_words = prose(0, 60).split()
    texts = [shared_words]
    for seed in range(1, 200):
        words = []
        for _ in range(rng.randrange(1, 5)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            size = rng.randrange(1, 80)
            periodic = (["la", "le", "lu"][: rng.randrange(1, 4)] * size)[:size]
            noise = rng.choices(["a", "aa"], k=size)
            copied_words = source[start : start + size]
            new_words = prose(seed, size).split()
            words += rng.choice(
                [copied_words, copied_words, shared_words, periodic, noise, new_words]
            )
        texts.append(words)
    rows = [
        (doc_id, "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words))
        for doc_id, words in zip(rng.sample(range(-500, 500), 200), texts, strict=True)
    ]
    assert_matches_reference_scan(spark, rows, window, shard_bytes=shard_bytes)


def test_handles_edge_cases_long_texts_and_duplicate_rows(spark, as_if_large):
    long_text = prose(1, 250_000)
    long_words = " ".join(f"{'x' * 50_000}{i}" for i in range(25))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"new {long_text}",
        long_words,
        long_words + "!",
        "ha " * 9000,
    ]
    texts += [
        prose(2, 19),
        prose(2, 19),
        prose(3, 20),
        prose(3, 20),
        prose(3, 20).upper(),
    ]
    rows = [
        *enumerate(texts),
        (99, prose(4, 30)),
        (99, prose(4, 30)),
        (99, prose(4, 40)),
    ]
    assert_matches_reference_scan(spark, rows, 20, shard_bytes=1_000_000)


def test_skewed_doc_id_is_split_across_shards(spark):
    passage = prose(0, 30)
    rows = [(i, prose(1000 + i, 22)) for i in range(60)]
    rows += [(i, f"{prose(i, 25)} {passage}") for i in range(60, 90)]
    rows += [(50, f"{prose(1000 + i, 25)} {passage}") for i in range(40, 60)]
    rows += [(50, prose(2000, 40))] * 40 + [(50, None)] + [(70, prose(2000, 45))] * 15
    assert_matches_reference_scan(spark, rows, 20, shard_bytes=3000)

    sharded_df = repeats.shard_documents(documents(spark, rows), 3000).filter(
        "doc_id = 50"
    )
    assert max(collect_tuples(sharded_df.groupBy("shard").count(), "count")) < (10,)


def test_preserves_retained_text_whitespace_and_extra_columns(spark):
    rows = [
        (1, " a b\tc "),
        (2, "x\n\ny a  b c\nz\ta b c\n"),
        (3, None),
        (None, "a b c"),
    ]
    docs_df = documents(spark, rows, ["shard", "rest", "n_words", "dotted.name"])
    extra_values = ("shard", "rest", "dotted.name")
    assert collect_tuples(remove_repeated_passages(docs_df, 3)) == [
        (1, " a b\tc ", *extra_values, 3, 0, []),
        (2, "x\n\ny z", *extra_values, 9, 6, [(2, 5), (6, 9)]),
        (3, None, *extra_values, 0, 0, []),
    ]


def test_documents_are_scanned_once(spark, sample_tables):
    cleaned_df = remove_repeated_passages(
        spark.read.parquet(f"{sample_tables}/documents.parquet")
    )
    cleaned_df.collect()
    plan = (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan parquet") == 1


def test_rejects_single_word_window(spark):
    with pytest.raises(InvalidInputError):
        remove_repeated_passages(documents(spark, []), 1)
