"""Test that each pipeline stage takes effect and clean documents pass through unchanged."""

import corpus_pipeline
from lienhouse.llm.queries import WORD_TOKENIZER
from lienhouse.llm.text_encoders import pack_ids
from lienhouse.session import store
from tests.llm.support import (
    junk,
    reference_token_ids,
    load_reference_tokenizer,
    prose,
    with_columns,
    write_corpus,
)
from tests.llm.test_packing import assert_gapless
from tests.support import collect_tuples

PASSAGE = prose(1000, 60)
CLEAN_DOCS = {i: prose(i, 80 + i) for i in range(100)} | {
    100: f"{prose(100, 30_000)}\n{PASSAGE}"
}
JUNK_DOCS = {i: junk(i, 120) for i in range(200, 260)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[5], 301: CLEAN_DOCS[100] + " the end."}
REPEATED_PASSAGE_DOCS = {
    400: f"{prose(400, 90)} {PASSAGE} {prose(401, 90)}",
    401: PASSAGE,
}
EMPTY_DOCS = {500: None, 501: ""}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [
        *(CLEAN_DOCS | JUNK_DOCS | DUPLICATE_DOCS | REPEATED_PASSAGE_DOCS).items(),
        (7, CLEAN_DOCS[7]),
        (None, prose(-1, 90)),
    ]
    tables_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": i, "text": text, "n_chars": len(text)} for i, text in texts
        ]
        + [{"doc_id": i, "text": text} for i, text in EMPTY_DOCS.items()],
        labels=[
            {"doc_id": i, "quality": int(i in CLEAN_DOCS)}
            for i in CLEAN_DOCS | JUNK_DOCS
            if i % 5
        ],
    )
    docs_df = spark.read.parquet(f"{tables_dir}/documents.parquet")
    input_df = with_columns(docs_df, ["score", "row", "rest", "n_words", "ids"])
    stages = dict(corpus_pipeline.STAGES)

    def run_stage(name, df):
        return store(stages[name](spark, df, tables_dir), name)

    filtered_df = run_stage("quality_classifier", input_df).filter("text <> ''")
    assert [i for (i,) in collect_tuples(filtered_df, "doc_id")] == [
        *sorted([*CLEAN_DOCS, 7]),
        *DUPLICATE_DOCS,
        *REPEATED_PASSAGE_DOCS,
        None,
    ]

    deduped_df = run_stage(
        "simhash_near_dedup", filtered_df.union(input_df.filter("doc_id >= 500"))
    )
    assert [i for (i,) in collect_tuples(deduped_df, "doc_id")] == [
        *CLEAN_DOCS,
        *REPEATED_PASSAGE_DOCS,
        500,
    ]

    substring_deduped_df = run_stage("substring_dedup", deduped_df)
    expected_texts = CLEAN_DOCS | {400: f"{prose(400, 90)} {prose(401, 90)}", 500: None}
    assert substring_deduped_df.dtypes == input_df.dtypes
    assert collect_tuples(
        substring_deduped_df, "doc_id", "text", "n_chars", "n_words"
    ) == [
        (i, text, text and len(text), "n_words") for i, text in expected_texts.items()
    ]

    packed_df = run_stage("best_fit_packing", substring_deduped_df)
    assert_gapless(packed_df, 2048)
    encoded = reference_token_ids(
        load_reference_tokenizer(WORD_TOKENIZER), expected_texts.values()
    )
    assert b"".join(
        ids for *_, ids in collect_tuples(packed_df, "doc_id", "piece", "ids")
    ) == b"".join(pack_ids([*ids, 0]) for ids in encoded)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
