"""Tests for quality classifier accuracy on held-out documents and for data leakage."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from lienhouse.errors import DataQualityError
from lienhouse.llm import linear_svm, queries
from lienhouse.llm.linear_svm import Example, fit_hinge_loss, fit_sigmoid, sigmoid
from lienhouse.llm.ngram_features import NUM_FEATURES, extract_binary_features
from lienhouse.llm.quality import QualityModel, log_count_ratios, train_quality_model
from lienhouse.sources.tables import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_columns,
    write_corpus,
)
from tests.support import read_table_rows, collect_tuples

TEXTS = {i: prose(i, 40 + i) if i % 3 else junk(i // 3, 40 + i) for i in range(150)}
LABELS = [(i, int(i % 3 > 0)) for i in TEXTS]
SINGLE_FEATURE_EXAMPLES = [
    Example(np.array([0]), np.array([x]), sign) for x, sign in ((1, -1), (3, 1), (9, 1))
]


def labels(spark, rows):
    return with_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, quality int"),
        ["label", "text"],
    )


def test_meets_per_class_recall_on_held_out_documents(spark, sample_tables):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(sample_tables, "labels")
    }
    scored_rows = queries.quality_scores(spark, sample_tables).collect()
    assert len(scored_rows) == len(read_table_rows(sample_tables, "documents"))
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for label, min_recall in ((0, 0.9), (1, 0.98)):
        predictions = [
            r.predicted
            for r in scored_rows
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_duplicate_rows_and_oversized_text_do_not_dominate_training_sample(
    spark, tmp_path
):
    docs_df = documents(spark, TEXTS.items())
    duplicate_id, oversized_id = (
        row.doc_id for row in docs_df.orderBy(xxhash64("doc_id")).take(2)
    )
    rows = [
        *(TEXTS | {oversized_id: TEXTS[oversized_id] * 2000}).items(),
        *[(duplicate_id, TEXTS[duplicate_id])] * 200,
    ]
    model = train_quality_model(
        documents(spark, rows),
        labels(spark, LABELS),
        sample_rows=140,
        sample_bytes=200_000,
    )
    unseen_texts = [
        make_text(seed, 150).encode()
        for make_text in (prose, junk)
        for seed in range(900, 908)
    ]
    assert (model.chances(unseen_texts) >= 0.7).tolist() == [True] * 8 + [False] * 8

    model.save(spark, str(tmp_path / "model"))
    loaded_model = QualityModel.load(spark, str(tmp_path / "model"))
    assert (
        loaded_model.chances(unseen_texts).tolist()
        == model.chances(unseen_texts).tolist()
    )


def test_held_out_labels_and_metadata_do_not_affect_scores(spark, tmp_path_factory):
    def compute_scores(perturb: bool) -> list[tuple]:
        held_out_ids = {i for i in TEXTS if zlib.crc32(str(i).encode()) % 4 == 2}
        tables_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"),
            documents=[
                {"doc_id": i, "text": t, "source": str(perturb * i)}
                for i, t in TEXTS.items()
            ],
            labels=[
                {"doc_id": i, "quality": q ^ (perturb and i in held_out_ids)}
                for i, q in LABELS
            ],
        )
        return collect_tuples(queries.quality_scores(spark, tables_dir))

    assert compute_scores(False) == compute_scores(True)


def test_log_count_ratios_use_all_valid_labels_despite_small_sample(spark, as_if_large):
    edge_cases = dict(enumerate([*EDGE_CASE_TEXTS, prose(999, 400_000)], 200))
    rows = [*TEXTS.items(), *edge_cases.items(), (1, TEXTS[1]), (None, "no id")]
    invalid_labels = [(200, None), (201, 7), (203, 0), (203, 1), (None, 1), (10**6, 0)]
    docs_df = documents(spark, rows, ["label", "draw", "quality"])
    model = train_quality_model(
        docs_df, labels(spark, [*LABELS, (2, 1), *invalid_labels]), sample_rows=90
    )

    counts = np.zeros((2, NUM_FEATURES), int)
    for doc_id, label in [*LABELS, (1, 1)]:
        counts[label, extract_binary_features([TEXTS[doc_id].encode()])[1]] += 1
    assert np.array_equal(model.ratios, log_count_ratios(counts))

    unseen_texts = [
        make_text(seed, 100).encode()
        for make_text in (prose, junk)
        for seed in range(500, 540)
    ]
    assert (model.chances(unseen_texts) >= 0.7).tolist() == [True] * 40 + [False] * 40
    scores = dict(collect_tuples(docs_df.select("doc_id", model.score("text"))))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[200] == scores[201] == scores[202] and scores[max(edge_cases)] >= 0.7


def test_single_class_model_predicts_smoothed_prior(spark):
    model = train_quality_model(
        documents(spark, TEXTS.items()), labels(spark, [(1, 1), (2, 1)])
    )
    assert model.chances([b"", b"anything"]) == pytest.approx([0.75, 0.75])


def test_log_count_ratios_match_hand_computed_values():
    ratios = log_count_ratios(np.array([[3, 0, 1], [1, 5, 1]]))
    assert ratios == pytest.approx(np.log([(2 / 8) / (4 / 5), (6 / 8) / (1 / 5), 1]))


def test_fit_hinge_loss_finds_maximum_margin(monkeypatch):
    monkeypatch.setattr(linear_svm, "TOLERANCE", 1e-9)
    weights, bias = fit_hinge_loss(SINGLE_FEATURE_EXAMPLES, 1, cost=100)
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-3)


def test_fit_hinge_loss_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(linear_svm, "MAX_SWEEPS", 1)
    with pytest.raises(DataQualityError):
        fit_hinge_loss(SINGLE_FEATURE_EXAMPLES, 1, cost=100)


def test_fit_sigmoid_recovers_known_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=50_000)
    outcomes = rng.random(50_000) < sigmoid(2 * margins - 1)
    assert fit_sigmoid(margins, outcomes) == pytest.approx((2, -1), abs=0.05)
