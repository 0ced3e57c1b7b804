"""Tests that validate the models against optimality conditions and holdout outcomes."""

import numpy as np
import pandas as pd
import pytest

from lienhouse.errors import DataQualityError, InvalidInputError
from lienhouse.plans.models import approval, queries
from lienhouse.plans.models.denial_odds import TERMS, denial_odds, fit_grouped_logit
from lienhouse.plans.models.peer_groups import SHARE_FEATURES, peer_groups
from lienhouse.sources.releases import Release
from lienhouse.sources.tables import read_records
from tests.support import assert_same_table, frame, make_record, run_sql, collect_tuples


def test_denial_odds_minimize_regularized_loss_over_all_decisions(spark, tables):
    decisions = read_records(spark, tables).where("action_taken <= 3")
    columns = ["action_taken = 3", "true", *TERMS.values()]
    data = np.array(
        decisions.selectExpr(*(f"int(({c}) IS TRUE)" for c in columns)).collect()
    )
    denied, design = data[:, 0], data[:, 1:]

    rows_by_term = {
        row.term: row for row in queries.denial_driver_odds(spark, tables).collect()
    }

    ordered_rows = [rows_by_term[term] for term in ["intercept", *TERMS]]
    assert [row.decision_count for row in ordered_rows] == design.sum(axis=0).tolist()
    weights = np.log([row.odds_ratio for row in ordered_rows])
    gradient = (
        design.T @ (1 / (1 + np.exp(-design @ weights)) - denied)
        + np.r_[0, weights[1:]]
    )
    assert np.abs(gradient).max() < 1e-6


def test_indicator_terms_at_threshold_boundaries(spark):
    in_range = {
        "income": 49.9,
        "loan_to_value_ratio": "95.1",
        "tract_to_msa_income_percentage": "120",
    }
    in_range |= {
        "tract_minority_population_percent": "5e1",
        "debt_to_income_ratio": ">60%",
    }
    out_of_range = {
        "income": 50,
        "loan_to_value_ratio": "95",
        "tract_to_msa_income_percentage": "200%",
    }
    rows = [
        make_record(1, action_taken=3, **in_range),
        make_record(2, **out_of_range),
        make_record(3, action_taken=4),
    ]
    odds_df = denial_odds(frame(spark, "loan_applications", rows)).where(
        "decision_count > 0"
    )
    expected_terms = [
        "affluent_tract",
        "high_dti",
        "high_ltv",
        "low_income",
        "minority_tract",
    ]
    assert dict(collect_tuples(odds_df, "term", "decision_count")) == {
        "intercept": 2,
        **dict.fromkeys(expected_terms, 1),
    }


def test_logit_converges_with_perfect_separation_in_billions_of_decisions():
    design = np.array([[1, 0], [1, 1]])
    trials = np.array([4e10, 1e9])
    events = np.array([0, 1e9])
    weights = fit_grouped_logit(design, trials, events)
    gradient = design.T @ (trials / (1 + np.exp(-design @ weights)) - events) + [
        0,
        weights[1],
    ]
    assert np.abs(gradient).max() < 1e-3


@pytest.mark.parametrize("actions", [[], [1, 2], [3, 4]])
def test_denial_odds_are_empty_without_both_classes(spark, actions):
    rows = [make_record(n, action_taken=action) for n, action in enumerate(actions)]
    assert denial_odds(frame(spark, "loan_applications", rows)).isEmpty()


def test_predicts_approval_on_holdout_year(spark, sample_tables, tmp_path):
    records = read_records(spark, sample_tables)
    scoring = approval.train_and_score(records, 2025, tmp_path)
    scores = scoring.scores.toPandas()
    approved = scores.approved
    ranks = scores.approval_probability.rank()
    auc = (ranks[approved].mean() - (approved.sum() + 1) / 2) / (~approved).sum()
    assert auc > 0.7
    assert scoring.quality.area_under_roc == pytest.approx(auc, abs=1e-12)
    assert scores.approval_probability.mean() == pytest.approx(
        approved.mean(), abs=0.03
    )

    holdout_df = records.where("activity_year = 2025 AND action_taken <= 3")
    expected = holdout_df.selectExpr("record_id", "action_taken < 3 AS approved")
    assert collect_tuples(scoring.scores, "record_id", "approved") == collect_tuples(
        expected
    )
    allowed_features = [
        "income",
        "loan_amount",
        "loan_to_value_ratio",
        "debt_to_income_ratio",
        "lei",
    ]
    allowed_features += [
        "property_value",
        "loan_type",
        "loan_purpose",
        "lien_status",
        "state_code",
    ]
    allowed_features += ["occupancy_type", "construction_method"]
    saved_model = approval.ApprovalModel.read(Release.open(spark, tmp_path))
    rescored_df = approval.score(
        saved_model,
        holdout_df.selectExpr("record_id", "3 AS action_taken", *allowed_features),
    )
    assert collect_tuples(rescored_df.drop("approved")) == collect_tuples(
        scoring.scores.drop("approved")
    )


def test_scores_edge_case_values(spark, awkward_tables):
    scores = queries.approval_model(spark, awkward_tables).toPandas()
    assert len(scores) > 0
    assert scores.approval_probability.between(0, 1).all()


@pytest.mark.parametrize(("action", "probability"), [(1, 1.0), (3, 0.0)])
def test_model_trained_on_single_class_predicts_that_class(
    spark, tmp_path, action, probability
):
    rows = [make_record(1, action_taken=action), make_record(2, activity_year=2025)]
    scoring = approval.train_and_score(
        frame(spark, "loan_applications", rows), 2025, tmp_path
    )
    assert collect_tuples(scoring.scores) == [(2, True, probability)]


def test_training_requires_decisions_before_holdout_year(spark, tmp_path):
    with pytest.raises(InvalidInputError, match="no earlier"):
        approval.train_and_score(
            frame(spark, "loan_applications", [make_record(1)]), 2024, tmp_path
        )


def test_peer_groups_converge_to_compact_clusters(spark, sample_tables):
    statement = """
        SELECT lei, count(*) AS application_volume,
            count(*) FILTER (loan_purpose = '1') / count(*) AS purchase_share,
            count(*) FILTER (loan_purpose IN ('31', '32')) / count(*) AS refinance_share,
            count(*) FILTER (loan_purpose = '2') / count(*) AS improvement_share,
            count(*) FILTER (action_taken = 3) / count(*) AS denied_share
        FROM loan_applications WHERE action_taken <> 6 GROUP BY lei HAVING count(*) >= 20"""
    assignments = queries.lender_peer_groups(spark, sample_tables).toArrow()
    assert_same_table(
        assignments.drop_columns("peer_group"), run_sql(statement, sample_tables)
    )

    lenders = pd.DataFrame(assignments.to_pydict())
    points = lenders[list(SHARE_FEATURES)]
    centroids = points.groupby(lenders.peer_group).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == lenders.peer_group).all()
    assert (
        distances.min(axis=1).sum()
        <= ((points - points.mean()) ** 2).to_numpy().sum() / 2
    )


def test_peer_groups_recover_synthetic_clusters(spark):
    purpose_by_segment = {
        "buy": "1",
        "refinance": "32",
        "improve": "2",
        "unreported": None,
    }
    rows = [
        make_record(
            0, lei=f"{segment} {lender}", loan_purpose=purpose, action_taken=action
        )
        for segment, purpose in purpose_by_segment.items()
        for lender in range(6)
        for action in [3] * lender + [1] * 20 + [6] * 3
    ]
    assignments = peer_groups(frame(spark, "loan_applications", rows)).collect()
    pairs = {(row.lei.split()[0], row.peer_group) for row in assignments}
    assert (len(assignments), sorted(group for _, group in pairs)) == (24, [0, 1, 2, 3])


@pytest.mark.parametrize(
    ("applications", "purposes", "groups"),
    [(19, "11", []), (20, "11", [0]), (20, "112", [0, 1]), (20, "1244", [0, 1, 2])],
)
def test_peer_groups_handle_few_or_identical_lenders(
    spark, applications, purposes, groups
):
    rows = [
        make_record(0, lei=str(n), loan_purpose=purpose)
        for n, purpose in enumerate(purposes)
    ]
    assignments = peer_groups(
        frame(spark, "loan_applications", rows * applications)
    ).collect()
    assert len(assignments) == (len(purposes) if groups else 0)
    assert sorted({row.peer_group for row in assignments}) == groups


def test_approval_model_fits_per_lender_effects(spark):
    actions_by_lei = {"KIND": [1] * 30 + [3] * 10, "STRICT": [1] * 10 + [3] * 30}
    rows = [
        make_record(0, lei=lei, action_taken=a)
        for lei, actions in actions_by_lei.items()
        for a in actions
    ]
    model = approval.train(frame(spark, "loan_applications", rows))
    assert dict(collect_tuples(model.lender_effects)) == pytest.approx(
        {"KIND": 0.5, "STRICT": -0.5}
    )
    scoring_rows = [
        make_record(n, lei=lei) for n, lei in enumerate(["KIND", "NEW", "STRICT"])
    ]
    scores = collect_tuples(
        approval.score(model, frame(spark, "loan_applications", scoring_rows))
    )
    assert [row[2] for row in scores] == pytest.approx([0.6225, 0.5, 0.3775], abs=1e-4)


@pytest.mark.parametrize(
    ("limit", "query"),
    [
        ("approval.MAX_PASSES", queries.approval_model),
        ("denial_odds.MAX_STEPS", queries.denial_driver_odds),
        ("peer_groups.MAX_PASSES", queries.lender_peer_groups),
    ],
)
def test_fit_raises_at_iteration_limit(spark, sample_tables, monkeypatch, limit, query):
    monkeypatch.setattr(f"lienhouse.plans.models.{limit}", 1)
    with pytest.raises(DataQualityError, match="did not converge"):
        query(spark, sample_tables)
