"""Baseline approval model, trained on earlier years and evaluated on a later holdout year.

Features are limited to what is known at application time. Rates, costs and denial reasons are set
after the decision and would cause target leakage. Race, sex, ethnicity and age are deliberately
excluded.

A logistic regression is fitted on the application features, then a per-lender effect adjusts the
log-odds. Lender effects are stored in a lookup table, which avoids hash collisions between lenders
at any cardinality.
"""

import logging
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lienhouse.errors import DataQualityError, InvalidInputError
from lienhouse.functions.cells import number
from lienhouse.functions.sql import alias_exprs
from lienhouse.operators.joins import lookup_join
from lienhouse.operators.measures import COUNTS, IS_CREDIT_DECISION
from lienhouse.operators.numbering import number_rows
from lienhouse.sources.releases import Release

logger = logging.getLogger(__name__)

MODEL_DIR = "model"
LENDER_EFFECTS = "lender_effects"


def _log_band(amount: str) -> str:
    """Build SQL for log-scale buckets, two per doubling, to limit the influence of outliers."""
    return f"floor(2 * log2(IF({amount} < 1, 1, {amount})))"


# All features are categorical, with missing values as their own category. Feature hashing needs no
# pass to build a vocabulary, keeps the model size fixed, and handles values unseen in training.
FEATURES = {
    "income_band": _log_band("income"),
    "amount_band": _log_band("loan_amount"),
    "value_band": _log_band(number("property_value")),
    "leverage_band": _log_band("try_divide(loan_amount, income)"),
    "ltv_band": f"width_bucket({number('loan_to_value_ratio')}, 110, 50, 12)",
    "debt_to_income_ratio": "debt_to_income_ratio",
    "loan_type": "loan_type",
    "loan_purpose": "loan_purpose",
    "lien_status": "lien_status",
    "occupancy_type": "occupancy_type",
    "construction_method": "construction_method",
    "state_code": "state_code",
}
_NUM_HASH_FEATURES = 2**14
# Ridge penalty in units of decisions: a category needs dozens for its weight to move far from 0.
_PRIOR_WEIGHT = 10.0
# Training fails if it has not converged to Spark's default tolerance within this many iterations.
MAX_PASSES = 2_000


class ApprovalModel(NamedTuple):
    """The fitted regression and a log-odds offset (`lender_effect`) per `lei` seen in training."""

    regression: LogisticRegressionModel
    lender_effects: DataFrame

    @classmethod
    def read(cls, release: Release) -> "ApprovalModel":
        """Load the model from a release."""
        return cls(
            LogisticRegressionModel.load(release.path(MODEL_DIR)),
            release.read(LENDER_EFFECTS),
        )

    def write(self, release: Release) -> None:
        """Save the model to a release."""
        self.regression.save(release.path(MODEL_DIR))
        release.write(LENDER_EFFECTS, self.lender_effects)


class ScoringResult(NamedTuple):
    """Scored decisions for the holdout year and their metrics from `evaluate_scores`."""

    scores: DataFrame
    quality: Row


def train_and_score(records: DataFrame, year: int, output: str) -> ScoringResult:
    """Train on decisions before `year`, then score that year's decisions with the saved model.

    The published release contains `model`, `lender_effects`, `scores` and `quality`.
    """
    decisions = records.filter(IS_CREDIT_DECISION)
    release = Release.draft(records.sparkSession, output)
    train(decisions.filter(f"activity_year < {year}")).write(release)
    model = ApprovalModel.read(release)
    scores = release.write(
        "scores", score(model, decisions.filter(f"activity_year = {year}"))
    )
    (metrics,) = release.write("quality", evaluate_scores(scores)).collect()
    release.publish()
    logger.info("Approval model on %d: %s", year, metrics.asDict())
    return ScoringResult(scores, metrics)


def train(decisions: DataFrame) -> ApprovalModel:
    """Fit a ridge logistic regression of approval on hashed features, then the lender effects.

    Decisions with the same features and label are aggregated into one weighted example, so each
    iteration scans fewer rows. A lender's effect is the sum of its residuals divided by their
    total variance, shrunk by the same penalty.
    """
    count = decisions.count()
    if not count:
        raise InvalidInputError("There are no earlier credit decisions to learn from")
    weighted_examples = (
        _build_categorical_features(decisions)
        .groupBy(*FEATURES, F.expr("double(approved) AS label"))
        .count()
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_WEIGHT / count,
        standardization=False,
        maxIter=MAX_PASSES,
    ).fit(_hash_features(weighted_examples))
    if regression.summary.totalIterations >= MAX_PASSES:
        raise DataQualityError(
            f"The approval model did not converge in {MAX_PASSES} passes"
        )
    effect = f"sum(double(approved) - chance) / (sum(chance * (1 - chance)) + {_PRIOR_WEIGHT})"
    by_lender = _predict_probability(regression, decisions).groupBy("lei")
    return ApprovalModel(
        regression, by_lender.agg(F.expr(f"{effect} AS lender_effect"))
    )


def score(model: ApprovalModel, decisions: DataFrame) -> DataFrame:
    """Return each decision's outcome and `approval_probability`; unseen lenders get no offset."""
    predictions = _predict_probability(model.regression, decisions)
    adjusted_probability = (
        "chance / (chance + (1 - chance) * exp(-coalesce(lender_effect, 0)))"
    )
    return lookup_join(
        predictions, model.lender_effects, ["lei"], salt_by=["record_id"]
    ).selectExpr(
        "record_id", "approved", f"{adjusted_probability} AS approval_probability"
    )


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, Brier score, and predicted and actual approval rates.

    The AUC is exact, computed from the Mann-Whitney U statistic with average ranks for ties.
    """
    ranked = number_rows(scores, ["approval_probability", "record_id"], "place")
    score_groups = ranked.groupBy("approval_probability").agg(
        F.expr("double(count_if(approved)) AS yes"),
        F.expr("double(count_if(NOT approved)) AS no"),
        F.expr("avg(place) AS place"),
        F.expr(
            "sum(power(approval_probability - double(approved), 2)) AS squared_error"
        ),
    )
    u_statistic = "sum(yes * place) - sum(yes) * (sum(yes) + 1) / 2"
    return score_groups.selectExpr(
        "bigint(coalesce(sum(yes + no), 0)) AS scored_decisions",
        f"try_divide({u_statistic}, sum(yes) * sum(no)) AS area_under_roc",
        "sum(squared_error) / sum(yes + no) AS brier_score",
        "sum((yes + no) * approval_probability) / sum(yes + no) AS mean_probability",
        "sum(yes) / sum(yes + no) AS approved_share",
    )


def _predict_probability(
    regression: LogisticRegressionModel, decisions: DataFrame
) -> DataFrame:
    probability = vector_to_array(col("probability"))[1]
    scored = regression.transform(
        _hash_features(_build_categorical_features(decisions))
    )
    return scored.select("record_id", "lei", "approved", probability.alias("chance"))


def _build_categorical_features(decisions: DataFrame) -> DataFrame:
    feature_exprs = {
        name: f"coalesce(string({expr}), 'missing')" for name, expr in FEATURES.items()
    }
    approved = f"NOT ({COUNTS['denials']}) AS approved"
    return decisions.selectExpr(
        "record_id", "lei", approved, *alias_exprs(feature_exprs)
    )


def _hash_features(features: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=[*FEATURES], outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hasher.transform(features)
