"""Estimate denial odds ratios for ten application features, each controlling for the others.

The features are binary, so the decision and denial counts for the 1,024 combinations are
sufficient statistics for a logistic regression at any data volume. Spark aggregates the counts in
one pass, and Newton's method then computes the exact fit on the driver.
"""

import numpy as np
from pyspark.sql import DataFrame

from lienhouse.errors import DataQualityError
from lienhouse.functions.cells import number
from lienhouse.operators.measures import IS_CREDIT_DECISION, summarize
from lienhouse.sources.tables import create_small_dataframe

TERMS = {
    "low_income": "income < 50",
    "no_income": "income IS NULL",
    "high_dti": "debt_to_income_ratio IN ('50%-60%', '>60%')",
    "high_ltv": f"{number('loan_to_value_ratio')} > 95",
    "junior_lien": "lien_status = '2'",
    "improvement": "loan_purpose = '2'",
    "refinance": "loan_purpose IN ('31', '32')",
    "factory_built": "construction_method = '2'",
    "affluent_tract": f"{number('tract_to_msa_income_percentage')} >= 120",
    "minority_tract": f"{number('tract_minority_population_percent')} >= 50",
}

MAX_STEPS = 200
# Convergence threshold on the estimated loss reduction from a Newton step.
_TOLERANCE = 1e-9


def denial_odds(records: DataFrame) -> DataFrame:
    """Return the `odds_ratio` of each term and the intercept; empty unless both outcomes occur.

    A ridge penalty of half the sum of squared coefficients keeps the odds ratios of rare and
    absent terms near 1.
    """
    terms = {name: f"({predicate}) IS TRUE" for name, predicate in TERMS.items()}
    combinations = summarize(
        records.filter(IS_CREDIT_DECISION), terms, ["credit_decisions", "denials"]
    )
    table = np.array(sorted(combinations.collect()), dtype=np.int64).reshape(
        -1, len(TERMS) + 2
    )
    design = np.column_stack([np.ones(len(table), np.int64), table[:, :-2]])
    decisions, denials = table[:, -2], table[:, -1]

    rows = []
    if 0 < denials.sum() < decisions.sum():
        odds_ratios = np.exp(fit_grouped_logit(design, decisions, denials))
        rows = zip(
            ["intercept", *TERMS],
            odds_ratios.tolist(),
            (decisions @ design).tolist(),
            strict=True,
        )
    schema = "term string, odds_ratio double, decision_count bigint"
    return create_small_dataframe(records.sparkSession, list(rows), schema)


def fit_grouped_logit(
    design: np.ndarray, trials: np.ndarray, events: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic coefficients to grouped counts; column 0, the intercept, is unpenalized."""
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    coefficients = np.zeros(design.shape[1])
    for _ in range(MAX_STEPS):
        event_prob = np.exp(-np.logaddexp(0, -design @ coefficients))
        # Computed separately because 1 - event_prob loses precision when event_prob is near 1.
        non_event_prob = np.exp(-np.logaddexp(0, design @ coefficients))
        residuals = (trials - events) * event_prob - events * non_event_prob
        gradient = design.T @ residuals + penalty @ coefficients
        hessian = (design.T * trials * event_prob * non_event_prob) @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        # Damp the step so that no log-odds changes by more than 1, which prevents overshooting.
        coefficients -= step / max(1.0, np.abs(design @ step).max())
        if step @ gradient < _TOLERANCE:
            return coefficients
    raise DataQualityError(f"The odds of denial did not converge in {MAX_STEPS} steps")
