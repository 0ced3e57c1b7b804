"""Linear SVM training on a bounded sample, with Platt scaling to calibrate its margins."""

from typing import NamedTuple

import numpy as np

from lienhouse.errors import DataQualityError

# Training stops once the duality gap is at most this fraction of the primal loss.
TOLERANCE = 0.01
MAX_SWEEPS = 5000


class Example(NamedTuple):
    """A sparse vector with unique indices in `features` and a class label of +1 or -1."""

    features: np.ndarray
    values: np.ndarray
    sign: int


def fit_hinge_loss(
    examples: list[Example], width: int, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise half their squared L2 norm plus `cost` times the hinge loss.

    Each step optimises one example's dual variable, as in Hsieh et al., "A Dual Coordinate Descent
    Method for Large-scale Linear SVM" (2008). Each sweep skips examples whose dual variable is
    already optimal at a bound.
    """
    weights, bias = np.zeros(width), 0.0
    duals = np.zeros(len(examples))
    hessian_diag = [float(example.values @ example.values) + 1 for example in examples]
    rng = np.random.default_rng(0)

    def margin_violation(example: Example) -> float:
        return 1 - example.sign * (weights[example.features] @ example.values + bias)

    for _ in range(MAX_SWEEPS):
        violations = np.array([margin_violation(example) for example in examples])
        l2_penalty = (weights @ weights + bias * bias) / 2
        loss = l2_penalty + cost * np.maximum(violations, 0).sum()
        if loss - (duals.sum() - l2_penalty) <= TOLERANCE * loss:
            return weights, bias
        active_set = np.flatnonzero(np.where(violations > 0, duals < cost, duals > 0))
        for row in rng.permutation(np.resize(active_set, len(examples))).tolist():
            example = examples[row]
            new_dual = min(
                max(duals[row] + margin_violation(example) / hessian_diag[row], 0), cost
            )
            if step := (new_dual - duals[row]) * example.sign:
                weights[example.features] += step * example.values
                bias += step
                duals[row] = new_dual
    raise DataQualityError(
        f"The support vector machine did not converge in {MAX_SWEEPS} sweeps"
    )


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept of a sigmoid that maps margins to positive-class probabilities.

    Targets are smoothed as in Platt, "Probabilistic Outputs for Support Vector Machines" (1999),
    so the solution stays finite even when the classes are perfectly separable.
    """
    num_positive = np.count_nonzero(is_positive)
    num_negative = len(margins) - num_positive
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        return (np.logaddexp(0, inputs @ params) - targets * (inputs @ params)).sum()

    params = np.zeros(2)
    while True:
        probs = sigmoid(inputs @ params)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        while log_loss(params + step) > log_loss(params):
            step /= 2
        if log_loss(params) - log_loss(params + step) < 1e-9:
            return float(params[0]), float(params[1])
        params += step


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(values / 2)) / 2
