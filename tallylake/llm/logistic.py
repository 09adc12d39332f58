"""Penalised logistic regression on an in-memory sample, and the sigmoid function as a column expression."""

import numpy as np
from pyspark.sql import Column, functions as F

_BATCH_SIZE = 2048
_CONVERGENCE_TOLERANCE = 1e-4


def probability(log_odds: Column) -> Column:
    return (F.tanh(log_odds / 2) + 1) / 2


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (np.tanh(log_odds / 2) + 1) / 2


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    lasso: np.ndarray,
    ridge: float,
    prior: np.ndarray,
) -> np.ndarray:
    """Return the weights that minimise total log loss + ``lasso`` @ |weights| + ``ridge`` / 2 * ||weights - prior||^2.

    Takes proximal Newton steps (Friedman, Hastie and Tibshirani, 2010) until convergence. Each step reduces
    the loss, which is bounded below by zero, so the loop terminates. ``ridge`` must be positive.
    """
    batches = [
        slice(start, start + _BATCH_SIZE)
        for start in range(0, len(labels), _BATCH_SIZE)
    ]

    def compute_loss(weights: np.ndarray) -> float:
        log_loss = sum(
            np.logaddexp(0, (1 - 2 * labels[batch]) * (features[batch] @ weights)).sum()
            for batch in batches
        )
        return (
            log_loss
            + lasso @ np.abs(weights)
            + ridge / 2 * np.sum((weights - prior) ** 2)
        )

    weights = prior.astype(float)
    while True:
        gradient = ridge * (weights - prior)
        hessian = ridge * np.eye(len(weights))
        for batch in batches:
            batch_features = features[batch].astype(float)
            probabilities = sigmoid(batch_features @ weights)
            gradient += batch_features.T @ (probabilities - labels[batch])
            batch_features *= np.sqrt(probabilities * (1 - probabilities))[:, None]
            hessian += batch_features.T @ batch_features
        previous_loss = compute_loss(weights)
        step = _minimise_quadratic(weights, gradient, hessian, lasso) - weights
        while (new_loss := compute_loss(weights + step)) > previous_loss:
            step /= 2
        weights = weights + step
        if previous_loss - new_loss <= _CONVERGENCE_TOLERANCE * (1 + new_loss):
            return weights


def _minimise_quadratic(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    lasso: np.ndarray,
) -> np.ndarray:
    """Minimise a lasso-penalised quadratic by coordinate descent over the active set of weights."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    max_improvement = np.inf
    while max_improvement > _CONVERGENCE_TOLERANCE:
        max_improvement = 0.0
        for index in np.flatnonzero((weights != 0) | (np.abs(gradient) > lasso)):
            curvature = hessian[index, index]
            linear_term = curvature * weights[index] - gradient[index]
            delta = (
                linear_term - min(max(linear_term, -lasso[index]), lasso[index])
            ) / curvature - weights[index]
            weights[index] += delta
            gradient += delta * hessian[index]
            max_improvement = max(max_improvement, curvature * delta**2)
    return weights
