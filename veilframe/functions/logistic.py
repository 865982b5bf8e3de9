"""Sparse logistic regression fitted within a single Spark task.

Spark ML scales every feature to unit variance during training. With hashed features, that makes
rare features overfit long before the common ones converge, so features are left unscaled here.
"""

from collections import deque

import numpy as np

_LBFGS_HISTORY_SIZE = 8


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    l2_penalty: float,
    max_iterations: int,
    sample_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Fit a COO sparse matrix with L-BFGS. Return `num_features` weights followed by the intercept."""
    row_weights = np.ones(len(labels)) if sample_weights is None else sample_weights
    row_weights = row_weights / (row_weights.sum() or 1)

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = (
            np.bincount(row_indices, values * weights.take(col_indices), len(labels))
            + weights[-1]
        )
        errors = (sigmoid(margins) - labels) * row_weights
        loss_grad = np.append(
            np.bincount(col_indices, values * errors.take(row_indices), num_features),
            errors.sum(),
        )
        loss = row_weights @ (np.logaddexp(0, margins) - labels * margins)
        return (
            loss + l2_penalty / 2 * weights @ weights,
            loss_grad + l2_penalty * weights,
        )

    weights, history = np.zeros(num_features + 1), deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = evaluate_objective(weights)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while (candidate := evaluate_objective(weights + step))[0] > loss:
            step /= 4
        if step @ (grad_delta := candidate[1] - gradient) <= 1e-12:
            break
        history.append((step, grad_delta))
        weights, (loss, gradient) = weights + step, candidate
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (two-loop recursion; Nocedal, 1980)."""
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ gradient / (step @ grad_delta))
        gradient = gradient - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        gradient = gradient * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        gradient = gradient + step * (
            alpha - grad_delta @ gradient / (step @ grad_delta)
        )
    return gradient
