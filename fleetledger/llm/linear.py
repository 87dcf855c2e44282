"""Small linear classifiers, fitted by Newton's method."""

from collections.abc import Callable

import numpy as np

# Maps signed margins to each sample's loss and its first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_STEPS = 50
_BIAS_PENALTY = 1e-3


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first and second derivatives."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the logistic function element-wise."""
    return 0.5 * (1 + np.tanh(values / 2))


def logistic(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def fit_linear(
    features: np.ndarray,
    is_positive: np.ndarray,
    sample_weights: np.ndarray,
    loss: Loss,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the sample-weighted loss plus an L2 penalty of ``||weights||^2 / 2``."""
    signs = np.where(is_positive, 1, -1).astype(features.dtype)[:, None]
    signed_features = np.hstack([features, np.ones_like(signs)])
    signed_features *= signs
    penalty = np.append(np.ones(features.shape[1]), _BIAS_PENALTY)

    def evaluate_loss(params: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return loss(signed_features @ params.astype(signed_features.dtype))

    def objective(params: np.ndarray) -> float:
        return penalty @ params**2 / 2 + sample_weights @ evaluate_loss(params)[0]

    weights = np.zeros(signed_features.shape[1])
    for _ in range(_MAX_STEPS):
        _, slopes, curvatures = evaluate_loss(weights)
        support = signed_features[curvatures > 0]
        support *= np.sqrt(sample_weights * curvatures)[curvatures > 0, None]
        gradient = (
            penalty * weights
            + (sample_weights * slopes).astype(signed_features.dtype) @ signed_features
        )
        step = np.linalg.solve(support.T @ support + np.diag(penalty), gradient)
        current_objective = objective(weights)
        if gradient @ step <= 1e-4 * (1 + current_objective):
            break
        while objective(weights - step) > current_objective:
            step /= 2
        weights -= step
    return weights[:-1], float(weights[-1])
