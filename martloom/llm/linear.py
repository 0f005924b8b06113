"""Small linear and logistic models trained with numpy on bounded samples."""

from __future__ import annotations

import numpy as np


def softmax(scores: np.ndarray) -> np.ndarray:
    shifted = np.exp(scores - scores.max(axis=1, keepdims=True))
    return shifted / shifted.sum(axis=1, keepdims=True)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _descend(shape: tuple[int, ...], gradient, steps: int, rate: float) -> np.ndarray:
    """Minimise with Adam from zero; gradient gives the slope at a point."""
    at, mean, square = (np.zeros(shape, dtype=np.float32) for _ in range(3))
    for t in range(1, steps + 1):
        slope = gradient(at).astype(np.float32)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at = at - rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return at


def with_bias(features: np.ndarray) -> np.ndarray:
    return np.hstack([features, np.ones((len(features), 1), dtype=features.dtype)])


def fit_softmax(features: np.ndarray, classes: np.ndarray, n_classes: int, decay: float = 1e-5, steps: int = 150, rate: float = 0.3) -> np.ndarray:
    """Weights (features + 1, classes) of a multinomial logistic regression."""
    x, wanted = with_bias(features), np.eye(n_classes, dtype=np.float32)[classes]
    return _descend((x.shape[1], n_classes), lambda w: x.T @ (softmax(x @ w) - wanted) / len(x) + decay * w, steps, rate)


def fit_svm(features: np.ndarray, signs: np.ndarray, decay: float = 1e-5, steps: int = 150, rate: float = 0.3) -> np.ndarray:
    """Weights (features + 1) of a linear support vector machine with squared hinge loss; signs are 1 and -1."""
    x = with_bias(features)
    return _descend((x.shape[1],), lambda w: -2 * x.T @ (signs * np.maximum(0, 1 - signs * (x @ w))) / len(x) + decay * w, steps, rate)


def fit_temperature(scores: np.ndarray, classes: np.ndarray) -> float:
    """The factor on held-out scores that makes their softmax probabilities most likely."""
    if not len(scores):
        return 1.0

    def loss(factor: float) -> float:
        return -np.log(softmax(scores * factor)[np.arange(len(scores)), classes] + 1e-12).mean()

    return float(min(np.geomspace(0.05, 20, 60), key=loss))
