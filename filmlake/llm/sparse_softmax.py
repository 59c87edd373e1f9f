"""Sparse multinomial logistic regression for one machine, fitted on a bounded sample.

Training follows the regularised leader (McMahan et al., 2013) with an elastic-net penalty: the absolute part
sets the weights of uninformative features to exactly zero, the square part shrinks the others. A temperature
fitted on rows kept out of training then makes the probabilities match the observed frequencies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

#: One row: the number of its class, its feature numbers, their values.
Row = tuple[int, np.ndarray, np.ndarray]


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class SparseSoftmax:
    classes: list[str]
    weights: np.ndarray  # features x classes, mostly zero
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return softmax(values @ self.weights[features] / self.temperature)


def fit(
    rows: Sequence[Row],
    classes: Sequence[str],
    width: int,
    rate: float = 0.1,
    l1: float = 1.0,
    l2: float = 1.0,
    passes: int = 3,
    calibration: int = 5,
    seed: int = 7,
) -> SparseSoftmax:
    """Fit on ``rows``; every ``calibration``-th row, in a fixed random order, only sets the temperature."""
    order = np.random.default_rng(seed).permutation(len(rows))
    held, used = order[::calibration], np.setdiff1d(order, order[::calibration], assume_unique=True)
    if len(rows) < 10 * calibration:
        held, used = order[:0], order
    z, n = np.zeros((width, len(classes))), np.zeros((width, len(classes)))

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((1 + np.sqrt(ni)) / rate + l2))

    for k in range(passes):
        for i in np.random.default_rng(seed + k).permutation(used):
            label, at, x = rows[i]
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            error = softmax(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            more = ni + g * g
            z[at] = zi + g - (np.sqrt(more) - np.sqrt(ni)) / rate * w
            n[at] = more
    model = SparseSoftmax(list(classes), weights(z, n).astype(np.float32))
    if len(held):
        logits = np.stack([rows[i][2] @ model.weights[rows[i][1]] for i in held])
        model.temperature = best_temperature(logits, np.array([rows[i][0] for i in held]))
    return model


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature in 0.05..20 with the smallest log loss, by golden-section search on its logarithm."""

    def loss(t: float) -> float:
        return -np.log(softmax(logits / np.exp(t))[np.arange(len(labels)), labels] + 1e-12).mean()

    low, high, part = np.log(0.05), np.log(20.0), (5**0.5 - 1) / 2
    while high - low > 1e-3:
        a, b = high - part * (high - low), low + part * (high - low)
        low, high = (low, b) if loss(a) < loss(b) else (a, high)
    return float(np.exp((low + high) / 2))
