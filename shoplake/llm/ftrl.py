"""Logistic regression over sparse presence features, learned online by FTRL-proximal."""

from __future__ import annotations

import numpy as np


def train(sets: list[np.ndarray], targets: np.ndarray, size: int, l1: float = 4.0, l2: float = 1.0, rate: float = 0.3, epochs: int = 3, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights of ``size`` features and a bias, for targets from 0 to 1.

    Every coordinate has a learning rate of its own that falls with its past gradients, and the L1 term keeps the
    weight of a feature at zero until its gradients add up to more than ``l1``.
    """
    z, squares = np.zeros(size), np.zeros(size)
    share = (targets.sum() + 0.5) / (len(targets) + 2)
    bias, bias_squares = float(np.log(share / (1 - share))), 1.0
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(sets)):
            at = sets[i]
            total, squared = z[at], squares[at]
            weight = np.where(np.abs(total) <= l1, 0.0, (np.sign(total) * l1 - total) / ((1 + np.sqrt(squared)) / rate + l2))
            gradient = 1 / (1 + np.exp(-np.clip(bias + weight.sum(), -50, 50))) - targets[i]
            grown = squared + gradient * gradient
            z[at] = total + gradient - (np.sqrt(grown) - np.sqrt(squared)) / rate * weight
            squares[at] = grown
            bias_squares += gradient * gradient
            bias -= rate * gradient / np.sqrt(bias_squares)
    weights = np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(squares)) / rate + l2))
    return weights, bias
