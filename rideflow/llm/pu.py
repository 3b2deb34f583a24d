"""Learning from positive and unlabelled rows with a non-negative risk estimate.

Only some positives are known; all other rows are unlabelled. With the share
``prior`` of positives among all rows, the risk of calling a row negative is
what the unlabelled rows show less what their hidden positives contribute:

    risk = prior * E_pos[loss(+)] + max(0, E_unl[loss(-)] - prior * E_pos[loss(-)])

The true second term can't be negative. Where a flexible model drives its
estimate below zero it is overfitting, and the step goes back uphill instead.
With the logistic loss the score estimates the probability of being positive.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ADAM = (0.9, 0.999, 1e-8)


@dataclass(frozen=True)
class Linear:
    """A linear classifier over standardised features."""

    weights: np.ndarray
    bias: float
    mean: np.ndarray
    scale: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive class, from 0 to 1."""
        return sigmoid(((rows - self.mean) / self.scale) @ self.weights + self.bias)


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40.0, 40.0)))


def estimate_prior(labels: np.ndarray) -> float:
    """Share of positives, from a random sample of judged rows; kept off 0 and 1 by one row of each kind."""
    return (float(np.sum(labels == 1)) + 1.0) / (len(labels) + 2.0)


def fit(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    *,
    positive_counts: np.ndarray | None = None,
    unlabelled_counts: np.ndarray | None = None,
    standardise: bool = True,
    steps: int = 600,
    rate: float = 0.05,
    ridge: float = 1e-4,
) -> Linear:
    """Minimise the non-negative risk by gradient descent over all given rows.

    Counts say how often each row occurs, once if they aren't given.
    Without positives or without unlabelled rows there is nothing to tell
    apart, and every row scores ``prior``.
    """
    width = positive.shape[1] if positive.ndim == 2 else unlabelled.shape[1]
    mean, scale = np.zeros(width), np.ones(width)
    start = float(np.log(prior / (1.0 - prior)))
    if not len(positive) or not len(unlabelled):
        return Linear(np.zeros(width), start, mean, scale)
    if standardise:
        mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-6
    pos = ((positive - mean) / scale).astype(np.float32)
    unl = ((unlabelled - mean) / scale).astype(np.float32)
    share_pos = np.ones(len(pos)) if positive_counts is None else positive_counts
    share_unl = np.ones(len(unl)) if unlabelled_counts is None else unlabelled_counts
    share_pos, share_unl = share_pos / share_pos.sum(), share_unl / share_unl.sum()
    theta = np.zeros(width + 1)
    theta[-1] = start
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, bias = theta[:-1].astype(np.float32), theta[-1]
        z_pos, z_unl = pos @ weights + bias, unl @ weights + bias
        negative_risk = share_unl @ np.logaddexp(0, z_unl) - prior * (share_pos @ np.logaddexp(0, z_pos))
        up_pos, up_unl = sigmoid(z_pos), sigmoid(z_unl)
        # Gradients by score: of the positive part, then of the estimated negative part.
        as_positive = prior * (up_pos - 1.0) * share_pos
        hidden, seen = -prior * up_pos * share_pos, up_unl * share_unl
        if negative_risk < 0:
            by_pos, by_unl = -hidden, -seen
        else:
            by_pos, by_unl = as_positive + hidden, seen
        slope = np.append(by_pos @ pos + by_unl @ unl + ridge * theta[:-1], by_pos.sum() + by_unl.sum())
        first = ADAM[0] * first + (1 - ADAM[0]) * slope
        second = ADAM[1] * second + (1 - ADAM[1]) * slope**2
        theta = theta - rate * (first / (1 - ADAM[0] ** step)) / (np.sqrt(second / (1 - ADAM[1] ** step)) + ADAM[2])
    return Linear(theta[:-1], float(theta[-1]), mean, scale)
