"""Task-local training of an additive model by cyclic gradient boosting of shallow trees on binned features.

A term is a lookup table over the bins of one or two features. Each tree covers a single term, so it is
fitted on that term's gradient histogram and added to the table. The trees themselves are not stored.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class BoostingConfig(NamedTuple):
    """Each round fits one tree of ``depth`` levels per term. ``shrinkage`` is an L2 penalty that damps small leaves."""

    n_rounds: int = 30
    learning_rate: float = 0.1
    depth: int = 2
    shrinkage: float = 5.0


def sigmoid(logit: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return (1 + np.tanh(logit / 2)) / 2


def fit_boosted_terms(
    term_bins: Sequence[np.ndarray],
    shape: tuple,
    label: np.ndarray,
    logit: np.ndarray,
    config: BoostingConfig,
) -> np.ndarray:
    """Fit one flattened lookup table of the given ``shape`` per term, boosting from ``logit`` to predict ``label``.

    ``term_bins`` holds each row's flat bin index for each term. Small round-robin updates let correlated
    terms share an effect, whereas one large update would attribute all of it to the first term.
    """
    tables = np.zeros((len(term_bins), np.prod(shape)))
    logit = logit.copy()
    for _ in range(config.n_rounds):
        for table, bin_indices in zip(tables, term_bins):
            step = (
                config.learning_rate
                * _fit_tree(
                    _gradient_histogram(bin_indices, shape, label, logit),
                    config.depth,
                    config.shrinkage,
                ).ravel()
            )
            table += step
            logit += step[bin_indices]
    return tables


def interaction_strength(
    bin_indices: np.ndarray,
    shape: tuple,
    label: np.ndarray,
    logit: np.ndarray,
    config: BoostingConfig,
) -> float:
    """Estimate the loss reduction from a single tree over a pair of features (Lou et al., KDD 2013)."""
    histogram = _gradient_histogram(bin_indices, shape, label, logit)
    return float(
        (histogram[0] * _fit_tree(histogram, config.depth, config.shrinkage)).sum()
    )


def _gradient_histogram(
    bin_indices: np.ndarray, shape: tuple, label: np.ndarray, logit: np.ndarray
) -> np.ndarray:
    """Sum the residuals and Hessians of the logistic loss per bin."""
    prob = sigmoid(logit)
    sums = [
        np.bincount(bin_indices, weights, np.prod(shape))
        for weights in (label - prob, prob * (1 - prob))
    ]
    return np.reshape(sums, (2, *shape))


def _fit_tree(histogram: np.ndarray, depth: int, shrinkage: float) -> np.ndarray:
    """Fit a greedy tree to a histogram and return the Newton step of each bin's leaf."""
    residual, hessian = histogram.reshape(2, -1).sum(axis=1)
    best_gain, best_split = residual**2 / (hessian + shrinkage), None
    for axis in range(1, histogram.ndim) if depth else ():
        left = (
            np.moveaxis(histogram, axis, 1)
            .reshape(2, histogram.shape[axis], -1)
            .sum(axis=2)
            .cumsum(axis=1)[:, :-1]
        )
        gains = left[0] ** 2 / (left[1] + shrinkage) + (residual - left[0]) ** 2 / (
            hessian - left[1] + shrinkage
        )
        if gains.max(initial=0) > best_gain:
            best_gain, best_split = gains.max(), ([gains.argmax() + 1], axis)
    if best_split is None:
        return np.full(histogram.shape[1:], residual / (hessian + shrinkage))
    return np.concatenate(
        [
            _fit_tree(child, depth - 1, shrinkage)
            for child in np.split(histogram, *best_split)
        ],
        best_split[1] - 1,
    )
