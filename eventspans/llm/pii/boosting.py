"""Gradient-boosted trees with logistic loss (Friedman, 2001), and Platt scaling to calibrate their scores.

The training set is a bounded sample, so fitting takes about a second in a single process. The model is just three
arrays, so candidates are scored in the task that found them and are never shuffled away from their texts.
"""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 32


class Forest(NamedTuple):
    """Complete binary trees, one per row.

    Node n routes to 2n + 2 if its feature exceeds its split threshold in `cuts`, and to 2n + 1 otherwise.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        tree_idx = np.arange(len(self.leaves))
        row_idx = np.arange(len(samples))[:, None]
        num_splits = self.features.shape[1]
        nodes = np.zeros((len(samples), len(tree_idx)), np.intp)
        for _ in range(num_splits.bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (
                    samples[row_idx, self.features[tree_idx, nodes]]
                    > self.cuts[tree_idx, nodes]
                )
            )
        return self.leaves[tree_idx, nodes - num_splits].sum(axis=1)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 50,
    depth: int = 5,
    learning_rate: float = 0.3,
    l2_reg: float = 1.0,
) -> Forest:
    """Fit boosted trees level by level from gradient histograms, setting leaf values with a Newton step."""
    edges = np.array([_bin_edges(column) for column in samples.T])
    bins = np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    num_splits = (1 << depth) - 1
    row_idx = np.arange(len(samples))
    forest = Forest(
        np.zeros((num_trees, num_splits), np.intp),
        np.zeros((num_trees, num_splits)),
        np.zeros((num_trees, num_splits + 1)),
    )
    margins = np.zeros(len(samples))
    for features, thresholds, leaves in zip(*forest):
        probs = sigmoid(margins)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        nodes = np.zeros(len(samples), np.intp)
        for width in (1 << level for level in range(depth)):
            feature, split_bin = _best_splits(
                nodes * _NUM_BINS + bins, width, residuals, hessians, l2_reg
            )
            (
                features[width - 1 : 2 * width - 1],
                thresholds[width - 1 : 2 * width - 1],
            ) = (feature, edges[feature, split_bin])
            nodes = 2 * nodes + (bins[feature[nodes], row_idx] > split_bin[nodes])
        residual_sum = np.bincount(nodes, residuals, num_splits + 1)
        hessian_sum = np.bincount(nodes, hessians, num_splits + 1)
        leaves[:] = learning_rate * residual_sum / (hessian_sum + l2_reg)
        margins += leaves[nodes]
    return forest


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the sigmoid slope and intercept that map held-out `margins` to calibrated probabilities (Platt, 1999)."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * (probs * (1 - probs))
        ) @ design_matrix + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return coefficients


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges at quantiles of the distinct values, so that rare values can also be split off."""
    return np.append(
        np.quantile(
            np.unique(values),
            np.arange(_NUM_BINS - 1) / (_NUM_BINS - 1),
            method="lower",
        ),
        np.inf,
    )


def _best_splits(
    histogram_indices: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    l2_reg: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin with the highest split gain for each of a level's `width` nodes."""
    residual_sum, hessian_sum = (
        np.stack(
            [
                np.bincount(idx, values, width * _NUM_BINS).reshape(width, -1)
                for idx in histogram_indices
            ],
            axis=1,
        ).cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gains = residual_sum**2 / (hessian_sum + l2_reg) + (
        residual_sum[..., -1:] - residual_sum
    ) ** 2 / (hessian_sum[..., -1:] - hessian_sum + l2_reg)
    return np.divmod(gains.reshape(width, -1).argmax(axis=1), _NUM_BINS)
