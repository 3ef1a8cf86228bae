"""Gradient-boosted trees and isotonic calibration for a bounded sample of dense features."""

from dataclasses import dataclass

import numpy as np

# Added to each leaf's Hessian sum to shrink the values of leaves with few samples.
_L2_REGULARIZATION = 1.0
_NUM_THRESHOLDS = 63


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


@dataclass(frozen=True)
class BoostedTrees:
    """Full binary trees stored one per row. Node `i` has children `2i + 1` and `2i + 2`."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        rising: bool = False,
        num_trees: int = 50,
        depth: int = 3,
        learning_rate: float = 0.2,
    ) -> "BoostedTrees":
        """Minimize logistic loss using Newton steps and histogram-based split finding.

        If `rising` is true, apply a monotonic constraint to each split: the child with the higher
        feature values never gets the lower Newton step.
        """
        candidates = np.stack(
            [_compute_split_thresholds(column) for column in samples.T]
        )
        bins = np.stack(
            [edges.searchsorted(column) for edges, column in zip(candidates, samples.T)]
        )
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        margins = np.full(len(samples), prior)
        sample_idx = np.arange(len(samples))
        features = np.zeros((num_trees, 2**depth - 1), np.int64)
        thresholds = np.zeros(features.shape)
        leaves = np.zeros((num_trees, 2**depth))
        for tree_idx in range(num_trees):
            probabilities = sigmoid(margins)
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes = np.zeros(len(samples), np.int64)
            for num_nodes in 2 ** np.arange(depth):
                feature, split_bin = _find_best_splits(
                    bins, nodes, num_nodes, residuals, hessians, rising
                )
                features[tree_idx, num_nodes - 1 : 2 * num_nodes - 1] = feature
                thresholds[tree_idx, num_nodes - 1 : 2 * num_nodes - 1] = candidates[
                    feature, split_bin
                ]
                nodes = 2 * nodes + (
                    bins[feature[nodes], sample_idx] > split_bin[nodes]
                )
            residual_sum, hessian_sum = (
                np.bincount(nodes, x, 2**depth) for x in (residuals, hessians)
            )
            leaves[tree_idx] = (
                learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION)
            )
            margins += leaves[tree_idx, nodes]
        return cls(prior, features, thresholds, leaves)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each sample."""
        num_trees, num_internal_nodes = self.features.shape
        tree_idx = np.arange(num_trees)
        sample_idx = np.arange(len(samples))[:, None]
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            goes_right = (
                samples[sample_idx, self.features[tree_idx, nodes]]
                > self.thresholds[tree_idx, nodes]
            )
            nodes = 2 * nodes + 1 + goes_right
        return self.prior + self.leaves[tree_idx, nodes - num_internal_nodes].sum(
            axis=1
        )


@dataclass(frozen=True)
class IsotonicCurve:
    """Non-decreasing least-squares fit to the labels: constant within pools, linear in between."""

    scores: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> "IsotonicCurve":
        """Fit with the pool adjacent violators algorithm. Empty input gives a constant 0 curve."""
        unique_scores, inverse, counts = np.unique(
            scores, return_inverse=True, return_counts=True
        )
        pools = []
        for score, positives, count in zip(
            unique_scores, np.bincount(inverse, labels), counts
        ):
            min_score = score
            while pools and pools[-1][2] * count >= positives * pools[-1][3]:
                min_score, _, prev_positives, prev_count = pools.pop()
                positives = positives + prev_positives
                count = count + prev_count
            pools.append((min_score, score, positives, count))
        pools = np.array(pools or [(0, 0, 0, 1)], float)
        return cls(pools[:, :2].ravel(), np.repeat(pools[:, 2] / pools[:, 3], 2))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.rates)


def _compute_split_thresholds(column: np.ndarray) -> np.ndarray:
    """Return evenly sampled midpoints between distinct values, padded with infinity."""
    unique_values = np.unique(column)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    thresholds = midpoints[:: max(1, -(-len(midpoints) // _NUM_THRESHOLDS))]
    return np.pad(
        thresholds, (0, _NUM_THRESHOLDS + 1 - len(thresholds)), constant_values=np.inf
    )


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    count: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    rising: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each of `count` nodes."""
    shape = (count, len(bins), _NUM_THRESHOLDS + 1)
    flat_idx = np.ravel_multi_index(
        (nodes, np.arange(len(bins))[:, None], bins), shape
    ).ravel()
    left_residual, left_hessian = (
        np.bincount(flat_idx, np.tile(x, len(bins)), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for x in (residuals, hessians)
    )
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    left_step = left_residual / (left_hessian + _L2_REGULARIZATION)
    right_step = right_residual / (right_hessian + _L2_REGULARIZATION)
    gain = left_residual * left_step + right_residual * right_step
    if rising:
        # The last bin, which sends every sample left, is always allowed.
        gain[..., :-1][(right_step <= left_step)[..., :-1]] = -np.inf
    return np.divmod(gain.reshape(count, -1).argmax(axis=1), shape[2])
