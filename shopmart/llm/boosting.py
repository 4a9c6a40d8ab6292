"""Gradient-boosted trees with isotonic calibration, for a bounded sample of dense features.

Trees are grown on histograms by Newton steps on the logistic loss (Friedman, 2001; Chen and
Guestrin, 2016). Training on such a sample takes a second, whereas MLlib would launch a job for
every level of every tree. Scoring runs inside the task that computes the features.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 1.0
# Weight of the uncalibrated probability in a score; breaks ties where the calibration is flat.
_TIE_BREAKER = 0.001


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete binary trees, one per row. Root is 1; values above a threshold go to ``2n + 1``."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each sample."""
        log_odds = np.full(len(samples), self.base)
        row_idx = np.arange(len(samples))
        num_leaves = len(self.cuts.T)
        for features, thresholds, leaves in zip(self.features, self.cuts, self.leaves):
            nodes = np.ones(len(samples), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    samples[row_idx, features[nodes]] > thresholds[nodes]
                )
            log_odds += leaves[nodes - num_leaves]
        return log_odds


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute midpoint bin edges at quantiles of the values above the minimum, which is often 0."""
    distinct = np.unique(values)
    edges = np.full(_NUM_BINS, np.inf)
    if len(distinct) > 1:
        levels = np.arange(_NUM_BINS - 1) / (_NUM_BINS - 1)
        quantiles = np.unique(
            np.quantile(values[values > distinct[0]], levels, method="lower")
        )
        edges[: len(quantiles)] = (
            quantiles + distinct[distinct.searchsorted(quantiles) - 1]
        ) / 2
    return edges


def _find_best_splits(
    bins, nodes, num_nodes, gradients, hessians
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left bin per node of a level (the top bin if gain is too low)."""

    def cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(nodes * _NUM_BINS + column, weights, num_nodes * _NUM_BINS)
            for column in bins
        ]
        return (
            np.reshape(histograms, (len(bins), num_nodes, _NUM_BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    def leaf_gain(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient**2 / (hessian + _L2_PENALTY)

    left = np.array([cumulative_histogram(gradients), cumulative_histogram(hessians)])
    parent = left[..., -1:]
    gains = (
        leaf_gain(*left) + leaf_gain(*(parent - left)) - leaf_gain(*parent)
    ).reshape(num_nodes, -1)
    features, split_bins = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return features, np.where(
        gains.max(axis=1) > _MIN_SPLIT_GAIN, split_bins, _NUM_BINS - 1
    )


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int,
    depth: int,
    learning_rate: float,
) -> TreeEnsemble:
    """Fit ``num_trees`` gradient-boosted trees, scaling each by ``learning_rate``."""
    edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.array(
        [
            thresholds.searchsorted(column)
            for thresholds, column in zip(edges, samples.T)
        ]
    )
    base_margin = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    shape = (num_trees, 1 << depth)
    row_idx = np.arange(len(samples))
    trees = TreeEnsemble(
        base_margin, np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape)
    )
    margins = np.full(len(samples), base_margin)
    for features, thresholds, leaves in zip(trees.features, trees.cuts, trees.leaves):
        probabilities, nodes = sigmoid(margins), np.zeros(len(samples), np.int64)
        derivatives = labels - probabilities, probabilities * (1 - probabilities)
        for width in 1 << np.arange(depth):
            split_features, split_bins = _find_best_splits(
                bins, nodes, width, *derivatives
            )
            features[width : 2 * width], thresholds[width : 2 * width] = (
                split_features,
                edges[split_features, split_bins],
            )
            nodes = 2 * nodes + (
                bins[split_features[nodes], row_idx] > split_bins[nodes]
            )
        gradient, hessian = (
            np.bincount(nodes, weights, len(leaves)) for weights in derivatives
        )
        leaves[:] = learning_rate * gradient / (hessian + _L2_PENALTY)
        margins += leaves[nodes]
    return trees


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression (PAVA) and return each pool's mean margin and positive rate."""
    values, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools = []
    for pool in zip(counts, np.bincount(inverse, labels), values * counts):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = tuple(map(sum, zip(pools.pop(), pool)))
        pools.append(pool)
    sizes, positives, margin_sums = np.array(pools).T
    return margin_sums / sizes, positives / sizes


@dataclass(frozen=True)
class CalibratedTrees:
    """A tree ensemble with an isotonic calibration curve that maps margins to probabilities."""

    trees: TreeEnsemble
    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        folds: np.ndarray,
        num_trees: int = 40,
        depth: int = 3,
        learning_rate: float = 0.2,
    ) -> "CalibratedTrees":
        """Fit on all samples and calibrate on out-of-fold margins."""
        trees = fit_trees(samples, labels, num_trees, depth, learning_rate)
        oof_margins = trees.margins(samples)
        for fold in np.unique(folds):
            if (is_train := folds != fold).any():
                fold_trees = fit_trees(
                    samples[is_train], labels[is_train], num_trees, depth, learning_rate
                )
                oof_margins[~is_train] = fold_trees.margins(samples[~is_train])
        return cls(trees, *fit_isotonic(oof_margins, labels))

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class for each sample."""
        margins = self.trees.margins(samples)
        calibrated = np.interp(margins, self.margins, self.chances)
        return (1 - _TIE_BREAKER) * calibrated + _TIE_BREAKER * sigmoid(margins)
