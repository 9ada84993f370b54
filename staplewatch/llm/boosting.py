"""Gradient-boosted trees trained on a bounded sample and evaluated as SQL expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

MAX_BINS = 32
L2_REGULARISATION = 1.0
MIN_GAIN = 0.01


class Split(NamedTuple):
    """A tree node routing rows with feature <= threshold to ``low``. Float children are leaves."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log odds of the positive class."""

    trees: Sequence[Split | float]

    def margin(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of features."""

        def predict(node: Split | float) -> np.ndarray:
            if not isinstance(node, Split):
                return np.full(len(features), node)
            is_low = features[:, node.feature] <= node.threshold
            return np.where(is_low, predict(node.low), predict(node.high))

        return sum(map(predict, self.trees))

    def margin_sql(self, feature_exprs: Sequence[str]) -> str:
        """Build a SQL expression for the log odds from each feature's SQL expression."""

        def to_sql(node: Split | float) -> str:
            if not isinstance(node, Split):
                return f"{node!r}D"
            is_low = f"{feature_exprs[node.feature]} <= {node.threshold!r}D"
            return f"if({is_low}, {to_sql(node.low)}, {to_sql(node.high)})"

        def build_sum(terms: list[str]) -> str:
            # A balanced sum keeps the expression shallow for the optimiser.
            mid = len(terms) // 2
            return (
                f"({build_sum(terms[:mid])} + {build_sum(terms[mid:])})"
                if mid
                else terms[0]
            )

        return build_sum([to_sql(tree) for tree in self.trees])


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 30,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees by minimising logistic loss with Newton steps on binned features.

    Empty training data yields a model that always predicts a probability of 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return BoostedTrees([bias])
    bin_edges = [_compute_bin_edges(column) for column in features.T]
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)]
    )
    flat_bins = bins + MAX_BINS * np.arange(len(bin_edges))
    margin = np.full(len(labels), bias)

    def grow_tree(rows: np.ndarray, depth: int) -> Split | float:
        predicted = sigmoid(margin[rows])
        residual = labels[rows] - predicted
        hess = predicted * (1 - predicted)
        if depth:
            low_residual, low_hess = (
                np.bincount(
                    flat_bins[rows].ravel(),
                    np.repeat(values, len(bin_edges)),
                    MAX_BINS * len(bin_edges),
                )
                .reshape(-1, MAX_BINS)
                .cumsum(axis=1)
                for values in (residual, hess)
            )
            scores = low_residual**2 / (low_hess + L2_REGULARISATION)
            scores += (residual.sum() - low_residual) ** 2 / (
                hess.sum() - low_hess + L2_REGULARISATION
            )
            feature, split_bin = np.unravel_index(scores.argmax(), scores.shape)
            if scores[feature, split_bin] - scores[feature, -1] > MIN_GAIN:
                is_low = bins[rows, feature] <= split_bin
                children = (
                    grow_tree(subset, depth - 1)
                    for subset in (rows[is_low], rows[~is_low])
                )
                return Split(
                    int(feature), float(bin_edges[feature][split_bin]), *children
                )
        leaf = float(learning_rate * residual.sum() / (hess.sum() + L2_REGULARISATION))
        margin[rows] += leaf
        return leaf

    return BoostedTrees(
        [
            bias,
            *(grow_tree(np.arange(len(labels)), max_depth) for _ in range(num_trees)),
        ]
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return fewer than ``MAX_BINS`` thresholds, each a midpoint of adjacent distinct values."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    quantiles = np.quantile(values, np.arange(1, MAX_BINS) / MAX_BINS)
    return np.unique(midpoints.take(np.searchsorted(midpoints, quantiles), mode="clip"))
