"""Gradient-boosted trees on small integer features, trained on a bounded sample and scored in SQL."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_L2_REGULARIZATION = 1.0
_MIN_SPLIT_GAIN = 0.05


@dataclass(frozen=True)
class Split:
    """A decision node. Rows whose ``feature`` is at most ``limit`` go to ``low``. Leaves are floats."""

    feature: int
    limit: int
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier whose log odds are ``slope`` times the sum of the tree outputs, plus ``offset``."""

    trees: tuple[Split | float, ...]
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        max_depth: int = 5,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit by Newton boosting on logistic loss (Friedman, Hastie and Tibshirani, 2000). Features must be >= 0."""
        trees, margins = [], np.zeros(len(labels))
        for _ in range(num_trees):
            probs = _sigmoid(margins)
            trees.append(
                _grow_tree(
                    features,
                    labels - probs,
                    probs * (1 - probs),
                    max_depth,
                    learning_rate,
                )
            )
            margins += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Apply Platt scaling on held-out rows, regularized toward the identity in case the sample is small."""
        inputs = np.column_stack([self._margins(features), np.ones(len(labels))])
        identity = weights = np.array([1.0, 0.0])
        for _ in range(50):
            probs = _sigmoid(inputs @ weights)
            hessian = inputs.T * (
                probs * (1 - probs)
            ) @ inputs + _L2_REGULARIZATION * np.eye(2)
            gradient = inputs.T @ (labels - probs) - _L2_REGULARIZATION * (
                weights - identity
            )
            weights = weights + np.linalg.solve(hessian, gradient).clip(-0.1, 0.1)
        return BoostedTrees(self.trees, *weights.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self._margins(features) + self.offset)

    def sql(self, features: str) -> str:
        """Return a SQL expression that computes the predicted probability from the array ``features``."""

        def tree_to_sql(tree: Split | float) -> str:
            if not isinstance(tree, Split):
                return f"{tree!r}D"
            return f"if({features}[{tree.feature}] <= {tree.limit}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

        return f"1D / (1D + exp(-({self.slope!r}D * ({' + '.join(map(tree_to_sql, self.trees))}) + {self.offset!r}D)))"

    def _margins(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    return np.where(
        features[:, tree.feature] <= tree.limit,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    leaf_value = round(
        float(learning_rate * residual_sum / (hessian_sum + _L2_REGULARIZATION)), 4
    )
    if max_depth == 0 or len(features) < 2:
        return leaf_value
    num_features = features.shape[1]
    num_bins = features.max() + 1
    bin_indices = (features + np.arange(num_features) * num_bins).ravel()
    left_residual, left_hessian = (
        np.bincount(
            bin_indices, np.repeat(row_values, num_features), num_features * num_bins
        )
        .reshape(num_features, num_bins)
        .cumsum(axis=1)
        for row_values in (residuals, hessians)
    )
    gains = left_residual**2 / (left_hessian + _L2_REGULARIZATION) + (
        residual_sum - left_residual
    ) ** 2 / (hessian_sum - left_hessian + _L2_REGULARIZATION)
    feature, threshold = np.unravel_index(gains.argmax(), gains.shape)
    if (
        gains[feature, threshold] - residual_sum**2 / (hessian_sum + _L2_REGULARIZATION)
        < _MIN_SPLIT_GAIN
    ):
        return leaf_value
    is_left = features[:, feature] <= threshold
    left, right = (
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_left, ~is_left)
    )
    return Split(int(feature), int(threshold), left, right)
