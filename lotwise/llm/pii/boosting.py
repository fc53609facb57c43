"""Gradient-boosted trees that are fitted on a bounded sample and applied as an SQL expression."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from lotwise.llm.attention import sigmoid

_DEPTH = 4
_TREES = 60
_SHRINKAGE = 0.3
_DAMPING = 1.0
_NEWTON_STEPS = 25


class Tree(NamedTuple):
    """A complete binary tree. Node ``n`` goes to ``2n + 2`` if its feature exceeds its threshold."""

    features: list[int]
    limits: list[int]
    leaves: list[float]

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        node = np.zeros(len(rows), np.int64)
        for _ in range(_DEPTH):
            values = rows[np.arange(len(rows)), np.take(self.features, node)]
            node = 2 * node + 1 + (values > np.take(self.limits, node))
        return np.take(self.leaves, node - len(self.features))


class Forest(NamedTuple):
    """A tree ensemble whose linearly calibrated sum is the log-odds of the positive class."""

    trees: list[Tree]
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> "Forest":
        """Fit by minimising the logistic loss. Features must be small non-negative integers."""
        trees, margins = [], np.zeros(len(rows))
        for _ in range(_TREES):
            probs = sigmoid(margins)
            trees.append(_grow_tree(rows, labels - probs, probs * (1 - probs)))
            margins += trees[-1].predict(rows)
        return cls(trees)

    def calibrated(self, rows: np.ndarray, labels: np.ndarray) -> "Forest":
        """Return a copy calibrated on held-out rows with Platt scaling (Platt, 1999)."""
        inputs = np.column_stack([self._margins(rows), np.ones(len(rows))])
        num_positive = labels.sum()
        targets = np.where(
            labels,
            (num_positive + 1) / (num_positive + 2),
            1 / (len(labels) - num_positive + 2),
        )
        coefficients = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = sigmoid(inputs @ coefficients)
            hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
            coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
        return Forest(self.trees, *coefficients.tolist())

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(self.slope * self._margins(rows) + self.intercept)

    def probability(self, features: Column) -> Column:
        """Return the equivalent of :meth:`predict` as an expression over an array column."""

        def to_sql_array(values: list, suffix: str = "") -> str:
            return f"array({', '.join(f'{value}{suffix}' for value in values)})"

        tree_exprs = [
            f"named_struct('features', {to_sql_array(tree.features)}, 'limits', {to_sql_array(tree.limits)}, "
            f"'leaves', {to_sql_array(tree.leaves, 'D')})"
            for tree in self.trees
        ]

        def add_tree_output(margin: Column, tree: Column) -> Column:
            def descend(node: Column, _level: Column) -> Column:
                go_right = features[tree["features"][node]] > tree["limits"][node]
                return 2 * node + 1 + go_right.cast("int")

            node = F.aggregate(F.sequence(F.lit(1), F.lit(_DEPTH)), F.lit(0), descend)
            return margin + tree["leaves"][node - (2**_DEPTH - 1)]

        margin = F.aggregate(
            F.expr(to_sql_array(tree_exprs)), F.lit(0.0), add_tree_output
        )
        return 1 / (1 + F.exp(-self.slope * margin - self.intercept))

    def _margins(self, rows: np.ndarray) -> np.ndarray:
        return sum(tree.predict(rows) for tree in self.trees)


def _grow_tree(rows: np.ndarray, residuals: np.ndarray, hessians: np.ndarray) -> Tree:
    """Grow a tree level by level from gradient and Hessian histograms."""
    num_features = rows.shape[1]
    num_bins = rows.max(initial=0) + 1
    node, features, thresholds = np.zeros(len(rows), np.int64), [], []
    for depth in range(_DEPTH):
        shape = 2**depth, num_features, num_bins
        bin_ids = (
            (node[:, None] * num_features + np.arange(num_features)) * num_bins + rows
        ).ravel()
        grad_sum, hess_sum = (
            np.bincount(bin_ids, np.repeat(values, num_features), np.prod(shape))
            .reshape(shape)
            .cumsum(2)
            for values in (residuals, hessians)
        )
        right_grad_sum = grad_sum[..., -1:] - grad_sum
        right_hess_sum = hess_sum[..., -1:] - hess_sum
        gains = grad_sum**2 / (hess_sum + _DAMPING) + right_grad_sum**2 / (
            right_hess_sum + _DAMPING
        )
        feature, threshold = np.divmod(
            gains.reshape(2**depth, -1).argmax(axis=1), num_bins
        )
        node = 2 * node + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        features += feature.tolist()
        thresholds += threshold.tolist()
    grad_sum, hess_sum = (
        np.bincount(node, values, 2**_DEPTH) for values in (residuals, hessians)
    )
    return Tree(
        features, thresholds, (_SHRINKAGE * grad_sum / (hess_sum + _DAMPING)).tolist()
    )
