"""Gradient-boosted trees that are fitted on a bounded sample and applied as a plain SQL expression."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    """An inner node: rows whose feature is at most ``limit`` go to ``low``. A leaf is a number."""

    feature: int
    limit: int
    low: Split | float
    high: Split | float


class Forest(NamedTuple):
    """Trees whose leaves sum to a margin, and the line that turns margins into calibrated log-odds."""

    trees: list[Split | float]
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Each row's sum of leaves."""
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Each row's probability."""
        return _sigmoid(self.slope * self.margins(features) + self.intercept)

    def probabilities(self, feature_arrays: Column) -> Column:
        """``predict`` as an expression: an array of probabilities for an array of feature arrays."""
        margin = " + ".join(map(_tree_to_sql, self.trees))
        formula = (
            f"x -> 1 / (1 + exp(-({self.slope!r}D * ({margin}) + {self.intercept!r}D)))"
        )
        return F.call_function("transform", feature_arrays, F.expr(formula))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _predict_tree(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    return np.where(
        features[:, tree.feature] <= tree.limit,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )


def _tree_to_sql(tree: Split | float) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"if(x[{tree.feature}] <= {tree.limit}, {_tree_to_sql(tree.low)}, {_tree_to_sql(tree.high)})"


def _fit_tree(
    features: np.ndarray, steps: np.ndarray, curvatures: np.ndarray, depth: int
) -> Split | float:
    """The tree that most lowers a second-order estimate of the loss, with a penalty of 1 on each leaf."""
    step, curvature = steps.sum(), curvatures.sum()
    best_gain = step**2 / (curvature + 1) + 0.01
    best = None
    for feature, values in enumerate(features.T if depth and len(steps) else ()):
        low_step, low_curvature = (
            np.cumsum(np.bincount(values, weights)) for weights in (steps, curvatures)
        )
        gains = low_step**2 / (low_curvature + 1) + (step - low_step) ** 2 / (
            curvature - low_curvature + 1
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best = (feature, int(gains.argmax()))
    if best is None:
        return round(float(step / (curvature + 1)), 4)
    low = features[:, best[0]] <= best[1]
    return Split(
        *best,
        *(
            _fit_tree(features[side], steps[side], curvatures[side], depth - 1)
            for side in (low, ~low)
        ),
    )


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 24,
    depth: int = 4,
    rate: float = 0.5,
) -> Forest:
    """Boost trees for the logistic loss. Features are small, non-negative integers."""
    grown, margins = [], np.zeros(len(labels))
    for _ in range(trees):
        predicted = _sigmoid(margins)
        grown.append(
            _fit_tree(
                features,
                rate * (labels - predicted),
                predicted * (1 - predicted),
                depth,
            )
        )
        margins += _predict_tree(grown[-1], features)
    return Forest(grown)


def calibrate_forest(
    forest: Forest, features: np.ndarray, labels: np.ndarray
) -> Forest:
    """Platt scaling on rows that the trees have not seen, drawn towards no change if they are few."""
    design = np.stack((forest.margins(features), np.ones(len(labels))), axis=1)
    unchanged = line = np.array([1.0, 0.0])
    # A quarter bounds the logistic curvature, so no step can overshoot.
    curvature = design.T @ design / 4 + np.eye(2)
    for _ in range(500):
        line = line + np.linalg.solve(
            curvature,
            design.T @ (labels - _sigmoid(design @ line)) - (line - unchanged),
        )
    return Forest(forest.trees, *map(float, line))


def select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """The least threshold from one half up above which the held-out rows reach the precision."""
    options = np.unique(np.append(probabilities[probabilities > 0.5], 0.5))
    chosen = (labels[probabilities > option] for option in options)
    return next(
        float(option)
        for option, own in zip(options, chosen)
        if own.sum() >= precision * len(own)
    )
