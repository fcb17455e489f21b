"""A small classification tree (CART) that compiles to a plain ``CASE`` expression.

The expression can classify array elements in place, whereas an MLlib model would require
exploding them into rows and shuffling to regroup them.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    feature: str
    threshold: float
    at_most: "Tree"
    above: "Tree"


Tree = Split | bool


def grow_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> Tree:
    """Grow a tree greedily by Gini impurity. Ties favour the earlier feature and the label False."""
    best_split = None
    best_impurity = _gini_impurity(labels.sum(), max(len(labels), 1))
    for name, values in features.items() if max_depth else ():
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        cum_positives = np.cumsum(labels[order])
        n_left = np.flatnonzero(sorted_values[1:] > sorted_values[:-1]) + 1
        n_left = n_left[(n_left >= min_leaf) & (n_left <= len(labels) - min_leaf)]
        if not len(n_left):
            continue
        left_positives = cum_positives[n_left - 1]
        impurity = _gini_impurity(left_positives, n_left) + _gini_impurity(
            cum_positives[-1] - left_positives, len(labels) - n_left
        )
        if impurity.min() < best_impurity - 1e-9:
            split_idx = n_left[impurity.argmin()]
            best_split = (
                name,
                float(sorted_values[split_idx - 1] + sorted_values[split_idx]) / 2,
            )
            best_impurity = impurity.min()
    if best_split is None:
        return bool(2 * labels.sum() > len(labels))
    return grow_tree_from_split(*best_split, features, labels, max_depth, min_leaf)


def grow_tree_from_split(
    feature: str,
    threshold: float,
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> Tree:
    """Grow a tree from the given root split. An empty branch is trained on its sibling's rows."""

    def grow_branch(mask: np.ndarray) -> Tree:
        mask = mask if mask.any() else ~mask
        branch_features = {name: values[mask] for name, values in features.items()}
        return grow_tree(branch_features, labels[mask], max(max_depth - 1, 0), min_leaf)

    is_left = features[feature] <= threshold
    left = grow_branch(is_left)
    right = grow_branch(~is_left)
    return left if left == right else Split(feature, threshold, left, right)


def predict(tree: Tree, features: Mapping[str, Column]) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    is_left = features[tree.feature] <= tree.threshold
    return when(is_left, predict(tree.at_most, features)).otherwise(
        predict(tree.above, features)
    )


def _gini_impurity(
    n_positives: np.ndarray | int, n_rows: np.ndarray | int
) -> np.ndarray | float:
    return n_positives * (n_rows - n_positives) / n_rows
