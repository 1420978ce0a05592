"""Small classification trees and forests, grown from a labelled table that fits in memory."""

from __future__ import annotations

import numpy as np


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int, least: int = 1, features: int | None = None,
              random: np.random.Generator | None = None) -> np.ndarray:
    """A binary tree as rows ``(feature, threshold, left row, right row, share of class 1)``.

    A node with feature -1 is a leaf. Each split lowers the Gini impurity most, among ``features``
    randomly drawn columns or all of them; ties go to the first column and the smallest threshold.
    """
    nodes: list[list[float]] = []

    def grow(rows: np.ndarray, level: int) -> int:
        here, label = len(nodes), y[rows]
        nodes.append([-1, 0.0, -1, -1, float(label.mean())])
        if level == depth or label.min() == label.max():
            return here
        columns = range(x.shape[1]) if features is None else random.choice(x.shape[1], features, replace=False)
        best = (len(rows) * label.mean() * (1 - label.mean()) - 1e-9, None, 0.0)
        for column in columns:
            order = rows[np.argsort(x[rows, column], kind="stable")]
            value, ones = x[order, column], np.cumsum(y[order])
            left = np.arange(1, len(rows))
            right, a, b = len(rows) - left, ones[:-1], ones[-1] - ones[:-1]
            cost = a * (1 - a / left) + b * (1 - b / right)
            cost[(value[1:] == value[:-1]) | (left < least) | (right < least)] = np.inf
            at = int(cost.argmin())
            if cost[at] < best[0]:
                middle = (value[at] + value[at + 1]) / 2
                best = (cost[at], column, middle if middle < value[at + 1] else value[at])  # neighbouring floats have none between
        if best[1] is not None:
            low = x[rows, best[1]] <= best[2]
            nodes[here][:2] = best[1], best[2]
            nodes[here][2] = grow(rows[low], level + 1)
            nodes[here][3] = grow(rows[~low], level + 1)
        return here

    grow(np.arange(len(y)), 0)
    return np.array(nodes)


def grow_forest(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 8, seed: int = 7) -> list[np.ndarray]:
    """Trees grown on rows drawn with replacement, each split on a random share of the columns."""
    random = np.random.default_rng(seed)
    columns = max(1, round(x.shape[1] ** 0.5))
    draws = [random.integers(0, len(y), len(y)) for _ in range(trees)]
    return [grow_tree(x[rows], y[rows], depth, 1, columns, random) for rows in draws]


def tree_scores(trees: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """The mean share of class 1 in the leaves that each row of ``x`` reaches."""
    total = np.zeros(len(x))
    for tree in trees:
        at = np.zeros(len(x), int)
        while True:
            feature = tree[at, 0].astype(int)
            inner = np.flatnonzero(feature >= 0)
            if not len(inner):
                break
            node = tree[at[inner]]
            at[inner] = np.where(x[inner, feature[inner]] <= node[:, 1], node[:, 2], node[:, 3]).astype(int)
        total += tree[at, 4]
    return total / max(len(trees), 1)
