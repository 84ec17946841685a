"""A small decision tree for tables that fit in a few lines of text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Node:
    """A split ``row[column] <= limit`` with its two sides, or a leaf with only ``label``."""

    label: int
    column: int = -1
    limit: float = 0.0
    below: Node | None = None
    above: Node | None = None


def _impurity(labels: np.ndarray) -> float:
    share = labels.mean() if len(labels) else 0.0
    return 2 * share * (1 - share) * len(labels)


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> Node:
    """Split on the column and limit that leave the least Gini impurity, until sides are pure or ``depth`` is used up."""
    label = int(2 * labels.sum() >= len(labels))
    best = (_impurity(labels) - 1e-9, -1, 0.0)
    for column in range(rows.shape[1] if depth else 0):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            side = rows[:, column] <= limit
            best = min(best, (_impurity(labels[side]) + _impurity(labels[~side]), column, float(limit)))
    _, column, limit = best
    if column < 0:
        return Node(label)
    side = rows[:, column] <= limit
    return Node(label, column, limit, grow(rows[side], labels[side], depth - 1), grow(rows[~side], labels[~side], depth - 1))


def decide(node: Node, row: tuple[float, ...]) -> int:
    """The label of the leaf that ``row`` falls into."""
    while node.column >= 0:
        node = node.below if row[node.column] <= node.limit else node.above
    return node.label
