"""Regression trees: leaf assignment, Shapley values and leaf-wise growth."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

from postsignal.models.binning import Columns
from postsignal.settings import TreeSettings

# Rows are deduplicated by a bitmask with one bit per feature on a leaf's path, up to this many features.
MAX_PATTERN_BITS = 16


class Split(NamedTuple):
    """A split of ``node``. Rows go left if their ``feature`` is at most ``threshold``."""

    node: int
    feature: int
    threshold: float
    gain: float


class Tree(NamedTuple):
    """Node 0 is the root, and split i creates nodes 2i + 1 and 2i + 2. ``n_rows`` and ``values`` are per node."""

    splits: list[Split]
    n_rows: np.ndarray
    values: np.ndarray

    def __reduce__(self) -> tuple:
        """Serialise splits as plain tuples: trees ship on every pass, and Spark pickles named tuples far slower."""
        return _unpack_tree, (list(map(tuple, self.splits)), self.n_rows, self.values)

    def leaves(self, rows: Columns) -> np.ndarray:
        """Return the leaf node ID of each row."""
        node_ids = np.zeros(rows.n_rows, np.min_scalar_type(2 * len(self.splits)))
        for i, (node, feature, threshold, _) in enumerate(self.splits):
            step = (rows.column(feature) > threshold).view(
                np.uint8
            ) + node_ids.dtype.type(2 * i + 1 - node)
            step *= (node_ids == node).view(np.uint8)
            node_ids += step
        return node_ids

    def members(
        self, rows: Columns, leaves: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted indices of rows in ``leaves``, and their index into ``leaves``. Reads only ancestor splits."""
        path_nodes = set(leaves)
        for i, split in reversed(list(enumerate(self.splits))):
            if path_nodes & {2 * i + 1, 2 * i + 2}:
                path_nodes.add(split.node)
        node_masks = {0: np.ones(rows.n_rows, bool)}
        for i, (node, feature, threshold, _) in enumerate(self.splits):
            if node in path_nodes:
                parent_mask = node_masks.pop(node)
                right_mask = parent_mask & (rows.column(feature) > threshold)
                node_masks[2 * i + 1], node_masks[2 * i + 2] = (
                    parent_mask ^ right_mask,
                    right_mask,
                )
        leaf_positions = np.zeros(rows.n_rows, np.min_scalar_type(len(leaves)))
        for position, leaf in enumerate(leaves, 1):
            leaf_positions += node_masks[leaf].view(
                np.uint8
            ) * leaf_positions.dtype.type(position)
        row_indices = np.flatnonzero(leaf_positions > 0)
        return row_indices, leaf_positions.take(row_indices).astype(np.intp) - 1

    def outputs(self, rows: Columns) -> np.ndarray:
        return self.values.take(self.leaves(rows))

    def paths(self) -> list[str]:
        """Return the path from the root to each node as a string of "L" and "R" branches."""
        paths = [""]
        for split in self.splits:
            paths += [paths[split.node] + branch for branch in "LR"]
        return paths

    def mean_output(self) -> float:
        """Return the mean prediction over the training rows."""
        is_leaf = ~np.isin(
            np.arange(len(self.values)), [split.node for split in self.splits]
        )
        return float(self.values[is_leaf] @ self.n_rows[is_leaf] / self.n_rows[0])

    def shapley_values(self, rows: Columns) -> Iterator[tuple[list[int], np.ndarray]]:
        """Yield each leaf's path features and its per-row contribution to their exact Shapley values.

        A leaf's weight in an expected output is a product over those features: an indicator that the row meets the
        conditions of a known feature, or the fraction of training rows that meet those of an unknown one. Its Shapley
        value is the integral of a polynomial (Owen, 1972), which Gauss-Legendre quadrature computes exactly.
        """
        conditions: dict[int, dict[int, tuple[float, np.ndarray]]] = {0: {}}
        for i, (node, feature, threshold, _) in enumerate(self.splits):
            parent_conditions = conditions.pop(node)
            goes_right = rows.column(feature) > threshold
            fraction, is_met = parent_conditions.get(feature, (1.0, True))
            for child, branch_mask in enumerate((~goes_right, goes_right), 2 * i + 1):
                child_condition = (
                    fraction * self.n_rows[child] / self.n_rows[node],
                    is_met & branch_mask,
                )
                conditions[child] = {**parent_conditions, feature: child_condition}
        points, weights = np.polynomial.legendre.leggauss(
            max(map(len, conditions.values())) // 2 + 1
        )
        p_known = (points[:, None, None] + 1) / 2
        for leaf, path in conditions.items():
            if path:
                fractions, is_met = map(np.array, zip(*path.values()))
                is_met, pattern_ids = _find_condition_patterns(is_met)
                factors = p_known * is_met + (1 - p_known) * fractions[:, None]
                integrals = (
                    weights[:, None, None]
                    / 2
                    * factors.prod(axis=1, keepdims=True)
                    / factors
                ).sum(axis=0)
                yield list(path), (
                    self.values[leaf] * (is_met - fractions[:, None]) * integrals
                ).take(pattern_ids, axis=1)


def _unpack_tree(splits: list[tuple], n_rows: np.ndarray, values: np.ndarray) -> Tree:
    return Tree(list(map(Split._make, splits)), n_rows, values)


def _find_condition_patterns(is_met: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the condition patterns, one per column, and each row's pattern index. Most rows share a pattern."""
    if len(is_met) > MAX_PATTERN_BITS:
        return is_met, np.arange(is_met.shape[1])
    bits = 1 << np.arange(len(is_met), dtype=np.uint16)[:, None]
    bitmasks = (is_met * bits).sum(axis=0, dtype=np.uint16).astype(np.intp)
    is_present = np.bincount(bitmasks) > 0
    return np.flatnonzero(is_present) & bits > 0, (np.cumsum(is_present) - 1).take(
        bitmasks
    )


class BestSplit(NamedTuple):
    """A node's best split, used if its gain is positive, with each side's row count and pull (negative gradient sum)."""

    gain: float
    column: int
    rank: int
    n_left: float
    left_pull: float
    n_right: float
    right_pull: float


def grow_tree(
    best_splits: Mapping[str, BestSplit], settings: TreeSettings
) -> tuple[Tree, list[int]]:
    """Repeatedly split the leaf with the highest gain, as far as ``best_splits`` (keyed by path) allows.

    Also return the splittable leaves whose best split is not computed yet. If there are none, the tree is final.
    """
    if "" not in best_splits:
        return Tree([], np.zeros(1), np.zeros(1)), [0]
    root = best_splits[""]
    nodes = [("", root.n_left + root.n_right, root.left_pull + root.right_pull)]
    splits, pending, queue = [], [], [(-root.gain, 0)]
    while queue and queue[0][0] < 0 and len(splits) + 1 < settings.max_leaves:
        _, node = heapq.heappop(queue)
        path = nodes[node][0]
        best = best_splits[path]
        splits.append(Split(node, best.column, best.rank, best.gain))
        can_grow = (
            len(splits) + 1 < settings.max_leaves
            and len(path) + 1 != settings.max_depth
        )
        for child in (
            (path + "L", best.n_left, best.left_pull),
            (path + "R", best.n_right, best.right_pull),
        ):
            if child[0] in best_splits:
                heapq.heappush(queue, (-best_splits[child[0]].gain, len(nodes)))
            elif can_grow and child[1] >= 2 * settings.min_leaf_rows:
                pending.append(len(nodes))
            nodes.append(child)
    _, n_rows, neg_grad_sums = map(np.array, zip(*nodes))
    return (
        Tree(
            splits,
            n_rows,
            settings.learning_rate * neg_grad_sums / (n_rows + settings.leaf_penalty),
        ),
        pending,
    )
