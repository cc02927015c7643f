"""Single-machine reference implementations used to validate the distributed models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from postsignal.queries import inputs_sql as sql
from postsignal.queries.embeddings_sql import STACKED_FEATURES
from postsignal.settings import TreeSettings
from tests.compare import run_sql


@dataclass
class FeatureMatrix:
    """Dense feature matrix ``x`` with one row per post in ``posts``."""

    posts: pd.DataFrame
    names: list[str]
    x: np.ndarray

    @property
    def is_test(self) -> np.ndarray:
        return self.posts.is_test.to_numpy()

    def training(self, log1p: bool = True) -> tuple[np.ndarray, np.ndarray]:
        ups = self.posts.ups[~self.is_test].to_numpy(float)
        return self.x[~self.is_test], np.log1p(ups) if log1p else ups

    def test_outputs(self, weights: np.ndarray, intercept: float) -> pd.Series:
        return pd.Series(
            self.x[self.is_test] @ weights + intercept, self.posts.index[self.is_test]
        )


def _load_posts_and_weights(
    data_dir: str, chars: bool, split: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    weight_queries = [
        sql.weights(sql.word_counts("split"), sql.word_vocabulary("training"))
    ]
    if chars:
        weight_queries.append(
            sql.weights(
                sql.char_counts("split"),
                sql.vocabulary(sql.char_counts("training"), "training"),
            )
        )
    split_ctes = f"with split as {split}, training as (from split where not is_test)"
    entries = run_sql(
        f"{split_ctes} from ({' union all '.join(weight_queries)})", data_dir
    ).to_pandas()
    return (
        run_sql(f"{split_ctes} from split", data_dir).to_pandas().set_index("id"),
        entries,
    )


def predict_kernel_ridge(data_dir: str) -> pd.Series:
    """Return exact test-set ridge predictions on word and character features, using the posts' Gram matrix."""
    posts, entries = _load_posts_and_weights(data_dir, True, sql.SPLIT)
    is_test = posts.is_test.to_numpy()
    row = posts.index.get_indexer(entries.id)
    column = pd.factorize(entries.term)[0]
    value = (
        entries.weight
        / entries.weight.where(~is_test[row]).groupby(column).transform("max")
    ).to_numpy()
    is_common = np.bincount(column)[column] > 60
    common_columns, _ = pd.factorize(column[is_common])
    dense = np.zeros((len(posts), common_columns.max() + 1))
    dense[row[is_common], common_columns] = value[is_common]
    gram = dense @ dense.T
    rare_entries = pd.DataFrame({"row": row, "column": column, "value": value})[
        ~is_common
    ]
    pairs = rare_entries.merge(rare_entries, on="column")
    flat_indices = pairs.row_x * len(posts) + pairs.row_y
    gram += np.bincount(flat_indices, pairs.value_x * pairs.value_y, gram.size).reshape(
        gram.shape
    )
    gram -= gram[~is_test].mean(axis=0)
    gram = gram[:, ~is_test] - gram[:, ~is_test].mean(axis=1, keepdims=True)
    y = np.log1p(posts.ups[~is_test].to_numpy(float))
    dual_weights = np.linalg.solve(gram[~is_test] + np.eye(len(y)), y - y.mean())
    return pd.Series(gram[is_test] @ dual_weights + y.mean(), posts.index[is_test])


def build_tfidf_matrix(
    data_dir: str, chars: bool = False, split: str = sql.SPLIT
) -> FeatureMatrix:
    """Build the TF-IDF matrix for a split, fitting vocabularies and max-abs scaling on its training posts."""
    posts, entries = _load_posts_and_weights(data_dir, chars, split)
    columns, names = pd.factorize(entries.term)
    x = np.zeros((len(posts), len(names)))
    x[posts.index.get_indexer(entries.id), columns] = entries.weight
    return FeatureMatrix(posts, list(names), x / x[~posts.is_test].max(axis=0))


def build_stacked_matrix(
    data_dir: str, features: str = STACKED_FEATURES
) -> FeatureMatrix:
    posts = (
        run_sql(f"from ({features}) join posts using (id)", data_dir)
        .to_pandas()
        .set_index("id")
    )
    return FeatureMatrix(posts, [], np.stack(posts.features.tolist()))


def ridge(
    x: np.ndarray, y: np.ndarray, alpha: float, fit_intercept: bool = True
) -> tuple[np.ndarray, float]:
    """Fit ridge regression in closed form, solving the dual problem because features outnumber rows."""
    x_mean = x.mean(axis=0) * fit_intercept
    y_mean = y.mean() * fit_intercept
    centred = x - x_mean
    weights = centred.T @ np.linalg.solve(
        centred @ centred.T + alpha * np.eye(len(y)), y - y_mean
    )
    return weights, y_mean - x_mean @ weights


def fit_elastic_net(
    x: np.ndarray, y: np.ndarray, l1: float, l2: float
) -> tuple[np.ndarray, float]:
    """Minimize ``elastic_net_objective`` by greedy coordinate descent, taking the largest gain at each step."""
    centred = x - x.mean(axis=0)
    gram = centred.T @ centred / len(y)
    neg_gradient = centred.T @ y / len(y)
    weights = np.zeros(x.shape[1])
    variances = gram.diagonal().copy()
    while True:
        target = neg_gradient + variances * weights
        deltas = (target - target.clip(-l1, l1)) / (variances + l2) - weights
        gains = deltas**2 * (variances + l2)
        best = gains.argmax()
        if gains[best] < 1e-14:
            return weights, y.mean() - x.mean(axis=0) @ weights
        weights[best] += deltas[best]
        neg_gradient -= deltas[best] * gram[best]


def elastic_net_objective(
    x: np.ndarray,
    y: np.ndarray,
    weights: np.ndarray,
    intercept: float,
    l1: float,
    l2: float,
) -> float:
    return (
        np.square(y - x @ weights - intercept).mean() / 2
        + l1 * np.abs(weights).sum()
        + l2 * weights @ weights / 2
    )


def rmse(errors: np.ndarray) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def boost_depthwise(
    x: np.ndarray, y: np.ndarray, n_trees: int, rate: float, depth: int, min_rows: int
) -> np.ndarray:
    """Return training predictions from standard gradient boosting with an exhaustive split search."""
    prediction = np.full(len(y), y.mean())
    for _ in range(n_trees):
        prediction += rate * _fit_predict_tree(x, y - prediction, depth, min_rows)
    return prediction


def _fit_predict_tree(
    x: np.ndarray, y: np.ndarray, depth: int, min_rows: int
) -> np.ndarray:
    splits = (
        [column <= value for column in x.T for value in np.unique(column)]
        if depth
        else []
    )
    splits = [left for left in splits if min_rows <= left.sum() <= len(y) - min_rows]
    prediction = np.full(len(y), y.mean())
    if splits:
        best_split = min(
            splits,
            key=lambda left: y[left].var() * left.sum()
            + y[~left].var() * (~left).sum(),
        )
        for mask in (best_split, ~best_split):
            prediction[mask] = _fit_predict_tree(x[mask], y[mask], depth - 1, min_rows)
    return prediction


def boost_leafwise(
    x: np.ndarray, y: np.ndarray, settings: TreeSettings
) -> tuple[np.ndarray, list[list[float]]]:
    """Run leaf-wise gradient boosting with a leaf limit, an L2 leaf penalty and a minimum split gain.

    Return the training predictions and each tree's gains in split order.
    """
    splits = [column <= value for column in x.T for value in np.unique(column)]
    residual, gains = y - y.mean(), []

    def score_leaf(mask: np.ndarray) -> float:
        has_min_rows = mask.sum() >= settings.min_leaf_rows
        return (
            residual[mask].sum() ** 2 / (mask.sum() + settings.leaf_penalty)
            if has_min_rows
            else -np.inf
        )

    for _ in range(settings.n_trees):
        leaves = [np.ones(len(y), bool)]
        gains.append([])
        while len(leaves) < settings.max_leaves:
            split_gains = np.array(
                [
                    [
                        score_leaf(node & split)
                        + score_leaf(node & ~split)
                        - score_leaf(node)
                        for split in splits
                    ]
                    for node in leaves
                ]
            )
            if split_gains.max() <= settings.min_gain:
                break
            gains[-1].append(split_gains.max())
            best_leaf, best_split = np.unravel_index(
                split_gains.argmax(), split_gains.shape
            )
            parent = leaves.pop(best_leaf)
            leaves += [parent & splits[best_split], parent & ~splits[best_split]]
        for leaf in leaves:
            residual[leaf] -= (
                settings.learning_rate
                * residual[leaf].sum()
                / (leaf.sum() + settings.leaf_penalty)
            )
    return y - residual, gains
