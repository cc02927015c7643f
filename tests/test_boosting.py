"""Tests for boosted trees against a reference implementation and on synthetic data with known signals."""

from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postsignal.models import boosting_fit
from postsignal.models.boosting import BoostedTrees
from postsignal.models.boosting_pass import FAN_IN, TrainingPass
from postsignal.models.losses import Pinball, ResidualHistogram, SquaredError
from postsignal.operators.sizing import MAX_TASK_ROWS
from postsignal.session import session_defaults
from postsignal.settings import TreeSettings
from tests import brute_force
from tests.compare import assert_same_rows


def make_training_df(spark, x, y, sparse=False):
    features = [
        {"indices": np.flatnonzero(row), "values": row[row != 0]} if sparse else row
        for row in x
    ]
    return spark.createDataFrame(
        pa.table({"id": range(len(y)), "label": y, "features": features})
    )


def fit_mean_model(df, settings):
    return BoostedTrees.fit(df, {"mean": (SquaredError(), settings.n_trees)}, settings)


def predict(model, df):
    outputs_df = df.select(
        "id", model.outputs(df.sparkSession, F.col("features")).alias("outputs")
    )
    return outputs_df.select("id", "outputs.*").toPandas().set_index("id").sort_index()


@pytest.fixture(scope="module")
def grid():
    """Return low-cardinality features, so binning is lossless, and labels. Includes zeros and a constant feature."""
    rng = np.random.default_rng(1)
    x = rng.integers(-2, 4, (400, 5)) * np.array([1.0, 0.5, 1.0, 3.0, 0.0])
    return x, x[:, 0] * x[:, 1] + np.abs(x[:, 2]) + rng.normal(0, 0.5, len(x))


@pytest.mark.parametrize("sparse", [False, True], ids=["dense", "sparse"])
def test_predictions_match_reference_depthwise_boosting(spark, grid, sparse):
    df = make_training_df(spark, *grid, sparse)
    settings = TreeSettings(
        40, learning_rate=0.1, max_depth=4, min_leaf_rows=7, feature_share=1.0
    )
    expected = brute_force.boost_depthwise(
        *grid, n_trees=40, rate=0.1, depth=4, min_rows=7
    )
    assert predict(fit_mean_model(df, settings), df)[
        "mean"
    ].to_numpy() == pytest.approx(expected)


def test_quantile_trees_split_on_gradients_and_use_leaf_quantiles(spark, grid):
    (x, y), settings = grid, TreeSettings(
        learning_rate=0.3, max_depth=2, min_leaf_rows=15, feature_share=1.0
    )
    model = BoostedTrees.fit(
        make_training_df(spark, x, y), {"high": (Pinball(0.75), 6)}, settings
    ).models["high"]
    _, columns, trees = model.on_columns(pa.array(list(x)))
    residual = y - np.quantile(y, 0.75, method="inverted_cdf")
    for tree in trees:
        neg_gradient = 0.75 - (residual <= 0)
        leaves = tree.leaves(columns)
        stump = brute_force.boost_depthwise(
            x, neg_gradient, n_trees=1, rate=1.0, depth=1, min_rows=15
        )
        assert tree.splits[0].gain == pytest.approx(len(y) * stump.var())
        for leaf in np.unique(leaves):
            exact = np.quantile(residual[leaves == leaf], 0.75, method="inverted_cdf")
            assert tree.values[leaf] == pytest.approx(0.3 * exact, rel=1e-3)
        residual -= tree.outputs(columns)


def test_leafwise_growth_splits_by_regularised_gain_without_depth_limit(spark, grid):
    settings = TreeSettings(
        4,
        0.6,
        14,
        None,
        min_leaf_rows=5,
        leaf_penalty=10,
        min_gain=4,
        feature_share=1.0,
    )
    df = make_training_df(spark, *grid)
    model = fit_mean_model(df, settings)
    predictions, gains = brute_force.boost_leafwise(*grid, settings)
    assert [
        pytest.approx([split.gain for split in tree.splits])
        for tree in model.models["mean"].trees
    ] == gains
    assert len(gains[0]) == 13 > len(gains[-1])
    assert predict(model, df)["mean"].to_numpy() == pytest.approx(predictions)


def test_each_tree_respects_constraints_and_fits_residuals(spark, grid):
    x, y = grid
    settings = TreeSettings(
        45, learning_rate=0.2, max_leaves=6, min_leaf_rows=9, feature_share=0.5
    )
    df = make_training_df(spark, x, y)
    model = fit_mean_model(df, settings)
    _, columns, trees = model.models["mean"].on_columns(pa.array(list(x)))
    residual, errors = y - y.mean(), [y.std()]
    for tree in trees:
        leaves, leaf_idx, sizes = np.unique(
            tree.leaves(columns), return_inverse=True, return_counts=True
        )
        assert (
            len(sizes) <= 6
            and sizes.min() >= 9
            and tree.n_rows[leaves].tolist() == sizes.tolist()
        )
        assert len({split.feature for split in tree.splits}) <= 2
        assert tree.values[leaves] == pytest.approx(
            0.2 * np.bincount(leaf_idx, residual) / sizes
        )
        residual = residual - tree.outputs(columns)
        errors.append(brute_force.rmse(residual))
    assert len(errors) == 46
    assert model.split_counts("mean", 5)[4] == 0
    assert_same_rows(
        model.staged_errors("mean", df),
        [(i, len(y), float(error)) for i, error in enumerate(errors)],
    )


@pytest.mark.parametrize(("n_parts", "sparse"), [(FAN_IN + 1, False), (2, True)])
def test_fit_is_invariant_to_row_order_and_partitioning(
    spark, grid, monkeypatch, n_parts, sparse
):
    df = make_training_df(spark, *grid, sparse)
    settings = TreeSettings(max_depth=2, min_leaf_rows=5)
    objectives = {"mean": (SquaredError(), 4), "high": (Pinball(0.8), 2)}
    expected = predict(BoostedTrees.fit(df, objectives, settings), df)
    monkeypatch.setattr(boosting_fit, "MIN_TASK_WORK", 1)
    with session_defaults(spark, {MAX_TASK_ROWS.setting: str(len(grid[1]) // n_parts)}):
        partitioned_model = BoostedTrees.fit(
            df.orderBy(F.desc("id")), objectives, settings
        )
    assert predict(partitioned_model, df).to_numpy() == pytest.approx(
        expected.to_numpy(), abs=1e-12
    )


def test_fit_recovers_from_cache_eviction(spark, grid, monkeypatch):
    df = make_training_df(spark, *grid)
    settings = TreeSettings(20, max_depth=2, min_leaf_rows=5)
    expected = predict(fit_mean_model(df, settings), df)
    run = TrainingPass.run
    monkeypatch.setattr(
        TrainingPass,
        "run",
        lambda self, blocks: run(self, blocks.unpersist(blocking=True)),
    )
    assert predict(fit_mean_model(df, settings), df).to_numpy() == pytest.approx(
        expected.to_numpy(), abs=1e-12
    )


def test_fit_is_invariant_to_feature_shift_and_label_scale(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(0, 1, (3000, 1))
    y = 10 * x[:, 0] + rng.normal(0, 1, len(x))
    objectives = {"mean": (SquaredError(), 2), "high": (Pinball(0.9), 2)}

    def fit_predict(shift, scale):
        df = make_training_df(spark, x + shift, y * scale)
        return (
            predict(
                BoostedTrees.fit(
                    df, objectives, TreeSettings(learning_rate=1.0, max_depth=3)
                ),
                df,
            )
            / scale
        )

    baseline = fit_predict(0, 1)
    assert brute_force.rmse(y - baseline["mean"]) < 1.1
    for actual in (fit_predict(1001, 1e-4), fit_predict(-1e6, 1e9)):
        assert actual["mean"].to_numpy() == pytest.approx(baseline["mean"].to_numpy())
        assert (y <= actual.high).mean() == pytest.approx(0.9, abs=0.01)


def test_contributions_match_brute_force_shapley_values(spark, grid):
    x, df = grid[0], make_training_df(spark, *grid)
    model = BoostedTrees.fit(
        df, {"mean": (SquaredError(), 2)}, TreeSettings(min_leaf_rows=5), list("abcde")
    )
    booster = model.models["mean"]

    def expectation(tree, row, subset, node=0):
        for split_idx, split in enumerate(tree.splits):
            if split.node == node:
                children = [2 * split_idx + 1, 2 * split_idx + 2]
                if split.feature in subset:
                    children = [children[int(row[split.feature] > split.threshold)]]
                return np.average(
                    [expectation(tree, row, subset, i) for i in children],
                    weights=tree.n_rows[children],
                )
        return tree.values[node]

    actual = dict(
        df.where("id < 3")
        .select("id", model.contributions(spark, "mean", F.col("features")))
        .collect()
    )
    for row_id, contributions in actual.items():
        subsets = {
            frozenset(order[:size])
            for order in permutations(range(5))
            for size in range(6)
        }
        payoffs = {
            subset: sum(expectation(tree, x[row_id], subset) for tree in booster.trees)
            for subset in subsets
        }
        expected = np.zeros(5)
        for order in permutations(range(5)):
            expected[list(order)] += (
                np.diff([payoffs[frozenset(order[:size])] for size in range(6)]) / 120
            )
        assert contributions == pytest.approx(expected)
        assert booster.base_value() == pytest.approx(
            booster.start + payoffs[frozenset()]
        )


def test_quantiles_track_heteroscedastic_noise_and_match_after_reload(spark, tmp_path):
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 1, (24_000, 3))
    y = 3 * x[:, 0] + rng.normal(0, 0.1 + x[:, 1])
    train_df = make_training_df(spark, x[:16_000], y[:16_000])
    test_df = make_training_df(spark, x[16_000:], y[16_000:])
    n_train = 16_000
    levels = {"low": 0.1, "middle": 0.5, "high": 0.9}
    objectives = {name: (Pinball(level), 120) for name, level in levels.items()} | {
        "mean": (SquaredError(), 90)
    }
    model = BoostedTrees.fit(train_df, objectives, TreeSettings())
    predictions = predict(model, test_df)
    for name, level in levels.items():
        assert (y[n_train:] <= predictions[name]).mean() == pytest.approx(
            level, abs=0.02
        )
    assert np.corrcoef(predictions.high - predictions.low, x[n_train:, 1])[0, 1] > 0.9
    assert brute_force.rmse(predictions["mean"] - 3 * x[n_train:, 0]) < 0.1
    model.save(spark, str(tmp_path))
    assert predict(BoostedTrees.load(spark, str(tmp_path)), test_df).equals(predictions)


@pytest.mark.parametrize("n_rows", [1, 3, 60])
def test_predicts_mean_when_no_split_is_possible(spark, n_rows):
    df = make_training_df(spark, np.ones((n_rows, 2)), np.arange(n_rows, dtype=float))
    assert predict(fit_mean_model(df, TreeSettings(3)), df)[
        "mean"
    ].to_numpy() == pytest.approx((n_rows - 1) / 2)


def test_fit_raises_on_empty_training_set(spark, grid):
    with pytest.raises(ValueError, match="no training rows"):
        fit_mean_model(make_training_df(spark, *grid).limit(0), TreeSettings())


@pytest.mark.parametrize("level", [0.1, 0.5, 0.9])
@pytest.mark.parametrize("scale", [1e-12, 1, 1e15])
def test_merged_histograms_approximate_exact_leaf_quantiles(level, scale):
    residual = np.random.default_rng(3).normal(0.5, 2, 20_000) * scale
    leaves = np.arange(20_000) % 2 * 2
    merged = ResidualHistogram.of(
        leaves[:7000], residual[:7000]
    ) + ResidualHistogram.of(leaves[7000:], residual[7000:])
    even, odd = (
        np.quantile(residual[start::2], level, method="inverted_cdf") / scale
        for start in (0, 1)
    )
    assert merged.quantiles(level, 4) / scale == pytest.approx(
        [even, 0, odd, 0], rel=1e-3
    )
