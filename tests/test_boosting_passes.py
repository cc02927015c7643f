"""Tests for aggregation and shuffle costs of boosting passes, and that optimisations leave the trees unchanged."""

import pickle
from contextlib import nullcontext

import numpy as np
import pytest

from postsignal.models import boosting_fit, boosting_pass
from postsignal.models.boosting import BoostedTrees
from postsignal.models.boosting_pass import TrainingPass
from postsignal.models.losses import Pinball, ResidualHistogram, SquaredError
from postsignal.operators.sizing import MAX_TASK_ROWS
from postsignal.session import session_defaults, get_shared_dir
from postsignal.settings import TreeSettings
from postsignal.sources import files
from tests.test_boosting import make_training_df


def get_tree_nodes(model):
    trees = [tree for booster in model.models.values() for tree in booster.trees]
    return [(tree.splits, tree.n_rows.tolist(), tree.values.tolist()) for tree in trees]


@pytest.mark.parametrize(
    ("sparse", "max_depth"),
    [(False, 3), (True, None)],
    ids=["dense", "sparse and deep"],
)
def test_aggregates_only_smaller_sibling_without_changing_trees(
    spark, monkeypatch, sparse, max_depth
):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 6)) * (rng.random((600, 6)) < 0.6)
    df = make_training_df(
        spark, x, x[:, 0] * x[:, 1] + np.exp(x[:, 2]) + rng.normal(size=len(x)), sparse
    )
    settings = TreeSettings(
        learning_rate=0.5,
        max_leaves=9,
        max_depth=max_depth,
        min_leaf_rows=9,
        feature_share=0.8,
    )
    objectives = {"mean": (SquaredError(), 3), "high": (Pinball(0.9), 2)}
    expected = BoostedTrees.fit(df, objectives, settings)
    passes = []
    run = TrainingPass.run
    monkeypatch.setattr(
        TrainingPass,
        "run",
        lambda self, blocks: passes.append(self.tasks) or run(self, blocks),
    )
    monkeypatch.setattr(boosting_fit, "MIN_TASK_WORK", 40_000)
    monkeypatch.setattr(boosting_pass, "MAX_EARLIER_PASSES", 3)
    with session_defaults(spark, {MAX_TASK_ROWS.setting: "200"}):
        assert get_tree_nodes(
            BoostedTrees.fit(df, objectives, settings)
        ) == get_tree_nodes(expected)
    for model, work in passes[1].work.items():
        assert work.tree.n_rows[passes[1].summed[model]].tolist() == [
            work.tree.n_rows.min()
        ]


def test_residual_histogram_serialises_compactly():
    histogram = ResidualHistogram.of(
        np.arange(50_000) % 31, np.random.default_rng(7).normal(size=50_000)
    )
    pickled = pickle.dumps(histogram)
    assert len(pickled) < 6 * len(histogram.keys)
    assert np.array_equal(pickle.loads(pickled), histogram)


@pytest.mark.parametrize("sparse", [False, True], ids=["dense", "sparse"])
def test_memory_maps_features_when_possible_and_cleans_up_files(
    spark, monkeypatch, sparse
):
    x = np.random.default_rng(12).integers(0, 4, (3000, 40)).astype(float)
    df = make_training_df(spark, x, x[:, 0] * x[:, 1], sparse)
    objectives = {"mean": (SquaredError(), 2)}
    settings = TreeSettings(max_depth=2)
    input_bytes = []
    run = TrainingPass.run

    def run_and_record_size(self, blocks):
        input_bytes.append(blocks.map(lambda block: len(pickle.dumps(block))).sum())
        return run(self, blocks)

    monkeypatch.setattr(TrainingPass, "run", run_and_record_size)
    with session_defaults(spark, {MAX_TASK_ROWS.setting: "1500"}):
        mmap_model = BoostedTrees.fit(df, objectives, settings)
        assert max(input_bytes) < 10 * len(x)
        assert not files.glob_exists(spark, f"{get_shared_dir(spark)}/mapped-*")
        monkeypatch.setattr(boosting_fit, "mapping_folder", lambda _: nullcontext())
        assert get_tree_nodes(
            BoostedTrees.fit(df, objectives, settings)
        ) == get_tree_nodes(mmap_model)
        assert input_bytes[-1] > x.size


def test_passes_rarely_reapply_finished_trees(spark, monkeypatch):
    x = np.random.default_rng(14).normal(size=(2000, 4))
    passes = []
    run = TrainingPass.run
    monkeypatch.setattr(
        TrainingPass,
        "run",
        lambda self, blocks: passes.append(self.work[0]) or run(self, blocks),
    )
    BoostedTrees.fit(
        make_training_df(spark, x, x.sum(axis=1)),
        {"mean": (SquaredError(), 6)},
        TreeSettings(),
    )
    assert len(passes) == 30
    assert sum(len(work.finished) for work in passes) <= len(passes) / 2


@pytest.mark.parametrize(
    ("n_rows", "n_parts"), [(100_000, 1), (100_001, 2), (250_000, 3), (3_000_000, 8)]
)
def test_small_fits_limit_partitions_to_leave_cores_for_concurrent_fits(
    spark, n_rows, n_parts
):
    assert boosting_fit._plan_grid(spark, 1, n_rows, 80 * n_rows, 20_000)[0] == n_parts


def test_large_inputs_train_models_concurrently_without_changing_trees(
    spark, monkeypatch
):
    x = np.random.default_rng(15).normal(size=(900, 5))
    df = make_training_df(spark, x, x[:, 0] * x[:, 1] + x[:, 2])
    settings = TreeSettings(max_depth=3)
    objectives = {
        "mean": (SquaredError(), 5),
        "low": (Pinball(0.1), 4),
        "high": (Pinball(0.9), 3),
    }
    expected = BoostedTrees.fit(df, objectives, settings)
    passes = []
    run = TrainingPass.run
    monkeypatch.setattr(
        TrainingPass,
        "run",
        lambda self, blocks: passes.append(self.work) or run(self, blocks),
    )
    monkeypatch.setattr(boosting_fit, "MAX_UNSHUFFLED_ROWS", 500)
    assert get_tree_nodes(BoostedTrees.fit(df, objectives, settings)) == get_tree_nodes(
        expected
    )
    assert {len(work) for work in passes} == {1}
    assert len({work[0].loss for work in passes[:12]}) > 1


@pytest.mark.parametrize("sparse", [False, True], ids=["dense", "sparse"])
def test_small_histograms_use_one_stage_per_pass_and_match_shuffle_path(
    spark, monkeypatch, sparse
):
    rng = np.random.default_rng(18)
    x = rng.normal(size=(600, 11)) * (rng.random((600, 11)) < 0.6)
    df = make_training_df(
        spark, x, x[:, 0] * x[:, 9] + np.exp(x[:, 2]) + rng.normal(size=len(x)), sparse
    )
    settings = TreeSettings(
        learning_rate=0.5, max_leaves=9, max_depth=None, min_leaf_rows=9, leaf_penalty=3
    )
    objectives = {"mean": (SquaredError(), 2), "high": (Pinball(0.9), 2)}
    expected = get_tree_nodes(BoostedTrees.fit(df, objectives, settings))
    stage_counts = []
    run = TrainingPass.run
    tracker = spark.sparkContext.statusTracker()

    def run_and_count_stages(self, blocks):
        result = run(self, blocks)
        stage_counts.append(
            len(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)
        )
        return result

    monkeypatch.setattr(TrainingPass, "run", run_and_count_stages)
    monkeypatch.setattr(boosting_fit, "MIN_TASK_WORK", 40_000)
    monkeypatch.setattr(boosting_pass, "MAX_EARLIER_PASSES", 3)
    with session_defaults(spark, {MAX_TASK_ROWS.setting: "200"}):
        assert get_tree_nodes(BoostedTrees.fit(df, objectives, settings)) == expected
        assert set(stage_counts[1:]) == {1}
        monkeypatch.setattr(boosting_fit, "MAX_COLLECTED_CELLS", 0)
        assert get_tree_nodes(BoostedTrees.fit(df, objectives, settings)) == expected
        assert stage_counts[-1] > 1


@pytest.mark.parametrize(
    ("n_rows", "n_bins", "n_leaves", "collects"),
    [
        (3e6, 20_000, 31, True),
        (3e6, 40_000, 31, False),
        (3e6, 20_000, 63, False),
        (4e7, 20_000, 31, False),
    ],
)
def test_collects_histograms_only_within_size_limit(
    spark, n_rows, n_bins, n_leaves, collects
):
    assert (
        boosting_fit._plan_grid(
            spark, 1, int(n_rows), 80 * int(n_rows), n_bins, n_leaves
        ).collects
        == collects
    )


def test_deep_tree_is_subtracted_from_residuals_only_once(spark, monkeypatch):
    x = np.eye(8).repeat(30, axis=0)
    passes = []
    run = TrainingPass.run
    monkeypatch.setattr(
        TrainingPass,
        "run",
        lambda self, blocks: passes.append(self.work[0]) or run(self, blocks),
    )
    df = make_training_df(spark, x, x @ 2.0 ** np.arange(8))
    BoostedTrees.fit(
        df,
        {"mean": (SquaredError(), 3)},
        TreeSettings(max_depth=None, feature_share=1.0),
    )
    assert len(passes) == 3 * 7
    assert not any(work.finished for work in passes)
