"""Unit tests for individual decision trees and feature binning that run without Spark."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from postsignal.models.binning import Bins, Columns
from postsignal.models.trees import Split, Tree


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def to_feature_array(x):
    return pa.ListArray.from_arrays(np.arange(len(x) + 1) * x.shape[1], x.ravel())


def make_right_skewed_tree(depth):
    """Build a tree where split i uses feature i, only right children split, and each leaf has one training row."""
    node_row_counts = np.ones(2 * depth + 1)
    node_row_counts[::2] = np.arange(depth + 1, 0, -1)
    return Tree(
        [Split(2 * i, i, 0.0, 1.0) for i in range(depth)],
        node_row_counts,
        np.arange(len(node_row_counts), dtype=float),
    )


@pytest.mark.parametrize(("depth", "n_bytes"), [(30, 1), (127, 1), (128, 2), (254, 2)])
def test_leaf_indices_use_smallest_dtype_that_fits_node_count(depth, n_bytes):
    leaf_indices = make_right_skewed_tree(depth).leaves(
        Columns.of(to_feature_array(np.tri(depth + 1, depth, -1)), np.arange(depth))
    )
    assert leaf_indices.tolist() == [*range(1, 2 * depth, 2), 2 * depth]
    assert leaf_indices.itemsize == n_bytes


@pytest.mark.parametrize(("depth", "most_copies"), [(10, 6), (17, 60)])
def test_shap_values_are_computed_once_per_decision_pattern(depth, most_copies):
    x = np.random.default_rng(8).normal(1, 1, (20_000, depth))
    tree = make_right_skewed_tree(depth)
    feature_columns = Columns.of(to_feature_array(x), np.arange(depth))
    shap_sums, peak_bytes = measure_peak_memory(
        lambda: sum(
            values.sum(axis=0) for _, values in tree.shapley_values(feature_columns)
        )
    )
    assert (
        np.abs(tree.mean_output() + shap_sums - tree.outputs(feature_columns)).max()
        < 1e-9
    )
    assert peak_bytes < most_copies * x.nbytes


def test_binning_dense_rows_has_bounded_peak_memory():
    x = np.random.default_rng(9).integers(-3, 4, (20_000, 8)) / 2
    upper_bounds = np.array([-1.0, 0.0, 0.5, np.inf])
    bins = Bins(np.arange(8), np.arange(9) * 4, np.tile(upper_bounds, 8))
    features = to_feature_array(x)
    bin_indices, peak_bytes = measure_peak_memory(lambda: bins.apply(features))
    assert np.array_equal(
        bin_indices.values, (x.T.reshape(-1, 1) > upper_bounds).sum(axis=1)
    )
    assert peak_bytes < 3 * x.nbytes
