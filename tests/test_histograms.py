"""Tests for histogram accumulation and packing that run without Spark."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from postsignal.models.binning import Bins
from postsignal.models.histograms import BinnedBlock, HistogramAccumulator
from tests.test_trees import measure_peak_memory

BIN_EDGES = np.array([-1.0, 0.0, 0.5, np.inf])


def bin_features(x, sparse=False, edges=BIN_EDGES):
    features = [
        {"indices": np.flatnonzero(row), "values": row[row != 0]} if sparse else row
        for row in x
    ]
    bins = Bins(
        np.arange(x.shape[1]),
        np.arange(x.shape[1] + 1) * len(edges),
        np.tile(edges, x.shape[1]),
    )
    return BinnedBlock.of(bins.apply(pa.array(features)), bins.first, index_rows=True)


@pytest.mark.parametrize("sparse", [False, True], ids=["dense", "sparse"])
@pytest.mark.parametrize("flagged_below", [None, -9, -3, 3, 9])
@pytest.mark.parametrize(
    ("n_chosen", "n_nodes"), [(0, 2), (1, 3), (70, 3), (200, 2), (200, 1)]
)
def test_merged_histograms_have_correct_count_and_sum_per_bin(
    sparse, flagged_below, n_chosen, n_nodes
):
    rng = np.random.default_rng(10)
    x = rng.integers(-3, 4, (200, 5)) / 2
    row_indices = np.sort(rng.permutation(200)[:n_chosen])
    node_indices = rng.integers(0, n_nodes, n_chosen)
    weights = rng.integers(-5, 6, n_chosen).astype(float)
    weights = weights if flagged_below is None else weights < flagged_below
    block = bin_features(x, sparse)
    expected = np.zeros((2, n_nodes, 3 * len(BIN_EDGES) + 1))
    for row, node_idx, weight in zip(x[row_indices, 2:], node_indices, weights):
        bins = np.arange(3) * len(BIN_EDGES) + np.searchsorted(BIN_EDGES, row)
        expected[:, node_idx, [*(bins[row != 0] if sparse else bins), -1]] += [
            [1],
            [weight],
        ]
    for columns in (range(5), range(1, 5)):
        acc = HistogramAccumulator.of(block, columns, n_nodes, np.ones(5, bool))
        for _ in range(2):
            acc.add(block, row_indices, node_indices, weights)
        packed = acc.packed(range(2, 5))
        assert np.array_equal((packed + packed).added_to(None).sums, 4 * expected)


def test_quantile_histograms_deserialise_in_few_bytes_per_cell():
    rng = np.random.default_rng(11)
    block = bin_features(
        rng.integers(0, 200, (8000, 20)).astype(float),
        edges=np.append(np.arange(199), np.inf),
    )
    acc = HistogramAccumulator.of(block, range(20), 8, np.ones(20, bool))
    acc.add(block, np.arange(8000), np.arange(8000) % 8, rng.random(8000) < 0.1)
    pickled = pickle.dumps(acc.packed(range(20)), pickle.HIGHEST_PROTOCOL)
    _, peak_bytes = measure_peak_memory(lambda: pickle.loads(pickled))
    assert peak_bytes < 4 * 8 * 20 * 200


@pytest.mark.parametrize("n_flagged", [100, 900])
def test_quantile_root_histogram_counts_only_minority_rows(monkeypatch, n_flagged):
    block = bin_features(np.random.default_rng(13).normal(size=(1000, 40)))
    sizes = []
    bincount = np.bincount
    acc = HistogramAccumulator.of(block, range(40), 1, np.ones(40, bool))
    row_indices = np.arange(1000)
    monkeypatch.setattr(
        np,
        "bincount",
        lambda values, *args: sizes.append(len(values)) or bincount(values, *args),
    )
    acc.add(block, row_indices, np.zeros(1000, int), row_indices < n_flagged)
    assert sum(sizes) <= 2 * 1000 + 40 * 100


def test_accumulating_few_sparse_rows_avoids_full_size_allocations():
    rng = np.random.default_rng(16)
    x = rng.normal(size=(1500, 2000)) * (rng.random((1500, 2000)) < 0.05)
    block = bin_features(x, sparse=True)
    row_indices = np.array([3, 700, 1499])

    def build_histogram():
        acc = HistogramAccumulator.of(block, range(2000), 16, np.ones(2000, bool))
        acc.add(block, row_indices, np.array([0, 15, 15]), np.array([1.0, -2.0, 4.0]))
        return acc.packed(range(2000))

    build_histogram()
    packed, peak_bytes = measure_peak_memory(build_histogram)
    nnz = np.count_nonzero(x[row_indices], axis=1)
    assert packed.added_to(None).sums[:, 15, :-1].sum(axis=1).tolist() == [
        nnz[1:].sum(),
        nnz[1:] @ [-2, 4],
    ]
    assert peak_bytes < np.count_nonzero(x)


def test_dense_blocks_accumulate_in_place_without_temporary_histogram():
    block = bin_features(np.random.default_rng(17).normal(size=(100, 3)))
    acc = HistogramAccumulator.of(block, range(3), 32, np.ones(3, bool))
    row_indices = np.arange(32)
    acc.add(block, row_indices, row_indices, row_indices / 2)
    _, peak_bytes = measure_peak_memory(
        lambda: acc.add(block, row_indices, row_indices, row_indices / 2)
    )
    assert acc.packed(range(3)).added_to(None).sums.sum(axis=2).tolist() == [
        [8] * 32,
        (4 * row_indices).tolist(),
    ]
    assert peak_bytes < 32 * 256 * 4


@pytest.mark.parametrize("sparse", [False, True], ids=["dense", "sparse"])
@pytest.mark.parametrize("n_chosen", [4, 10])
def test_empty_column_group_retains_node_totals(sparse, n_chosen):
    block = bin_features(np.ones((10, 2)), sparse)
    acc = HistogramAccumulator.of(block, range(1, 1), 1, np.ones(2, bool))
    acc.add(
        block, np.arange(n_chosen), np.zeros(n_chosen, int), np.full(n_chosen, -0.5)
    )
    assert acc.packed(range(1, 1)).added_to(None).sums.ravel().tolist() == [
        n_chosen,
        -n_chosen / 2,
    ]


@pytest.mark.parametrize("units", [1, -1, 2**32, -(2**32), 2**36])
def test_fixed_point_cells_stay_exact_without_integer_overflow(units):
    block = bin_features(np.tile(np.arange(11) / 4 - 1, (9000, 1)))
    row_indices = np.arange(1, 9000)
    accumulators = [
        HistogramAccumulator.of(block, range(2, 11), 2, np.arange(11) != 5, unit)
        for unit in (None, 2**-20)
    ]
    for acc in accumulators * 9:
        acc.add(
            block,
            row_indices,
            (row_indices > 10).astype(np.intp),
            (units + row_indices % 3) * 2**-20,
        )
    float_sums, fixed_point_sums = (
        acc.packed(range(2, 11)).added_to(None).sums for acc in accumulators
    )
    assert float_sums[0, 1, :-1].max() == 9 * 8989 > 2**16
    assert np.array_equal(fixed_point_sums, float_sums)
