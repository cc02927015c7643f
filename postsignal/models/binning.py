"""Column-major feature storage and feature binning for tree training.

``features`` is either a dense numeric array or a sparse struct of ascending ``indices`` and their ``values``,
where omitted features are 0.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from postsignal.functions.numbers import floor_divide
from postsignal.operators.batches import owners
from postsignal.operators.lookup import Lookup
from postsignal.operators.ranking import with_running_total
from postsignal.session import checkpoint_to_parquet

# Limits the size of the broadcast bin edges and of each node's histogram.
MAX_TOTAL_BINS = 1 << 23


def has_dense_features(df: DataFrame) -> bool:
    return isinstance(df.schema["features"].dataType, ArrayType)


class Columns(NamedTuple):
    """Feature ``values`` for a batch of rows, in column-major order.

    Sparse columns also store each value's row index in ``rows``, and a per-column ``default`` for omitted rows.
    """

    n_rows: int
    starts: np.ndarray
    values: np.ndarray
    rows: np.ndarray | None = None
    default: np.ndarray | None = None

    @classmethod
    def of(cls, features: pa.Array, feature_indices: np.ndarray) -> Columns:
        """Select ``feature_indices``, which must be ascending, as columns numbered from 0."""
        n_rows = len(features)
        bounds = np.arange(len(feature_indices) + 1)
        if not pa.types.is_struct(features.type):
            matrix = (
                features.flatten().to_numpy(zero_copy_only=False).reshape(n_rows, -1)
            )
            return cls(n_rows, bounds * n_rows, matrix.T[feature_indices].ravel())
        indices, values = (
            features.field(name).flatten().to_numpy() for name in ("indices", "values")
        )
        selected = np.flatnonzero(np.isin(indices, feature_indices))
        selected = selected[np.argsort(indices[selected], kind="stable")]
        starts = np.searchsorted(
            np.searchsorted(feature_indices, indices[selected]), bounds
        ).astype(np.int32)
        row_indices = owners(features.field("values").value_lengths())[selected].astype(
            np.min_scalar_type(n_rows)
        )
        return cls(
            n_rows,
            starts,
            values[selected],
            row_indices,
            np.zeros(len(feature_indices)),
        )

    def column(self, index: int) -> np.ndarray:
        column_slice = slice(self.starts[index], self.starts[index + 1])
        if self.rows is None:
            return self.values[column_slice]
        column = np.full(self.n_rows, self.default[index])
        column[self.rows[column_slice]] = self.values[column_slice]
        return column


class Bins(NamedTuple):
    """The splittable ``features``, the index of each one's ``first`` bin, and each bin's inclusive ``upper`` edge."""

    features: np.ndarray
    first: np.ndarray
    upper: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, max_bins: int, min_leaf_rows: int) -> Bins:
        """Compute one bin per distinct value, or exact quantile bins for features with over ``max_bins`` values.

        Edges are observed values, so bin assignments are invariant to shifting or scaling a feature. A feature is
        dropped only if no split on it could leave at least ``min_leaf_rows`` rows on both sides.
        """
        is_dense = has_dense_features(df)
        feature_map = F.map_from_arrays("features.indices", "features.values")
        entries = (
            F.posexplode("features") if is_dense else F.explode(feature_map)
        ).alias("feature", "value")
        counts_df = checkpoint_to_parquet(
            df.select(entries).groupBy("feature", "value").count(), "feature-values"
        )
        stats_df = counts_df.groupBy("feature").agg(
            F.count("*").alias("n_values"), F.sum("count").alias("n_rows")
        )
        can_split = (F.col("n_rows") >= min_leaf_rows) & (
            F.col("n_values") > int(is_dense)
        )
        splittable_df = Lookup(stats_df.filter(can_split), "feature").attach(
            counts_df, "inner"
        )

        weight = F.when(F.col("n_values") <= max_bins, 1).otherwise(F.col("count"))
        start_bin, end_bin = (
            floor_divide(F.col(name) * max_bins, F.col("total"))
            for name in ("before", "through")
        )
        edges = (
            F.collect_list("value")
            if is_dense
            else F.array_union(F.collect_list("value"), F.lit([0.0]))
        )
        edges_df = with_running_total(
            splittable_df, ["feature"], ["value"], weight
        ).filter(start_bin < end_bin)
        bins_df = checkpoint_to_parquet(
            edges_df.groupBy("feature").agg(F.sort_array(edges).alias("upper")), "bins"
        )
        if (bins_df.agg(F.sum(F.size("upper"))).first()[0] or 0) > MAX_TOTAL_BINS:
            raise ValueError(
                f"The features have more than {MAX_TOTAL_BINS} bins in all. Lower max_bins."
            )

        bins_table = bins_df.toArrow().sort_by("feature")
        edge_lists = bins_table["upper"].combine_chunks()
        upper_edges = edge_lists.flatten().to_numpy().copy()
        offsets = np.append(0, np.cumsum(edge_lists.value_lengths()))
        upper_edges[offsets[1:] - 1] = np.inf
        return cls(bins_table["feature"].to_numpy(), offsets, upper_edges)

    def apply(self, features: pa.Array) -> Columns:
        """Map each value to its bin index within its feature."""
        raw = Columns.of(features, self.features)
        columns = np.arange(len(self.features))
        if raw.rows is None:
            binned = np.empty((len(columns), raw.n_rows), np.uint8)
            for column, start, end in zip(columns, self.first, self.first[1:]):
                binned[column] = np.searchsorted(
                    self.upper[start : end - 1], raw.column(column)
                )
            return raw._replace(values=binned.ravel())
        edges = _to_sortable_pairs(np.repeat(columns, np.diff(self.first)), self.upper)

        def find_bin_indices(column: np.ndarray, values: np.ndarray) -> np.ndarray:
            return (
                np.searchsorted(edges, _to_sortable_pairs(column, values))
                - self.first[column]
            ).astype(np.uint8)

        values = find_bin_indices(np.repeat(columns, np.diff(raw.starts)), raw.values)
        return raw._replace(
            values=values, default=find_bin_indices(columns, raw.default)
        )


def _to_sortable_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack pairs into complex numbers, which NumPy sorts by real part and then by imaginary part."""
    return (
        np.column_stack([first, second]).astype(np.float64).view(np.complex128).ravel()
    )
