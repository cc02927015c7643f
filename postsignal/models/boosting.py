"""Gradient-boosted trees for mean and quantile regression: prediction, feature attribution and persistence."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from postsignal.models.binning import Columns
from postsignal.models.boosting_fit import fit_trees
from postsignal.models.losses import Loss
from postsignal.models.trees import Split, Tree
from postsignal.operators.batches import Batches, map_batches
from postsignal.session import ship_package
from postsignal.settings import TreeSettings
from postsignal.sources import files

NODES_SCHEMA = pa.schema(
    {
        "model": pa.string(),
        "tree": pa.int32(),
        "path": pa.string(),
        "n_posts": pa.int64(),
        "value": pa.float64(),
        "feature": pa.string(),
        "feature_index": pa.int32(),
        "threshold": pa.float64(),
        "gain": pa.float64(),
        "split_order": pa.int32(),
    }
)


class Booster(NamedTuple):
    """A tree ensemble whose prediction is ``start`` plus one leaf value from each tree."""

    start: float
    trees: list[Tree]

    def on_columns(self, features: pa.Array) -> tuple[np.ndarray, Columns, list[Tree]]:
        """Return the feature indices used by the trees, their columns, and the trees reindexed to those columns."""
        used_features = sorted(
            {split.feature for tree in self.trees for split in tree.splits}
        )
        feature_to_column = {
            feature: index for index, feature in enumerate(used_features)
        }
        trees = [
            tree._replace(
                splits=[
                    split._replace(feature=feature_to_column[split.feature])
                    for split in tree.splits
                ]
            )
            for tree in self.trees
        ]
        return (
            np.array(used_features, int),
            Columns.of(features, np.array(used_features, int)),
            trees,
        )

    def steps(self, features: pa.Array) -> Iterator[np.ndarray]:
        """Yield the initial prediction for all rows, followed by each tree's output."""
        _, columns, trees = self.on_columns(features)
        yield np.full(columns.n_rows, self.start)
        yield from (tree.outputs(columns) for tree in trees)

    def base_value(self) -> float:
        """Return the mean prediction over the training rows."""
        return self.start + sum(tree.mean_output() for tree in self.trees)


@dataclass
class BoostedTrees:
    """Named models that share a feature set. Model size depends on the settings, not on the data."""

    models: dict[str, Booster]
    feature_names: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        model_specs: Mapping[str, tuple[Loss, int]],
        settings: TreeSettings,
        feature_names: Sequence[str] = (),
    ) -> BoostedTrees:
        """Fit one model per named ``(loss, n_trees)`` pair to predict ``label`` from ``features``.

        ``df`` must have a unique ``id`` column. It is scanned several times, so it should be materialized.
        """
        fitted = fit_trees(df, model_specs.values(), settings)
        return cls(
            {name: Booster(*model) for name, model in zip(model_specs, fitted)},
            feature_names,
        )

    def outputs(self, spark: SparkSession, features: Column) -> Column:
        """Return a struct column with each model's prediction."""
        ship_package(spark)

        @F.arrow_udf(
            StructType([StructField(name, DoubleType()) for name in self.models])
        )
        def predict(batch: pa.Array) -> pa.Array:
            predictions = [sum(model.steps(batch)) for model in self.models.values()]
            return pa.StructArray.from_arrays(predictions, list(self.models))

        return predict(features)

    def contributions(
        self, spark: SparkSession, model_name: str, features: Column
    ) -> Column:
        """Return the exact Shapley value of each named feature. Their sum plus ``base_value`` is the prediction."""
        ship_package(spark)
        model = self.models[model_name]
        n_features = len(self.feature_names)

        @F.arrow_udf("array<double>")
        def explain(batch: pa.Array) -> pa.Array:
            used_features, columns, trees = model.on_columns(batch)
            totals = np.zeros((n_features, columns.n_rows))
            for tree in trees:
                for column_indices, values in tree.shapley_values(columns):
                    for feature, row_contributions in zip(
                        used_features[column_indices], values
                    ):
                        totals[feature] += row_contributions
            return pa.ListArray.from_arrays(
                np.arange(columns.n_rows + 1) * n_features, totals.T.ravel()
            )

        return explain(features)

    def staged_errors(self, model_name: str, df: DataFrame) -> DataFrame:
        """Return ``n_trees``, row count ``n`` and ``rmse`` against ``label`` per boosting stage, from 0 trees up."""
        model = self.models[model_name]

        def sum_squared_errors(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                residual, sums = batch["label"].to_numpy(), []
                for output in model.steps(batch["features"]):
                    residual = residual - output
                    sums.append(np.square(residual).sum())
                yield pa.record_batch({"n": [batch.num_rows], "sums": [sums]})

        return (
            map_batches(
                df.select("label", "features"),
                sum_squared_errors,
                "n long, sums array<double>",
            )
            .select("n", F.posexplode("sums").alias("n_trees", "sum"))
            .groupBy("n_trees")
            .agg(F.sum("n").alias("n"), F.sqrt(F.sum("sum") / F.sum("n")).alias("rmse"))
        )

    def split_counts(self, model_name: str, n_features: int) -> np.ndarray:
        """Count how many times a model splits on each feature."""
        split_features = [
            split.feature
            for tree in self.models[model_name].trees
            for split in tree.splits
        ]
        return np.bincount(np.array(split_features, int), minlength=n_features)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the tree nodes to Parquet (``NODES_SCHEMA``) and the initial predictions to JSON.

        These two files are all that another tool needs to compute predictions.
        """
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist(list(self._nodes()), NODES_SCHEMA), buffer)
        files.write_bytes(
            spark, f"{folder}/nodes.parquet", buffer.getvalue().to_pybytes()
        )
        initial_predictions = {name: model.start for name, model in self.models.items()}
        files.write_json(
            spark,
            f"{folder}/trees.json",
            {"starts": initial_predictions, "feature_names": list(self.feature_names)},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> BoostedTrees:
        metadata = files.read_json(spark, f"{folder}/trees.json")
        models = {
            name: Booster(start, []) for name, start in metadata["starts"].items()
        }
        nodes = pq.read_table(
            pa.BufferReader(files.read_bytes(spark, f"{folder}/nodes.parquet"))
        ).to_pylist()
        for (name, _), tree_nodes in groupby(
            nodes, lambda node: (node["model"], node["tree"])
        ):
            models[name].trees.append(_nodes_to_tree(list(tree_nodes)))
        return cls(models, metadata["feature_names"])

    def _nodes(self) -> Iterator[dict]:
        for name, model in self.models.items():
            for tree_number, tree in enumerate(model.trees, 1):
                nodes = [
                    {
                        "model": name,
                        "tree": tree_number,
                        "path": path,
                        "n_posts": int(n_rows),
                        "value": value,
                    }
                    for path, n_rows, value in zip(
                        tree.paths(), tree.n_rows, tree.values
                    )
                ]
                for order, (node, index, threshold, gain) in enumerate(tree.splits, 1):
                    nodes[node].update(
                        feature_index=index,
                        threshold=threshold,
                        gain=gain,
                        split_order=order,
                    )
                    nodes[node]["feature"] = (
                        self.feature_names[index] if self.feature_names else None
                    )
                yield from nodes


def _nodes_to_tree(nodes: list[dict]) -> Tree:
    internal_nodes = sorted(
        (node["split_order"], i) for i, node in enumerate(nodes) if node["split_order"]
    )
    splits = [
        Split(i, nodes[i]["feature_index"], nodes[i]["threshold"], nodes[i]["gain"])
        for _, i in internal_nodes
    ]
    return Tree(
        splits,
        *(
            np.array([node[name] for node in nodes], float)
            for name in ("n_posts", "value")
        ),
    )
