"""Publishing of finished runs: a combined predictions table, a leaderboard and a sample for local analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.functions.numbers import is_finite
from postsignal.operators.lookup import Lookup
from postsignal.operators.runs import finished, leaderboard, compute_run_metrics
from postsignal.sources.keyed_table import KeyedTable
from postsignal.sources.outputs import Output
from postsignal.sources.run_table import RunTable
from postsignal.sources.tables import read_csv, write_csv
from postsignal.sources.versions import VersionStore

SAMPLE_ROWS = 2_000


def publish_finished_runs(
    table: RunTable, runs: DataFrame, predictions: DataFrame
) -> None:
    """Publish predictions for the finished ``runs``, leaving other runs in the table unchanged."""
    table.publish(
        Lookup(finished(runs).select("run_id"), "run_id").attach(predictions, "inner")
    )


def published_summary(table: RunTable, runs: DataFrame) -> DataFrame:
    """Count the rows, distinct posts, finite predictions and body characters for each published run."""
    counts = (
        table.read()
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("id").alias("n_posts"),
            F.count_if(is_finite(F.col("prediction"))).alias("n_finite"),
            F.sum(F.length("body")).alias("body_chars"),
        )
    )
    return runs.select("run_id", "model_type").join(counts, "run_id")


def update_leaderboard(
    metrics_store: VersionStore, runs: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Upsert metrics for the finished ``runs`` into ``metrics_store`` and rank all stored runs."""
    metrics = compute_run_metrics(runs, predictions)
    table = KeyedTable(metrics_store, metrics.schema, ["run_id"])
    table.upsert(metrics)
    return leaderboard(table.read())


def export_sample(
    predictions: DataFrame, output: Output, size: int = SAMPLE_ROWS
) -> DataFrame:
    """Overwrite ``output`` with a single CSV file of ``id``, ``prediction`` and ``label``, and read it back.

    Sampling takes the ids with the smallest hashes, so models scored on the same posts get the same sample.
    """
    sample = (
        predictions.select("id", "prediction", "label")
        .dropDuplicates(["id"])
        .orderBy(F.md5("id"), "id")
    )
    with output.replace() as folder:
        write_csv(sample.limit(size), folder)
    return read_csv(output.spark, output.path, sample.schema)
