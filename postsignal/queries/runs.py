"""Queries that evaluate, report on, publish, compare and ensemble past runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.operators import runs
from postsignal.operators.diagnostics import top_features
from postsignal.operators.metrics import METRICS
from postsignal.plans.evaluation import EvaluationResult, build_report, evaluate
from postsignal.plans.publishing import (
    export_sample,
    publish_finished_runs,
    published_summary,
    update_leaderboard,
)
from postsignal.plans.workspace import Workspace, latest_archived_run
from postsignal.queries.inputs import predictions
from postsignal.sources.run_table import RunTable
from postsignal.sources.tables import read_table


def _metrics_row(evaluation: EvaluationResult) -> DataFrame:
    return evaluation.spark.range(1, numPartitions=1).select(
        F.lit(evaluation.record.run_id).alias("run_id"),
        F.lit(evaluation.metrics["n"]).cast("long").alias("n"),
        *(
            F.lit(evaluation.metrics[name]).cast("double").alias(name)
            for name in METRICS
        ),
    )


def evaluate_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest finished run and return its error metrics overall, by subreddit and by month."""
    evaluation = evaluate(
        Workspace.scratch(spark), latest_archived_run(spark, data_dir)
    )
    metrics = (
        _metrics_row(evaluation)
        .filter("n > 0")
        .withColumns({"scope": F.lit("overall"), "label": F.lit("all")})
    )
    for scope in ("subreddit", "month"):
        scope_metrics = evaluation.table(f"by_{scope}").withColumns(
            {"scope": F.lit(scope), "label": F.col(scope)}
        )
        metrics = metrics.unionByName(scope_metrics, allowMissingColumns=True)
    return metrics.select("run_id", "scope", "label", "n", *METRICS)


def build_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for the latest finished run and return its contents as a single row."""
    report = build_report(
        Workspace.scratch(spark), latest_archived_run(spark, data_dir)
    )

    def collect_sorted(table_name: str, column_name: str, order_by: str) -> Column:
        sorted_structs = F.sort_array(
            F.collect_list(F.struct(order_by, F.col(column_name).alias("item")))
        )
        return report.table(table_name).agg(sorted_structs["item"]).scalar()

    return _metrics_row(report).select(
        "run_id",
        F.lit(report.record.model_type).alias("model_type"),
        F.lit(report.record.test_size).alias("test_size"),
        F.lit(report.record.log1p_target).alias("log1p_target"),
        F.lit(report.record.tracking_id).cast("string").alias("tracking_id"),
        "n",
        *METRICS,
        collect_sorted("sample", "id", order_by="id").alias("sample_ids"),
        collect_sorted("by_subreddit", "subreddit", order_by="rmse").alias(
            "subreddits"
        ),
        collect_sorted("by_month", "month", order_by="month").alias("months"),
        collect_sorted("by_month", "rmse", order_by="month").alias("monthly_rmse"),
    )


def publish_run_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all finished runs, republish the latest, and return per-run counts from the published table."""
    run_registry = read_table(spark, data_dir, "runs")
    run_predictions = predictions(spark, data_dir)
    table = RunTable(
        Workspace.scratch(spark).result("published"), run_predictions.schema
    )
    publish_finished_runs(table, run_registry, run_predictions)
    publish_finished_runs(table, runs.get_latest_run(run_registry), run_predictions)
    return published_summary(table, run_registry)


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the leaderboard of finished runs with their metrics, ranks and latest-run flags."""
    output = Workspace.scratch(spark).output("leaderboard")
    return update_leaderboard(
        output, read_table(spark, data_dir, "runs"), predictions(spark, data_dir)
    )


def export_prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a deterministic sample of 2,000 predictions from the latest run to CSV and read it back."""
    latest_run = runs.get_latest_run(read_table(spark, data_dir, "runs"))
    run_predictions = (
        predictions(spark, data_dir)
        .join(latest_run, "run_id", "left_semi")
        .withColumnRenamed("ups", "label")
    )
    return export_sample(run_predictions, Workspace.scratch(spark).result("sample"))


def top_run_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest saved coefficients or feature importances for each run."""
    return top_features(
        read_table(spark, data_dir, "run_coefficients"),
        read_table(spark, data_dir, "run_importances"),
    )


def ensemble_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average predictions across the latest run of each model type, for posts predicted by all of those runs."""
    run_predictions = predictions(spark, data_dir)
    members = runs.ensemble_members(
        read_table(spark, data_dir, "runs"), run_predictions
    )
    return runs.ensemble_average(run_predictions, members).select(
        "id", "prediction", F.lit(len(members)).alias("n_members")
    )


def ensemble_vs_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics for the averaged ensemble and its members on the same posts."""
    run_predictions = predictions(spark, data_dir)
    return runs.compare_ensemble_to_members(
        run_predictions,
        runs.ensemble_members(read_table(spark, data_dir, "runs"), run_predictions),
    )


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MAE and win counts for each pair of runs, on the posts that both predicted."""
    return runs.compare_runs(predictions(spark, data_dir))
