"""Evaluation of a finished run: metrics, error tables, plot data and the report."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.operators import diagnostics
from postsignal.operators.intervals import coverage, interval_coverage
from postsignal.operators.metrics import (
    errors_by_month,
    errors_by_subreddit,
    run_metrics,
    filter_evaluable_predictions,
)
from postsignal.plans.workspace import Run, RunRecord, Workspace
from postsignal.session import run_concurrently
from postsignal.sources import files
from postsignal.sources.tables import TableDescriptor, read_stored_table, write_table

REPORT_SAMPLE_ROWS = 10

TableBuilders = Mapping[str, Callable[[], DataFrame]]


@dataclass
class EvaluationResult:
    """A run's metrics and evaluation tables, as stored in ``folder``."""

    spark: SparkSession
    folder: str
    record: RunRecord
    metrics: dict[str, float | None]
    tables: dict[str, TableDescriptor]

    def table(self, name: str) -> DataFrame:
        return read_stored_table(self.spark, self.tables[name])


def evaluate(workspace: Workspace, run: Run) -> EvaluationResult:
    """Write a run's metrics as JSON and its tables as CSV, and add both to its record."""
    spark, record = workspace.spark, run.record
    with workspace.run_output(record.run_id, "evaluation").add() as folder:
        builders = {**_error_tables(run), **_figure_tables(run)}
        metrics, tables = _compute_metrics_and_write_tables(
            spark, folder, partial(run_metrics, run.predictions), builders
        )
    record = replace(record, evaluation_metrics=metrics, tables=record.tables | tables)
    workspace.save_record(record)
    return EvaluationResult(spark, folder, record, metrics, tables)


def build_report(workspace: Workspace, run: Run) -> EvaluationResult:
    """Overwrite the workspace report with the settings, metrics, sample rows and error tables for ``run``.

    Stored evaluation results are reused if available; otherwise they are computed from the predictions.
    """
    spark = workspace.spark
    record = workspace.record(run.record.run_id) or run.record
    builders = dict(_error_tables(run))
    if record.evaluation_metrics:
        builders = {
            name: partial(_read_error_table, spark, record, name) for name in builders
        }
    builders["sample"] = partial(_sample_predictions, run.predictions)

    def get_metrics() -> dict[str, float | None]:
        return record.evaluation_metrics or run_metrics(run.predictions)

    output = workspace.result("report")
    with output.replace() as folder:
        metrics, tables = _compute_metrics_and_write_tables(
            spark, folder, get_metrics, builders
        )
        files.write_json(spark, f"{folder}/run.json", asdict(record))
    committed_tables = {
        name: table | {"path": f"{output.path}/{name}"}
        for name, table in tables.items()
    }
    return EvaluationResult(spark, output.path, record, metrics, committed_tables)


_ERROR_TABLE_ORDER = {"by_subreddit": ["rmse", "subreddit"], "by_month": ["month"]}


def _error_tables(run: Run) -> TableBuilders:
    """Return builders for the error tables, including mean score and coverage of the widest interval, if any."""

    def build(name: str, errors_fn: Callable[..., DataFrame]) -> DataFrame:
        extra_aggs = [coverage(*interval) for interval in run.record.intervals[:1]]
        return errors_fn(
            run.predictions, F.avg("ups").alias("mean_ups"), *extra_aggs
        ).orderBy(_ERROR_TABLE_ORDER[name])

    return {
        "by_subreddit": partial(build, "by_subreddit", errors_by_subreddit),
        "by_month": partial(build, "by_month", errors_by_month),
    }


def _figure_tables(run: Run) -> TableBuilders:
    builders = {
        "by_length": partial(diagnostics.errors_by_length, run.predictions),
        "qq_fit": partial(diagnostics.qq_fit, run.predictions),
        "qq_points": partial(diagnostics.qq_points, run.predictions),
        "histogram": partial(diagnostics.residual_histogram, run.predictions),
        "density": partial(diagnostics.residual_density, run.predictions),
        "scatter": partial(diagnostics.scatter_sample, run.predictions),
    }
    if run.record.intervals:
        builders["interval_coverage"] = partial(
            interval_coverage, run.predictions, run.record.intervals
        )
    if run.coefficients is not None or run.importances is not None:
        builders["top_features"] = partial(
            diagnostics.top_features, run.coefficients, run.importances
        )
    return builders


def _read_error_table(spark: SparkSession, record: RunRecord, name: str) -> DataFrame:
    return read_stored_table(spark, record.tables[name]).orderBy(
        _ERROR_TABLE_ORDER[name]
    )


def _sample_predictions(predictions: DataFrame) -> DataFrame:
    """Return the evaluable rows with the smallest ids. Collecting the ids first avoids reading most of the text."""
    valid_df = filter_evaluable_predictions(predictions)
    sample_ids = [
        row.id
        for row in valid_df.select("id")
        .distinct()
        .orderBy("id")
        .take(REPORT_SAMPLE_ROWS)
    ]
    return (
        valid_df.filter(F.col("id").isin(sample_ids))
        .dropDuplicates(["id"])
        .coalesce(1)
        .sortWithinPartitions("id")
    )


def _compute_metrics_and_write_tables(
    spark: SparkSession,
    folder: str,
    get_metrics: Callable[[], dict[str, float | None]],
    builders: TableBuilders,
) -> tuple[dict[str, float | None], dict[str, TableDescriptor]]:
    def write(name: str) -> TableDescriptor:
        return write_table(builders[name](), f"{folder}/{name}", "csv")

    metrics, *descriptors = run_concurrently(
        spark, get_metrics, *(partial(write, name) for name in builders)
    )
    files.write_json(spark, f"{folder}/metrics.json", metrics)
    return metrics, dict(zip(builders, descriptors))
