"""Select, rank, ensemble and compare model runs. The run registry has one row per run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from postsignal.functions.numbers import is_finite
from postsignal.operators.metrics import (
    regression_metrics,
    filter_evaluable_predictions,
)
from postsignal.operators.ranking import top_per_group

MAX_ENSEMBLE_MEMBERS = 100


class NoFinishedRunError(LookupError):
    """Raised when a job requires a finished run and none exists."""


def _latest_first() -> list[Column]:
    return [F.desc("finished_at"), F.desc("run_id")]


def finished(runs: DataFrame) -> DataFrame:
    return runs.dropna(subset="finished_at")


def get_latest_run(runs: DataFrame) -> DataFrame:
    """Return the most recently finished run, which may differ from the most recently started."""
    return finished(runs).orderBy(*_latest_first()).limit(1)


def latest_run(runs: DataFrame) -> Row | None:
    return get_latest_run(runs).first()


def compute_run_metrics(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute metrics for every finished run. ``n`` is 0 for runs with no evaluable predictions."""
    finished_runs = finished(runs).select("run_id", "model_type", "finished_at")
    return finished_runs.join(regression_metrics(predictions), "run_id", "left").fillna(
        0, "n"
    )


def leaderboard(run_metrics: DataFrame) -> DataFrame:
    """Flag the latest run, overall and per model type, and rank the runs by RMSE."""
    rank = F.rank().over(Window.orderBy(F.asc_nulls_last("rmse")))
    return run_metrics.withColumns(
        {
            "is_latest": F.row_number().over(Window.orderBy(*_latest_first())) == 1,
            "is_latest_of_type": F.row_number().over(
                Window.partitionBy("model_type").orderBy(*_latest_first())
            )
            == 1,
            "rmse_rank": F.when(F.col("rmse").isNotNull(), rank),
        }
    )


def ensemble_members(runs: DataFrame, predictions: DataFrame) -> list[str]:
    """Return the id of each model type's latest finished run, provided it has a finite prediction."""
    latest_runs = top_per_group(
        finished(runs), ["model_type"], _latest_first(), 1
    ).select("run_id")
    runs_with_predictions = (
        predictions.filter(is_finite(F.col("prediction"))).select("run_id").distinct()
    )
    members = (
        latest_runs.join(runs_with_predictions, "run_id")
        .orderBy("run_id")
        .take(MAX_ENSEMBLE_MEMBERS + 1)
    )
    if len(members) > MAX_ENSEMBLE_MEMBERS:
        raise ValueError(
            f"An ensemble takes at most {MAX_ENSEMBLE_MEMBERS} model types."
        )
    return [member.run_id for member in members]


def ensemble_average(predictions: DataFrame, member_ids: list[str]) -> DataFrame:
    """Return ``id`` and the mean ``prediction`` for each post predicted by every ensemble member."""
    if not member_ids:
        raise NoFinishedRunError(
            "Nothing to average: no latest finished run has a finite prediction."
        )
    return _pivot_member_predictions(predictions, member_ids).select("id", "prediction")


def compare_ensemble_to_members(
    predictions: DataFrame, member_ids: list[str]
) -> DataFrame:
    """Evaluate the ensemble and each member on their shared posts, using the last member's ``ups`` as labels."""
    columns = {("ensemble", True): "prediction"} | {
        (run_id, False): f"vote_{i}" for i, run_id in enumerate(member_ids)
    }
    candidates = [
        F.struct(
            F.lit(name).alias("candidate"),
            F.lit(flag).alias("is_ensemble"),
            F.col(column).alias("prediction"),
        )
        for (name, flag), column in columns.items()
    ]
    unpivoted_df = _pivot_member_predictions(predictions, member_ids).select(
        "ups", F.inline(F.array(*candidates))
    )
    return regression_metrics(unpivoted_df, ["candidate", "is_ensemble"])


def _pivot_member_predictions(
    predictions: DataFrame, member_ids: list[str]
) -> DataFrame:
    """Pivot to one row per post: each member's ``vote_<i>``, the mean ``prediction`` and the last member's ``ups``."""

    def max_for_runs(run_ids: list[str], column: str) -> Column:
        return F.max(F.when(F.col("run_id").isin(run_ids), F.col(column)))

    member_predictions = {
        f"vote_{i}": max_for_runs([run_id], "prediction")
        for i, run_id in enumerate(member_ids)
    }
    mean = F.try_divide(
        sum(member_predictions.values(), F.lit(0.0)), F.lit(len(member_ids))
    )
    columns = {
        **member_predictions,
        "prediction": mean,
        "ups": max_for_runs(member_ids[-1:], "ups"),
    }
    return (
        predictions.filter(
            F.col("run_id").isin(member_ids) & is_finite(F.col("prediction"))
        )
        .groupBy("id")
        .agg(*(column.alias(name) for name, column in columns.items()))
        .dropna(subset="prediction")
    )


def compare_runs(predictions: DataFrame) -> DataFrame:
    """Compute MAE and win counts for each pair of runs on the posts that both predicted.

    Duplicate rows collapse to one error per post and run. Run pairs are generated within each post's row
    and partially aggregated in the same task, so only per-pair totals are shuffled.
    """
    error = F.struct("run_id", F.abs("residual").alias("error"))
    post_errors = (
        filter_evaluable_predictions(predictions)
        .groupBy("id")
        .agg(F.sort_array(F.collect_set(error)).alias("errors"))
    )
    error_a = F.col("a.error")
    error_b = F.col("b.error")
    return (
        post_errors.select("errors", F.posexplode("errors").alias("n_earlier", "b"))
        .select(F.explode(F.slice("errors", 1, F.col("n_earlier"))).alias("a"), "b")
        .groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b"))
        .agg(
            F.count("*").alias("n_shared"),
            F.avg(error_a).alias("mae_a"),
            F.avg(error_b).alias("mae_b"),
            F.count_if(error_a < error_b).alias("a_better"),
            F.count_if(error_b < error_a).alias("b_better"),
            F.count_if(error_a == error_b).alias("n_tied"),
        )
    )
