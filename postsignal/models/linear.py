"""Linear models, fitted on dense features with Spark ML's ``LinearRegression``."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.functions.arrays import dot
from postsignal.settings import LinearSettings
from postsignal.sources import files

logger = logging.getLogger(__name__)

# Up to this many features, the fit uses the normal equations, which need only one pass over the data.
MAX_ONE_PASS_FEATURES = 2_048

# Steps on the normal equations read no data, so this many count as one iteration towards ``max_iterations``.
CHEAP_STEPS_PER_ITERATION = 100


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging."""


def report_unconverged(settings: LinearSettings) -> None:
    message = f"The {settings.kind} fit did not converge within max_iterations={settings.max_iterations}."
    if not settings.allow_unconverged:
        raise NotConvergedError(
            f"{message} Raise that, or set allow_unconverged to keep the model as it is."
        )
    logger.warning(message)


@dataclass
class LinearModel:
    coefficients: np.ndarray
    intercept: float
    n_steps: int = 0

    @classmethod
    def fit(
        cls, train_df: DataFrame, n_features: int, settings: LinearSettings
    ) -> LinearModel:
        """Fit ``label`` on ``features``, an array of length ``n_features``. The input is scanned several times.

        Spark divides the label by its standard deviation before it applies the L2 penalty. The penalties are
        rescaled so that it minimises the objective defined by ``settings``.
        """
        one_pass = n_features <= MAX_ONE_PASS_FEATURES
        std_expr = F.stddev_pop("label") if one_pass else F.stddev_samp("label")
        n_rows, label_std, label_mean = train_df.agg(
            F.count("*"), std_expr, F.avg("label")
        ).first()
        if n_rows == 0:
            raise ValueError("There are no training rows.")
        if not label_std and (settings.fit_intercept or not label_mean):
            return cls(np.zeros(n_features), label_mean)
        l1, l2 = settings.penalties(n_rows)
        l2 *= label_std or 0.0
        max_steps = settings.max_iterations * (
            CHEAP_STEPS_PER_ITERATION if one_pass else 1
        )
        model = LinearRegression(
            regParam=l1 + l2,
            elasticNetParam=l1 / (l1 + l2) if l1 else 0.0,
            standardization=False,
            fitIntercept=settings.fit_intercept,
            solver="normal" if one_pass else "l-bfgs",
            maxIter=max_steps,
            tol=settings.tolerance**2,
        ).fit(train_df.select("label", array_to_vector("features").alias("features")))
        if model.summary.totalIterations >= max_steps:
            report_unconverged(settings)
        return cls(
            model.coefficients.toArray(), model.intercept, model.summary.totalIterations
        )

    def output(self, features: Column) -> Column:
        """Return the prediction for an array column of features."""
        return self.intercept + dot(features, F.lit(self.coefficients))

    def save(self, spark: SparkSession, folder: str) -> None:
        document = {
            "intercept": self.intercept,
            "n_steps": self.n_steps,
            "coefficients": self.coefficients.tolist(),
        }
        files.write_json(spark, f"{folder}/linear.json", document)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LinearModel:
        document = files.read_json(spark, f"{folder}/linear.json")
        return cls(
            np.array(document["coefficients"]),
            document["intercept"],
            document["n_steps"],
        )
