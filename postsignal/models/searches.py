"""Matrix-free solvers for penalised least squares, using only moments and matrix-vector products.

In each iteration, a solver supplies a vector, receives ``X.T @ X @ vector`` from a pass over the rows, and takes a
step. Max-abs scaling and centring are applied to the vectors, so the matrix stays sparse. A vector has one element
per feature. It is a NumPy array or, if there are too many features, distributed across the executors.

Spark ML's ``LinearRegression`` standardises every column regardless of its settings. On character n-grams it then
needs three times as many passes for the same accuracy, and it cannot share passes across multiple fits.
"""

from __future__ import annotations

import sys
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar, NamedTuple, Protocol

import numpy as np
from numpy.lib.mixins import NDArrayOperatorsMixin

from postsignal.models.linear import report_unconverged
from postsignal.settings import LinearSettings

Vector = np.ndarray | NDArrayOperatorsMixin

# Character n-grams are nearly collinear. Scaling all columns to the same norm hides that structure from conjugate
# gradients and doubles the iteration count, so only columns with a sum of squares above this are scaled.
CURVATURE_FLOOR = 1_000.0

# Non-monotone line search: accept a spectral step if the objective stays below its maximum over this many prior steps.
STEP_HISTORY_SIZE = 10
MIN_STEPS = 5


class RegressionProblem(NamedTuple):
    """A label column and the settings used to fit it."""

    label: str
    settings: LinearSettings


class Moments(NamedTuple):
    """Summary statistics over all rows for the feature columns, the labels, and their cross products."""

    n: int
    max_abs: Vector
    sums: Vector
    squares: Vector
    label_sums: Sequence[float]
    label_squares: Sequence[float]
    label_products: Sequence[Vector]

    def __add__(self, other: Moments) -> Moments:
        summed = Moments(*map(np.add, self, other))
        return summed._replace(max_abs=np.maximum(self.max_abs, other.max_abs))


class VectorOps(Protocol):
    def totals(self, *vectors: Vector) -> list[float]:
        """Return the sum of each vector. Summing several in one call costs no more than summing one."""


class NumpyVectorOps:
    def totals(self, *vectors: np.ndarray) -> list[float]:
        return [float(vector.sum()) for vector in vectors]


def create_solver(
    moments: Moments, label: int, settings: LinearSettings, vector_ops: VectorOps
) -> Solver:
    if moments.n == 0:
        raise ValueError("There are no training rows.")
    l1, _ = settings.penalties(moments.n)
    return (SpectralProximalGradient if l1 else ConjugateGradients)(
        moments, label, settings, vector_ops
    )


class Solver(ABC):
    """Minimises ``smooth + l1 * |w|_1``, where ``smooth`` is ``(sum(error^2) + l2 * |w|^2) / 2``.

    ``descent`` is the negative gradient of ``smooth`` at ``coefficients``, and ``mean_change`` is the change in the
    mean prediction from a full step along ``direction``.
    """

    # Names of the state vectors updated at each step.
    changing: ClassVar = ("coefficients", "descent", "direction")

    # Progress is uneven, so convergence is checked over a trailing window covering this fraction of all steps.
    patience: ClassVar[float]

    def __init__(
        self,
        moments: Moments,
        label: int,
        settings: LinearSettings,
        vector_ops: VectorOps,
    ):
        self.settings = settings
        self.vectors = vector_ops
        self.n = moments.n
        self.l1, self.l2 = (self.n * penalty for penalty in settings.penalties(self.n))
        self.scale = 1 / moments.max_abs
        centring = settings.fit_intercept / self.n
        self.means = centring * moments.sums * self.scale
        self.label_mean = centring * moments.label_sums[label]
        self.curvature = moments.squares * self.scale**2 + self.l2
        self.coefficients = self.direction = 0.0 * self.scale
        self.mean_change = 0.0
        self.descent = (
            moments.label_products[label] * self.scale
            - self.n * self.label_mean * self.means
        )
        self.smooth = (moments.label_squares[label] - self.n * self.label_mean**2) / 2
        self.objectives = [self.smooth]
        self.rounding = sys.float_info.epsilon * moments.label_squares[label]

    def is_done(self) -> bool:
        return (
            self._has_converged() or len(self.objectives) > self.settings.max_iterations
        )

    def probe(self) -> Vector:
        """Return the vector to multiply by ``X.T @ X`` for the next step."""
        return self.direction * self.scale

    def step(self, gram_product: Vector) -> None:
        centred = gram_product * self.scale - self.n * self.mean_change * self.means
        self._step(centred + self.l2 * self.direction)

    def solution(self) -> tuple[Vector, float, int]:
        """Return the coefficients of the scaled columns, the intercept, and the number of steps taken."""
        if not self._has_converged():
            report_unconverged(self.settings)
        (mean_output,) = self.vectors.totals(self.means * self.coefficients)
        return (
            self.coefficients,
            float(self.label_mean - mean_output),
            len(self.objectives) - 1,
        )

    @abstractmethod
    def _step(self, hessian_product: Vector) -> None:
        """Step along ``direction`` and choose the next one. ``hessian_product`` is a full step's gradient change."""

    @abstractmethod
    def _stands_still(self) -> bool:
        """Return whether the next step would be within floating-point rounding error."""

    def _has_converged(self) -> bool:
        n_steps = len(self.objectives) - 1
        recent = self.objectives[int(n_steps * (1 - self.patience)) :]
        has_plateaued = (
            n_steps >= MIN_STEPS
            and max(recent) - min(recent) <= self.settings.tolerance * recent[-1]
        )
        return has_plateaued or self._stands_still()

    def _move(self, step_length: float, hessian_product: Vector) -> None:
        self.coefficients = self.coefficients + step_length * self.direction
        self.descent = self.descent - step_length * hessian_product


class ConjugateGradients(Solver):
    """Preconditioned conjugate gradient solver for ridge regression."""

    patience = 0.25

    def __init__(
        self,
        moments: Moments,
        label: int,
        settings: LinearSettings,
        vector_ops: VectorOps,
    ):
        super().__init__(moments, label, settings, vector_ops)
        self.curvature = self.curvature + CURVATURE_FLOOR
        self.direction = self.descent / self.curvature
        self.slope, self.mean_change = vector_ops.totals(
            self.descent * self.direction, self.means * self.direction
        )

    def _step(self, hessian_product: Vector) -> None:
        step_length = (
            self.slope / self.vectors.totals(self.direction * hessian_product)[0]
        )
        self._move(step_length, hessian_product)
        self.smooth -= step_length * self.slope / 2
        self.objectives.append(self.smooth)
        preconditioned = self.descent / self.curvature
        previous_slope = self.slope
        self.slope, mean_change = self.vectors.totals(
            self.descent * preconditioned, self.means * preconditioned
        )
        self.mean_change = mean_change + self.slope / previous_slope * self.mean_change
        self.direction = preconditioned + self.slope / previous_slope * self.direction

    def _stands_still(self) -> bool:
        return self.slope <= self.rounding


class SpectralProximalGradient(Solver):
    """Lasso and elastic net solver (Wright, Nowak and Figueiredo, 2009). Unselected coefficients are exactly 0."""

    patience = 0.5

    def __init__(
        self,
        moments: Moments,
        label: int,
        settings: LinearSettings,
        vector_ops: VectorOps,
    ):
        super().__init__(moments, label, settings, vector_ops)
        self.l1_penalty = 0.0
        self._aim(step_size=1.0)

    def _step(self, hessian_product: Vector) -> None:
        terms = (
            self.direction * hessian_product,
            self.direction * self.descent,
            self._l1_penalties_at(1.0),
        )
        directional_curvature, slope, l1_penalty = self.vectors.totals(*terms)
        step_length = 1.0
        directional_curvature = max(directional_curvature, self.rounding)
        decrease = slope - (l1_penalty - self.l1_penalty)
        if self.objectives[-1] - decrease + directional_curvature / 2 >= max(
            self.objectives[-STEP_HISTORY_SIZE:]
        ):
            step_length = decrease / directional_curvature
            (l1_penalty,) = self.vectors.totals(self._l1_penalties_at(step_length))
        self._move(step_length, hessian_product)
        self.smooth -= step_length * (slope - step_length * directional_curvature / 2)
        self.l1_penalty = l1_penalty
        self.objectives.append(self.smooth + l1_penalty)
        self._aim(self.distance / directional_curvature)

    def _aim(self, step_size: float) -> None:
        scaled_step = step_size / self.curvature
        target = self.coefficients + scaled_step * self.descent
        self.direction = (
            np.sign(target) * np.maximum(np.abs(target) - scaled_step * self.l1, 0.0)
            - self.coefficients
        )
        terms = self.curvature * self.direction**2, self.means * self.direction
        self.distance, self.mean_change = self.vectors.totals(*terms)

    def _l1_penalties_at(self, step_length: float) -> Vector:
        return self.l1 * np.abs(self.coefficients + step_length * self.direction)

    def _stands_still(self) -> bool:
        return self.distance <= self.rounding
