"""Numeric expressions: finiteness checks, target transforms, seeded random values and the normal distribution."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numerator and denominator polynomials of the normal quantile function, highest power first, from
# Wichura (1988), "Algorithm AS 241: The Percentage Points of the Normal Distribution".
_CENTRAL_COEFFICIENTS = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        0.0012426609473880784386,
        0.026532189526576123093,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        0.0148753612908506148525,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def exact_sum(values: Column) -> Column:
    """Sum 64-bit integers without overflow or precision loss. Return 0 if there are no values."""
    return F.coalesce(F.sum(values.cast("decimal(38,0)")), F.lit(0))


def safe_mean(total: Column, count: Column) -> Column:
    """Compute the mean from a sum and a count. Return null if the count is 0."""
    return F.try_divide(total.cast("double"), count)


def floor_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division of non-negative numbers."""
    return F.call_function("div", dividend, divisor)


def ceil_divide(dividend: Column, divisor: Column) -> Column:
    return floor_divide(dividend + divisor - 1, divisor)


def ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(count * fraction)`` without rounding errors."""
    return ceil_divide(
        count.cast("decimal(19,0)") * fraction.numerator, F.lit(fraction.denominator)
    )


def to_target(ups: Column, log1p: bool) -> Column:
    """Convert scores to the training target. The optional log transform compresses their heavy tail."""
    return F.log1p(ups) if log1p else ups.cast("double")


def from_target(prediction: Column, log1p: bool) -> Column:
    """Convert a prediction back to the original score scale, without clipping."""
    return F.expm1(prediction) if log1p else prediction


def seeded_digest(identifier: Column, seed: int) -> Column:
    """Return a pseudo-random hex digest that depends only on the seed and the id."""
    return F.md5(F.concat(F.lit(f"{seed}:"), identifier))


def seeded_uniform(identifier: Column, seed: int) -> Column:
    """Map the first 32 bits of the seeded digest to a uniform value in [0, 1)."""
    return F.conv(F.substring(seeded_digest(identifier, seed), 1, 8), 16, 10).cast(
        "bigint"
    ) / float(2**32)


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    result = F.lit(coefficients[0])
    for coefficient in coefficients[1:]:
        result = result * x + coefficient
    return result


def _evaluate_rational(
    polynomials: tuple[Sequence[float], Sequence[float]], x: Column
) -> Column:
    return _evaluate_polynomial(polynomials[0], x) / _evaluate_polynomial(
        polynomials[1], x
    )


def normal_quantile(probability: Column) -> Column:
    """Compute the inverse CDF of the standard normal distribution, accurate to about 16 digits."""
    offset = probability - 0.5
    r = F.sqrt(-F.log(F.least(probability, 1.0 - probability)))
    return (
        F.when(
            F.abs(offset) <= 0.425,
            offset
            * _evaluate_rational(_CENTRAL_COEFFICIENTS, 0.180625 - offset * offset),
        )
        .when(
            r <= 5.0, F.signum(offset) * _evaluate_rational(_TAIL_COEFFICIENTS, r - 1.6)
        )
        .otherwise(
            F.signum(offset) * _evaluate_rational(_FAR_TAIL_COEFFICIENTS, r - 5.0)
        )
    )


def normal_density(x: Column, mean: Column, stddev: Column) -> Column:
    z = (x - mean) / stddev
    return F.exp(-0.5 * z * z) / (stddev * math.sqrt(2 * math.pi))
