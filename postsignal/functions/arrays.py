"""Expressions over array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postsignal.functions.numbers import is_finite


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression at every reference, and once per element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    return total(F.zip_with(left, right, lambda a, b: a * b))


def euclidean_norm(values: Column) -> Column:
    sum_of_squares = F.aggregate(
        values.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    return F.sqrt(sum_of_squares)


def unit_length(values: Column) -> Column:
    """L2-normalise a vector. A zero vector is returned unchanged."""
    return bind_once(
        euclidean_norm(values),
        lambda norm: F.transform(
            values, lambda x: F.when(norm != 0, x / norm).otherwise(x)
        ),
    )


def is_usable_vector(values: Column, size: int) -> Column:
    """Check that the array has exactly ``size`` elements, all finite. Never returns null."""
    return values.isNotNull() & (F.size(values) == size) & F.forall(values, is_finite)


def value_counts(values: Column) -> Column:
    """Return ``struct(value, occurrences)`` for each distinct element by run-length encoding the sorted array."""

    def run_length_encode(sorted_values: Column) -> Column:
        run_ends = F.array_compact(
            F.transform(
                sorted_values,
                lambda value, i: F.when(
                    ~value.eqNullSafe(F.get(sorted_values, i + 1)), i
                ),
            )
        )
        return bind_once(
            run_ends,
            lambda ends: F.transform(
                ends,
                lambda end, run_index: F.struct(
                    sorted_values[end].alias("value"),
                    (end - F.coalesce(F.get(ends, run_index - 1), F.lit(-1))).alias(
                        "occurrences"
                    ),
                ),
            ),
        )

    return bind_once(F.sort_array(values), run_length_encode)
