"""Exact ranks, medians and quantiles for groups that may be too large for a single task.

An ordered window, like Spark's built-in ``median``, processes each group in a single task. This module
range-partitions the rows evenly instead. Only partition totals are combined per group, and a row's rank
is its partition's offset plus its rank within the partition. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postsignal.functions.numbers import ceil_divide, floor_divide
from postsignal.operators.sizing import is_small_input
from postsignal.session import checkpoint

TIES_PER_PIECE = 100_000


def _rank_range_columns(
    keys: Sequence[str], order: Sequence[str], weight: Column
) -> dict[str, Column]:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_total = F.sum(weight).over(running_window)
    return {
        "_before": running_total - weight,
        "_through": running_total,
        "_n": F.sum(weight).over(group_window),
    }


def _with_rank_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: Column,
    wanted: Column,
) -> DataFrame:
    """Add each row's rank range ``[_before, _through)`` and its group's total weight ``_n``.

    ``wanted`` is a filter predicate on these three columns. Partitions with no matching rank are never sorted.
    """
    if is_small_input(df):
        return df.withColumns(_rank_range_columns(keys, order, weight)).filter(wanted)
    # Range boundaries are sampled, so checkpoint to ensure both reads see the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    offsets = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.sum(weight).alias("_total"))
        .withColumns(_rank_range_columns(keys, ["_slice"], F.col("_total")))
        .filter(wanted)
        .select(*partition_keys, F.col("_before").alias("_offset"), "_n")
    )
    local_ranks = _rank_range_columns(partition_keys, order, weight)
    return (
        partitioned_df.join(offsets, partition_keys)
        .withColumns(
            {
                bound: F.col("_offset") + local_ranks[bound]
                for bound in ("_before", "_through")
            }
        )
        .filter(wanted)
        .drop("_slice", "_offset")
    )


def _rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value: Column, wanted: Column
) -> DataFrame:
    """Rank distinct non-null values. Ties are pre-aggregated into a single row before the shuffle."""
    value_counts = (
        df.select(*keys, value.alias("_value"))
        .dropna(subset="_value")
        .groupBy(*keys, "_value")
        .count()
    )
    return _with_rank_ranges(value_counts, keys, ["_value"], F.col("count"), wanted)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, in ascending ``order``."""
    ranked_df = _with_rank_ranges(df, keys, order, F.lit(1), wanted=F.lit(True))
    return ranked_df.select(*df.columns, F.col("_through").alias(name))


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    """Add exclusive (``before``) and inclusive (``through``) running sums of ``weight``, and the group ``total``."""
    ranked_df = _with_rank_ranges(df, keys, order, weight, wanted=F.lit(True))
    return ranked_df.select(*df.columns, "_before", "_through", "_n").toDF(
        *df.columns, "before", "through", "total"
    )


def rank_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return each non-null ``value`` with its 1-based ``position`` among its group's ``n`` sorted values.

    Ties are ranked as a single row, then split into chunks that are repartitioned and exploded.
    """
    chunk_start = F.col("_start")
    range_end = F.col("_through")
    return (
        _rank_distinct_values(df, keys, value, wanted=F.lit(True))
        .withColumn(
            "_start",
            F.explode(
                F.sequence(F.col("_before") + 1, range_end, F.lit(TIES_PER_PIECE))
            ),
        )
        .repartition(*keys, "_start")
        .select(
            *keys,
            F.col("_value").alias("value"),
            F.col("_n").alias("n"),
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + (TIES_PER_PIECE - 1), range_end)
                )
            ).alias("position"),
        )
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``position``. Each task shuffles only its local top ``k``."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def kth_smallest(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    k: Callable[[Column], Column],
    name: str,
) -> DataFrame:
    """Return the ``k(n)``-th smallest of each group's ``n`` non-null values.

    ``n_at_most`` counts the values less than or equal to it. Groups where ``k(n)`` exceeds ``n`` are omitted.
    """
    rank = k(F.col("_n"))
    contains_rank = (F.col("_before") < rank) & (rank <= F.col("_through"))
    kth_values = _rank_distinct_values(df, keys, value, contains_rank).select(
        *keys, "_value", "_n", "_through"
    )
    return kth_values.toDF(*keys, name, "n", "n_at_most")


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: Column, parts: int
) -> DataFrame:
    """Compute the quantiles that divide each group's non-null values into ``parts`` equal-frequency buckets.

    ``cut`` ranges from 1 to ``parts - 1``. Its ``quantile`` is at 0-based index ``cut * (n - 1) / parts`` of
    the sorted values, linearly interpolated between adjacent values.
    """
    range_start = F.col("_before")
    range_end = F.col("_through")
    last_index = F.col("_n") - 1
    n_intervals = F.greatest(last_index, F.lit(1))
    first_cut = F.when(range_start == 0, 1).otherwise(
        floor_divide((range_start - 1) * parts, n_intervals) + 1
    )
    last_cut = F.least(
        ceil_divide(range_end * parts, n_intervals) - 1, F.lit(parts - 1)
    )
    lower = F.min("_value").cast("double")
    upper = F.max("_value").cast("double")
    fraction = (F.col("cut") * last_index % parts) / parts
    return (
        _rank_distinct_values(df, keys, value, wanted=first_cut <= last_cut)
        .select(
            *keys,
            "_n",
            "_value",
            F.explode(F.sequence(first_cut, last_cut)).alias("cut"),
        )
        .groupBy(*keys, "_n", "cut")
        .agg((lower + fraction * (upper - lower)).alias("quantile"))
        .withColumnRenamed("_n", "n")
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Compute each group's median, averaging the middle two values for even counts. All-null groups are omitted."""
    return exact_quantiles(df, keys, value, parts=2).select(
        *keys, F.col("quantile").alias(name)
    )
