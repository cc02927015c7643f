"""Post counts, score statistics and target encodings for subreddits and authors.

Keys are matched exactly, and the empty string is a valid key. Null keys do not belong to any group.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsignal.functions.numbers import exact_sum, safe_mean
from postsignal.operators.lookup import Lookup
from postsignal.operators.ranking import exact_median

KEYS = ("subreddit", "author")


def unpivot_keys(posts: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each post's non-null keys into ``key_type`` and ``key_value`` rows, so one scan covers both keys."""
    unpivoted_df = posts.select(*KEYS, *columns).unpivot(
        list(columns), list(KEYS), "key_type", "key_value"
    )
    return unpivoted_df.dropna(subset="key_value")


def score_statistics(posts: DataFrame, key: str) -> DataFrame:
    """Compute the count, mean and exact median of the non-null scores for each non-null ``key``."""
    keyed_posts = posts.dropna(subset=key)
    statistics = keyed_posts.groupBy(key).agg(
        F.count("ups").alias("n"), F.avg("ups").alias("mean_ups")
    )
    return statistics.join(
        exact_median(keyed_posts, [key], F.col("ups"), "median_ups"), key, "left"
    )


def score_totals(posts: DataFrame, *keys: str) -> DataFrame:
    """Compute counts and exact sums per group. Unlike means, these are additive and can be updated incrementally."""
    return posts.groupBy(*keys).agg(
        F.count("*").alias("n_posts"),
        F.count("ups").alias("n_scored"),
        exact_sum(F.col("ups")).alias("sum_ups"),
    )


def mean_score() -> Column:
    """Return the mean score expression for a ``score_totals`` row."""
    return safe_mean(F.col("sum_ups"), F.col("n_scored"))


def overall_mean(totals: DataFrame) -> float | None:
    """Compute the global mean score across all ``score_totals`` rows."""
    return totals.agg(safe_mean(F.sum("sum_ups"), F.sum("n_scored"))).first()[0]


def update_totals(
    totals: DataFrame, removed_posts: DataFrame, added_posts: DataFrame, key: str
) -> DataFrame:
    """Incrementally update ``score_totals`` for removed and added posts, dropping keys with no remaining posts."""
    measures = ("n_posts", "n_scored", "sum_ups")
    retractions = score_totals(removed_posts, key).withColumns(
        {name: -F.col(name) for name in measures}
    )
    combined_df = totals.unionByName(retractions).unionByName(
        score_totals(added_posts, key)
    )
    return (
        combined_df.groupBy(key)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .filter("n_posts > 0")
    )


class KeyMeans:
    """Target encoder backed by saved ``score_totals``, for posts that arrive individually with no batch to count."""

    def __init__(self, totals_by_key: Mapping[str, DataFrame]):
        self.lookups = {
            key: Lookup(totals_by_key[key].select(key, "n_scored", "sum_ups"), key)
            for key in KEYS
        }
        self.overall = overall_mean(totals_by_key[KEYS[0]])

    def attach(self, posts: DataFrame) -> DataFrame:
        """Add ``<key>_n`` and ``<key>_target_mean``, defaulting to 0 and the global mean for null or unseen keys."""
        for key, lookup in self.lookups.items():
            features = {
                f"{key}_n": F.coalesce("n_scored", F.lit(0)),
                f"{key}_target_mean": F.coalesce(mean_score(), F.lit(self.overall)),
            }
            posts = (
                lookup.attach(posts).withColumns(features).drop("n_scored", "sum_ups")
            )
        return posts


def with_post_counts(posts: DataFrame) -> DataFrame:
    """Add the post counts for each post's subreddit and author. Null keys get 0."""
    result = posts
    for key in KEYS:
        counts = posts.groupBy(key).agg(F.count("*").alias(f"{key}_post_count"))
        result = Lookup(counts, key).attach(result).fillna(0, f"{key}_post_count")
    return result


def with_leave_one_out_means(split_df: DataFrame) -> DataFrame:
    """Add the mean score and count of training posts per key, excluding the current post."""
    training_ups = F.when(~F.col("is_test"), F.col("ups"))
    result = split_df
    for key in KEYS:
        totals = score_totals(split_df.filter(~F.col("is_test")), key).drop("n_posts")
        n_others = F.coalesce(
            F.col("n_scored") - training_ups.isNotNull().cast("int"), F.lit(0)
        )
        mean = safe_mean(
            F.col("sum_ups") - F.coalesce(training_ups, F.lit(0)), n_others
        )
        result = (
            Lookup(totals, key)
            .attach(result)
            .withColumns({f"{key}_target_mean": mean, f"{key}_n": n_others})
        )
        result = result.drop("n_scored", "sum_ups")
    return result


def with_key_features(split_df: DataFrame) -> DataFrame:
    """Add ``<key>_post_count``, ``<key>_target_mean`` and ``<key>_seen`` to the train and test sets.

    Counts are computed separately for each set, and means use only training posts. For a key with no
    training posts, the target mean falls back to the median post count of the post's own set.
    """
    is_test = F.col("is_test")
    lookups = {}
    for key in KEYS:
        statistics = split_df.groupBy(key).agg(
            F.count_if(~is_test).alias("_n_train"),
            F.count_if(is_test).alias("_n_test"),
            F.avg(F.when(~is_test, F.col("ups"))).alias("_mean"),
        )
        lookups[key] = Lookup(statistics, key)
    return _target_encode(split_df, lookups, {"_n_train": ~is_test, "_n_test": is_test})


def with_saved_key_features(
    posts: DataFrame, totals_by_key: Mapping[str, DataFrame]
) -> DataFrame:
    """Add the ``with_key_features`` columns to a batch of posts, using means from each key's ``score_totals``."""
    lookups = {}
    for key in KEYS:
        means = totals_by_key[key].select(key, mean_score().alias("_mean"))
        lookups[key] = Lookup(
            posts.groupBy(key).agg(F.count("*").alias("_n")).join(means, key, "left"),
            key,
        )
    return _target_encode(posts, lookups, {"_n": F.lit(True)})


def _target_encode(
    posts: DataFrame, lookups: Mapping[str, Lookup], subsets: Mapping[str, Column]
) -> DataFrame:
    """Add count and target encodings. ``subsets`` maps each lookup count column to the predicate for its posts."""
    medians = (
        _median_post_counts(lookup.table, key, list(subsets))
        for key, lookup in lookups.items()
    )
    fallbacks = {row.key: row for row in reduce(DataFrame.union, medians).collect()}
    for key, lookup in lookups.items():
        count = F.coalesce(
            *(
                F.when(in_subset, F.col(count_col))
                for count_col, in_subset in subsets.items()
            ),
            F.lit(0),
        )
        fallback = (
            F.when(in_subset, fallbacks[key][count_col])
            for count_col, in_subset in subsets.items()
        )
        features = {
            f"{key}_post_count": count.cast("double"),
            f"{key}_target_mean": F.coalesce("_mean", *fallback),
            f"{key}_seen": F.col("_mean").isNotNull(),
        }
        posts = lookup.attach(posts).withColumns(features).drop("_mean", *subsets)
    return posts


def _median_post_counts(
    statistics: DataFrame, key: str, count_cols: list[str]
) -> DataFrame:
    """Return a single row with the median group size for each count column, weighted by post count.

    ``percentile`` stores one entry per distinct size, and n posts yield fewer than sqrt(2n) distinct sizes.
    """
    medians = [
        F.percentile(
            F.when(F.col(key).isNull(), 0).otherwise(F.col(count_col)),
            0.5,
            F.col(count_col),
        ).alias(count_col)
        for count_col in count_cols
    ]
    return statistics.agg(F.lit(key).alias("key"), *medians)
