"""Single-pass approximate aggregations that use bounded memory regardless of group size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postsignal.operators import sketches
from postsignal.operators.terms import CharTerms, WordTerms
from postsignal.queries.inputs import (
    read_cleaned_posts,
    predictions,
    read_raw_posts,
    stop_words,
)


def approx_target_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median score and the exact count and mean per subreddit and per author."""
    return sketches.approx_score_medians(read_raw_posts(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th, 95th and 99th percentiles of absolute error for each run."""
    return sketches.approx_error_quantiles(predictions(spark, data_dir))


def approx_top_char_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find character n-grams with a relative frequency of at least 0.02%, as candidates for a capped vocabulary."""
    frequent_ngrams = sketches.frequent_terms(
        read_cleaned_posts(spark, data_dir), CharTerms()
    )
    return frequent_ngrams.withColumnRenamed("total", "total_grams")


def approx_feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author, unigram and bigram counts for sizing vocabularies and hash spaces."""
    return sketches.approx_cardinalities(
        read_cleaned_posts(spark, data_dir), WordTerms(stop_words(spark, data_dir))
    )
