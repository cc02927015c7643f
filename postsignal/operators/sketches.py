"""Single-pass sketches with bounded memory per group, for sizing vocabularies and monitoring large tables."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsignal.operators.batches import Batches, split_batches, map_batches
from postsignal.operators.metrics import filter_evaluable_predictions
from postsignal.operators.target_stats import unpivot_keys
from postsignal.operators.terms import Terms, WordTerms, feature_name
from postsignal.session import checkpoint, session_defaults

# The relative rank error of an approximate percentile is at most 1 / accuracy.
MEDIAN_ACCURACY = 1_000
TAIL_ACCURACY = 10_000

# A HyperLogLog sketch with 2^14 registers has a relative standard error of 0.8%.
HLL_REGISTER_BITS = 14

# A task falls back to sort-based aggregation at this many groups. Their sketches take under 100 MB.
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2000"
}


def approx_score_medians(posts: DataFrame) -> DataFrame:
    """Compute the exact count, exact mean and approximate median of scores per subreddit and per author."""
    return (
        unpivot_keys(posts.dropna(subset="ups"), "ups")
        .groupBy("key_type", "key_value")
        .agg(
            F.count("*").alias("n"),
            F.avg("ups").alias("mean_ups"),
            F.percentile_approx(
                F.col("ups").cast("double"), 0.5, MEDIAN_ACCURACY
            ).alias("median_ups"),
        )
    )


def approx_error_quantiles(
    predictions: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of absolute error from a single sketch per run."""
    estimates = F.percentile_approx(
        F.abs("residual"),
        [percentile / 100 for percentile in percentiles],
        TAIL_ACCURACY,
    )
    return (
        filter_evaluable_predictions(predictions)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("run_id", "n", F.explode("estimates").alias("percent", "abs_error"))
        .select("run_id", "percent", "n", "abs_error")
    )


def frequent_terms(
    posts: DataFrame, analyzer: Terms, share: float = 0.0002
) -> DataFrame:
    """Find heavy hitters: all terms with at least ``share`` of ``total`` occurrences, and none under 3/4 of that.

    Each task keeps a Misra-Gries summary of ``4 / share`` counters, which undercounts by at most
    ``share / 4`` of the occurrences the task processed. The summaries are mergeable (Agarwal et al., 2012).
    """
    n_counters = math.ceil(4 / share)

    def summarise_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        terms = pa.array([], pa.string())
        counts = np.zeros(0, np.int64)
        n_occurrences = 0
        for batch in split_batches(batches):
            batch_terms = analyzer.find(batch[0])
            n_occurrences += len(batch_terms.term)
            merged = pa.concat_arrays(
                [terms, batch_terms.names.cast(pa.string())]
            ).dictionary_encode()
            counts = np.bincount(
                merged.indices, np.concatenate([counts, batch_terms.per_term()])
            ).astype(np.int64)
            if len(counts) > n_counters:
                counts -= np.partition(counts, -n_counters - 1)[-n_counters - 1]
            terms = merged.dictionary.filter(counts > 0)
            counts = counts[counts > 0]
        # A sentinel row with a null term holds the task's total occurrence count.
        terms_with_sentinel = pa.concat_arrays([terms, pa.nulls(1, pa.string())])
        yield pa.record_batch(
            {
                "term": terms_with_sentinel,
                "occurrences": np.append(counts, n_occurrences),
            }
        )

    summaries = map_batches(
        posts.select(analyzer.source()),
        summarise_partition,
        "term string, occurrences long",
    )
    term_counts = checkpoint(
        summaries.groupBy("term").agg(F.sum("occurrences").alias("occurrences"))
    )
    total = (
        term_counts.filter(F.col("term").isNull()).agg(F.sum("occurrences")).first()[0]
        or 0
    )
    return term_counts.filter(
        F.col("term").isNotNull() & (F.col("occurrences") >= 0.75 * share * total)
    ).select(
        feature_name(analyzer, F.col("term")).alias("feature"),
        "occurrences",
        F.lit(total).cast("long").alias("total"),
    )


def approx_cardinalities(posts: DataFrame, analyzer: WordTerms) -> DataFrame:
    """Count posts exactly and estimate distinct authors, words and bigrams, per subreddit and overall.

    The overall row is the union of the per-subreddit sketches, so the text is scanned only once.
    """
    term = F.col("term")
    is_first_term = F.coalesce(F.col("place"), F.lit(0)) == 0
    sketch_inputs = {
        "n_authors": F.when(is_first_term, F.col("author")),
        "n_words": F.when(~term.contains(" "), term),
        "n_pairs": F.when(term.contains(" "), term),
    }

    def build_hll_sketch(value: Column) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), HLL_REGISTER_BITS
        )

    occurrences = posts.select(
        "subreddit",
        "author",
        F.posexplode_outer(analyzer.listed()).alias("place", "term"),
    )
    aggregates = [
        build_hll_sketch(value).alias(name) for name, value in sketch_inputs.items()
    ]
    sketches = occurrences.groupBy("subreddit").agg(
        F.count_if(is_first_term).alias("n_posts"), *aggregates
    )
    with session_defaults(posts.sparkSession, SKETCH_AGGREGATION_CONF):
        sketches = checkpoint(sketches)
    subreddit_counts = sketches.dropna(subset="subreddit").select(
        F.lit("subreddit").alias("scope"),
        F.col("subreddit").alias("label"),
        "n_posts",
        *(F.hll_sketch_estimate(name).alias(name) for name in sketch_inputs),
    )
    overall_counts = sketches.agg(
        F.lit("overall"),
        F.lit("all"),
        F.coalesce(F.sum("n_posts"), F.lit(0)),
        *(F.hll_sketch_estimate(F.hll_union_agg(name, True)) for name in sketch_inputs),
    )
    return subreddit_counts.union(overall_counts)
