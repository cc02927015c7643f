"""Tables derived from a TF-IDF matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.functions.arrays import total
from postsignal.operators.lookup import Lookup
from postsignal.operators.ranking import top_per_group
from postsignal.operators.terms import feature_name
from postsignal.operators.tfidf import Vocabulary


def max_abs_scaled(split_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``id``, ``term``, ``is_test`` and ``value``, the weight divided by the term's maximum training weight."""
    train_entries = vocabulary.entries(split_df.filter(~F.col("is_test")), [])
    max_weights = Lookup(
        train_entries.groupBy("term").agg(F.max("weight").alias("max_abs")), "term"
    )
    joined_df = max_weights.attach(
        vocabulary.entries(split_df, ["id", "is_test"]), "inner"
    )
    return joined_df.select(
        "id", "term", "is_test", (F.col("weight") / F.col("max_abs")).alias("value")
    )


def top_terms(
    posts: DataFrame, vocabulary: Vocabulary, key: str, k: int = 20
) -> DataFrame:
    """Return the top ``k`` terms by total weight for each non-null ``key``.

    Totals are compared to six decimal places so that floating-point summation order does not affect ties.
    """
    totals = (
        vocabulary.entries(posts.dropna(subset=key), [key])
        .groupBy(key, "term")
        .agg(F.sum("weight").alias("total_weight"), F.count("*").alias("n_posts"))
    )
    top_df = top_per_group(
        totals, [key], [F.round("total_weight", 6).desc(), "term"], k
    )
    return top_df.select(key, "term", "position", "total_weight", "n_posts")


def build_matrix_with_summaries(posts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build each post's ``term_index`` and ``weight`` arrays, with the feature count, weight sum and top entry.

    The arrays are in term order, so a tie for the highest weight goes to the first term.
    """
    matrix = vocabulary.weigh(posts, ["id"], "term_index")
    weights = F.col("weight")
    summary_cols = {
        "n_features": F.size(weights),
        "weight_sum": total(weights),
        "top_index": F.get(
            "term_index",
            (F.array_position(weights, F.array_max(weights)) - 1).cast("int"),
        ),
        "top_weight": F.array_max(weights),
    }
    return matrix.withColumns(summary_cols)


def row_summaries(matrix: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the summaries from ``build_matrix_with_summaries`` with each row's highest-weighted feature name."""
    feature_names = vocabulary.table.select(
        "term_index", feature_name(vocabulary.terms, F.col("term"))
    )
    joined_df = Lookup(
        feature_names.toDF("top_index", "top_feature"), "top_index"
    ).attach(matrix)
    return joined_df.select(
        "id", "n_features", "weight_sum", "top_feature", "top_weight"
    )
