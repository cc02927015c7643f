"""Hashed TF-IDF: fixed-width text features that need no vocabulary."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsignal.functions.text import normalize_text, lower_case, ngrams, tokens
from postsignal.functions.times import utc_date, utc_hour
from postsignal.operators.sizing import spread

PLAIN_FEATURES = ("hour", "weekday", "length")


def hashed_features(posts: DataFrame, n_slots: int) -> DataFrame:
    """Compute time, length and hashed TF-IDF of raw posts, with ``n_slots`` unigram slots and half as many for bigrams.

    A slot's weight is its term frequency times ``ln((N + 1) / (d + 1))``, where N is the number of posts
    and d is the slot's document frequency. ``weekday`` starts with Sunday as 1.
    """
    created = F.col("created_utc")
    widths = {"unigram": n_slots, "bigram": n_slots // 2}
    df = (
        spread(posts)
        .select(
            "id",
            F.col("ups").alias("label"),
            created,
            normalize_text(F.col("body")).alias("body"),
        )
        .withColumn("unigram", tokens(lower_case(F.col("body"))))
        .withColumn("bigram", ngrams(F.col("unigram"), 2, 2))
    )
    for kind, width in widths.items():
        df = HashingTF(
            inputCol=kind, outputCol=f"{kind}_counts", numFeatures=width
        ).transform(df)
    for kind, idf in zip(widths, np.split(_compute_idf(df, n_slots), [n_slots])):
        scaler = ElementwiseProduct(
            scalingVec=DenseVector(idf),
            inputCol=f"{kind}_counts",
            outputCol=f"{kind}_tfidf",
        )
        df = scaler.transform(df)
    return df.select(
        "id",
        "label",
        created,
        "body",
        utc_hour(created).alias("hour"),
        F.dayofweek(utc_date(created)).alias("weekday"),
        F.length("body").alias("length"),
        *(
            F.unwrap_udt(f"{kind}_tfidf")[field].alias(f"{kind}_{suffix}")
            for kind in widths
            for field, suffix in (("indices", "slots"), ("values", "weights"))
        ),
    )


def _concat_slots(
    unigram_slots: Column, bigram_slots: Column, n_slots: int, n_extra: int
) -> Column:
    """Concatenate unigram and bigram slots into one index space, then append the next ``n_extra`` indices."""
    extra_slots = [n_slots + n_slots // 2 + i for i in range(n_extra)]
    return F.concat(
        unigram_slots,
        F.transform(bigram_slots, lambda slot: slot + n_slots),
        F.lit(extra_slots),
    )


def _compute_idf(df: DataFrame, n_slots: int) -> np.ndarray:
    """Compute unigram and bigram IDF in one pass. A sentinel slot added to every post gives the total post count."""
    indices = (
        F.unwrap_udt(f"{kind}_counts")["indices"] for kind in ("unigram", "bigram")
    )
    counts = (
        df.select(F.explode(_concat_slots(*indices, n_slots, 1)).alias("slot"))
        .groupBy("slot")
        .count()
        .toArrow()
    )
    doc_freq = np.bincount(
        counts["slot"], counts["count"], minlength=n_slots + n_slots // 2 + 1
    )
    return np.log((doc_freq[-1] + 1) / (doc_freq[:-1] + 1))


def as_sparse_rows(features: DataFrame, n_slots: int) -> DataFrame:
    """Return ``id``, ``label`` and one sparse vector of the hashed and scalar features. Null scalars become 0."""
    indices = _concat_slots(
        F.col("unigram_slots"), F.col("bigram_slots"), n_slots, len(PLAIN_FEATURES)
    )
    scalars = F.array(*(F.coalesce(name, F.lit(0.0)) for name in PLAIN_FEATURES))
    values = F.concat("unigram_weights", "bigram_weights", scalars)
    return features.select(
        "id",
        "label",
        F.struct(indices.alias("indices"), values.alias("values")).alias("features"),
    )
