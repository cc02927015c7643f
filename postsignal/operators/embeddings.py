"""Post embeddings: validation, token vector pooling and stacking with meta features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.functions.arrays import (
    bind_once,
    euclidean_norm,
    is_usable_vector,
    unit_length,
)
from postsignal.functions.text import ANY_WORD, TOKEN, tokens
from postsignal.operators.batches import (
    Batches,
    to_list_array,
    split_batches,
    map_batches,
    owners,
)
from postsignal.operators.lookup import Lookup
from postsignal.operators.meta_features import META_FEATURES
from postsignal.operators.terms import Occurrences, TermTable


def most_common_size(embeddings: DataFrame) -> int:
    """Return the most common embedding dimension, or 0 if all embeddings are null or empty."""
    sizes = embeddings.select(F.array_size("embedding").alias("size")).filter(
        "size > 0"
    )
    most_common = (
        sizes.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    )
    return most_common.size if most_common else 0


def filter_valid_embeddings(embeddings: DataFrame, dim: int) -> DataFrame:
    """Return the rows whose ``embedding`` contains exactly ``dim`` finite values."""
    return embeddings.select("id", "embedding").filter(
        is_usable_vector(F.col("embedding"), dim)
    )


def validate_embeddings(posts: DataFrame, embeddings: DataFrame, dim: int) -> DataFrame:
    """Return each post's ``status`` (ok, invalid or missing) and, if ok, its ``norm`` and ``unit_embedding``."""
    is_valid = is_usable_vector(F.col("embedding"), dim)
    validated = embeddings.dropDuplicates(["id"]).withColumn(
        "status", F.when(is_valid, "ok").otherwise("invalid")
    )
    vector = F.when(F.col("status") == "ok", F.col("embedding").cast("array<double>"))
    return (
        posts.select("id")
        .join(validated, "id", "left")
        .select(
            "id",
            F.coalesce("status", F.lit("missing")).alias("status"),
            vector.alias("vector"),
        )
        .withColumns(
            {
                "norm": euclidean_norm(F.col("vector")),
                "unit_embedding": unit_length(F.col("vector")),
            }
        )
        .drop("vector")
    )


def mean_pool_embeddings(
    posts: DataFrame, token_vectors: DataFrame, dim: int, pattern: str = TOKEN
) -> DataFrame:
    """Embed cleaned posts as the mean vector of their ``n_known`` in-vocabulary tokens, or null if there are none.

    No shuffle is needed if the token table is small enough to broadcast.
    """
    vectors = Lookup(
        token_vectors.filter(is_usable_vector(F.col("vector"), dim)), "token"
    )
    # Sort tokens so that the summation order does not depend on word order.
    tokenised = posts.select(
        "id", F.sort_array(tokens(F.col("body"), pattern=pattern)).alias("tokens")
    )
    if vectors.is_small:
        pooled = _sum_vectors_map_side(tokenised, vectors.table, dim)
    else:
        occurrences = tokenised.select("id", F.explode_outer("tokens").alias("token"))
        sums = F.expr(f"array({', '.join(f'sum(vector[{i}])' for i in range(dim))})")
        pooled = (
            vectors.attach(occurrences)
            .groupBy("id")
            .agg(F.count("vector").alias("n"), sums.alias("sums"))
        )
    mean = F.when(F.col("n") > 0, F.transform("sums", lambda value: value / F.col("n")))
    return pooled.select(
        "id", F.col("n").cast("int").alias("n_known"), mean.alias("embedding")
    )


def mean_pool_unit_embeddings(
    posts: DataFrame, token_vectors: DataFrame, dim: int
) -> DataFrame:
    """Return each cleaned post's ``id`` and ``embedding``, the L2-normalised mean vector of all its words.

    Posts with no in-vocabulary words fall back to the normalised mean of all token vectors.
    """
    valid_df = token_vectors.filter(is_usable_vector(F.col("vector"), dim))
    global_mean = valid_df.agg(
        F.expr(
            f"array({', '.join(f'coalesce(avg(vector[{i}]), 0d)' for i in range(dim))})"
        )
    )
    imputed = F.coalesce("embedding", F.lit(global_mean.first()[0]))
    pooled = mean_pool_embeddings(posts, token_vectors, dim, ANY_WORD)
    return pooled.select(
        "id", bind_once(imputed, unit_length).cast("array<float>").alias("embedding")
    )


def _sum_vectors_map_side(
    tokenised: DataFrame, token_vectors: DataFrame, dim: int
) -> DataFrame:
    table = token_vectors.select(F.col("token").alias("term"), "vector").toArrow()
    transposed = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim).T.copy()
    )
    broadcast_vectors = tokenised.sparkSession.sparkContext.broadcast(
        (TermTable(table.select(["term"])), transposed)
    )

    def sum_vectors(batches: Batches) -> Batches:
        vocabulary, components = broadcast_vectors.value
        for batch in split_batches(batches):
            words = batch["tokens"]
            _, row, token = Occurrences.of(
                words.flatten(), owners(words.value_lengths())
            ).among(vocabulary)
            sums = np.array(
                [
                    np.bincount(row, values.take(token), len(words))
                    for values in components
                ],
                np.float64,
            )
            lists = to_list_array(
                sums.T.ravel(), np.repeat(np.arange(len(words)), dim), len(words)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "n": np.bincount(row, minlength=len(words)),
                    "sums": lists,
                }
            )

    return map_batches(
        tokenised, sum_vectors, "id string, n bigint, sums array<double>"
    )


def stacked_feature_names(embedding_dim: int) -> list[str]:
    """Return the name of each element of ``features``. An ``embedding_dim`` of 0 means no embeddings."""
    return [f"embed_{i}" for i in range(embedding_dim)] + [
        f"meta_{name}" for name in META_FEATURES
    ]


def with_stacked_features(
    posts: DataFrame, embeddings: DataFrame | None, dim: int
) -> DataFrame:
    """Add ``features`` (the embedding followed by the meta features) and ``has_embedding``.

    Missing or invalid embeddings are zero-filled. If ``embeddings`` is None, only the meta features are used.
    """
    meta = F.array(*META_FEATURES).cast("array<double>")
    if embeddings is None:
        return posts.withColumns({"has_embedding": F.lit(False), "features": meta})
    vector = F.coalesce(
        F.col("embedding").cast("array<double>"), F.array_repeat(F.lit(0.0), dim)
    )
    return (
        posts.join(
            filter_valid_embeddings(embeddings, dim).dropDuplicates(["id"]),
            "id",
            "left",
        )
        .withColumns(
            {
                "has_embedding": F.col("embedding").isNotNull(),
                "features": F.concat(vector, meta),
            }
        )
        .drop("embedding")
    )
