"""Find cliques in the vector similarity graph without pairwise comparisons.

By the triangle inequality, two vectors within half the threshold angle of a centroid are within that threshold of each
other. So a cluster of near duplicates in oversized buckets needs one cosine similarity per vector, whatever its size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.functions.arrays import dot, unit_length
from postsignal.llm.groups import with_group_aggregates
from postsignal.llm.scratch import materialize
from postsignal.operators.lookup import Lookup
from postsignal.sources.tables import empty_table

ROUNDING_MARGIN = 1e-9

CLIQUES_SCHEMA = "vec_id bigint, clique bigint, n_links bigint"


def find_cliques(vectors: DataFrame, min_cosine: float, crowd: int) -> DataFrame:
    """Return the members of disjoint cliques, with ``clique`` (its smallest id) and ``n_links`` (degree within it).

    ``vectors`` must have ``vec_id``, ``embedding``, ``buckets`` and ``n_copies``. Vectors are grouped by their largest
    bucket, if it has more than ``crowd`` entries, and compared with the group's normalised centroid.
    """
    entries = vectors.select("vec_id", F.explode("buckets").alias("bucket"))
    hot_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > crowd),
        "crowded-buckets",
    )
    if hot_buckets.isEmpty():
        return empty_table(vectors.sparkSession, CLIQUES_SCHEMA)
    largest_bucket = F.max(F.struct("count", "bucket"))["bucket"].alias("home")
    assignments = (
        Lookup(hot_buckets, "bucket")
        .attach(entries, "inner")
        .groupBy("vec_id")
        .agg(largest_bucket)
    )
    direction = unit_length(F.col("embedding").cast("array<double>")).alias("direction")
    candidates = materialize(
        vectors.join(assignments, "vec_id").select(
            "vec_id", "n_copies", "home", direction
        ),
        "residents",
    )

    sums = (
        candidates.select("home", F.posexplode("direction"))
        .groupBy("home", "pos")
        .agg(F.sum("col").alias("sum"))
    )
    centroids = sums.groupBy("home").agg(
        F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("centre")
    )
    centroids = materialize(
        centroids.withColumn("centre", unit_length(F.col("centre"))), "centres"
    )
    cosine = dot(F.col("direction"), F.col("centre"))
    is_near_centroid = cosine.between(
        math.cos(math.acos(min_cosine) / 2) + ROUNDING_MARGIN, 1 + ROUNDING_MARGIN
    )
    inliers = (
        Lookup(centroids, "home")
        .attach(candidates)
        .filter(is_near_centroid)
        .select("vec_id", "n_copies", "home")
    )
    members = with_group_aggregates(
        inliers, "home", "vec_id", clique=(F.min, "vec_id"), n_rows=(F.sum, "n_copies")
    )
    return materialize(
        members.select(
            "vec_id", "clique", (F.col("n_rows") - F.col("n_copies")).alias("n_links")
        ),
        "cliques",
    )
