"""Group near-duplicate embeddings using multiprobe cross-polytope LSH, verified by exact cosine similarity.

Identical vectors are deduplicated first, and the dense core of an oversized bucket is treated as a clique. All other
pairs are compared within their buckets, which are partitioned into tiles of bounded size. Compact sketches prefilter
the pairs, so a full vector is shuffled only to buckets where it has a candidate match. Each tile then emits per-vector
link counts and a spanning forest, so links are counted exactly without materializing every pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.llm.cliques import find_cliques
from postsignal.llm.components import (
    connected_components,
    find_component_roots,
    with_component,
)
from postsignal.llm.cross_polytope import CrossPolytopeHash
from postsignal.llm.groups import (
    Tile,
    partition_into_tiles,
    map_tiles,
    deduplicate_by_key,
    with_group_aggregates,
)
from postsignal.llm.scratch import materialize
from postsignal.llm.sign_sketches import (
    hamming_distances,
    max_hamming_distance,
    compute_sign_sketches,
    sketches_to_words,
)
from postsignal.llm.tasks import matrix_to_list_array, lengths_to_offsets
from postsignal.operators.batches import Batches, split_batches, map_batches
from postsignal.operators.lookup import Lookup
from postsignal.operators.sizing import ConfigThreshold, spread

BLOCK_VECTORS = ConfigThreshold("spark.postsignal.blockVectors", 1024)


def find_embedding_duplicate_groups(
    vectors: DataFrame,
    min_cosine: float,
    scope_col: str | None = None,
    hasher: CrossPolytopeHash = CrossPolytopeHash(),
) -> DataFrame:
    """Return one row per ``vec_id`` with its ``n_links``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for that id.

    Two rows are linked if their ``embedding``s share a bucket and have cosine similarity of at least ``min_cosine`` in
    double precision; the sketch prefilter misses at most one such pair in ten million. If ``scope_col`` is given, both
    rows must also have the same non-null value in that column.

    Identical vectors are always linked, and vectors of different lengths never are. Vectors that are null, empty, zero,
    or contain a null or non-finite value have no links. Duplicate ids resolve deterministically to a single vector.
    Rows with a null id are dropped, other columns are not read, and empty input returns no rows.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine must lie between 0 and 1")
    df = vectors.dropna(subset="vec_id").select(
        F.col("vec_id").cast("bigint"),
        "embedding",
        (F.lit(0) if scope_col is None else F.col(scope_col)).alias("scope"),
    )
    aggregates = {"original": (F.min, "vec_id"), "n_copies": (F.sum, F.lit(1))}
    copies = materialize(
        with_group_aggregates(
            _hash_vectors(df, hasher), "digest", "vec_id", **aggregates
        ),
        "copies",
    )
    link_stats = _compare_in_buckets(
        copies.filter(F.col("vec_id") == F.col("original")), min_cosine
    )
    links = materialize(
        link_stats.filter(F.col("left") != F.col("right"))
        .select("left", "right")
        .distinct(),
        "links",
    )
    counts = materialize(
        link_stats.groupBy(F.col("left").alias("original")).agg(
            F.sum("n_links").alias("n_others")
        ),
        "counts",
    )

    with_counts = Lookup(counts, "original").attach(
        copies.select("vec_id", "original", "n_copies")
    )
    clustered = with_component(
        with_counts, "original", connected_components(links), "component_id"
    )
    all_vectors = df.select("vec_id").distinct().join(clustered, "vec_id", "left")
    n_links = F.coalesce(F.col("n_copies") - 1, F.lit(0)) + F.coalesce(
        "n_others", F.lit(0)
    )
    component = F.coalesce("component_id", "vec_id").alias("component_id")
    grouped = all_vectors.select("vec_id", n_links.alias("n_links"), component)
    return grouped.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _normalize_rows(values: np.ndarray, n_rows: int) -> np.ndarray:
    rows = values.reshape(n_rows, -1).astype(np.float64)
    # Rescale first to avoid overflow or underflow when squaring.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.square(rows).sum(axis=1, keepdims=True))


def _hash_vectors(df: DataFrame, hasher: CrossPolytopeHash) -> DataFrame:
    """Return valid vectors with ``buckets``, ``signs`` and a ``digest`` identifying exact duplicates within a scope."""

    def hash_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                same_length = batch.filter(lengths == length)
                values = (
                    same_length["embedding"].flatten().to_numpy().reshape(-1, length)
                )
                scoped_vectors = zip(same_length["scope"].to_pylist(), values)
                digests = [
                    hashlib.blake2b(vector, digest_size=16, key=scope).digest()
                    for scope, vector in scoped_vectors
                ]
                unit_vectors = _normalize_rows(values, len(values))
                yield (
                    same_length.append_column("digest", pa.array(digests))
                    .append_column(
                        "buckets", matrix_to_list_array(hasher.buckets(unit_vectors))
                    )
                    .append_column(
                        "signs", compute_sign_sketches(unit_vectors, hasher.seed)
                    )
                )

    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = df.filter(
        F.col("scope").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    valid_df = spread(
        valid_df.withColumn("scope", F.unhex(F.md5(F.to_json(F.struct("scope"))))),
        "vec_id",
    )
    vector_type = df.schema["embedding"].dataType.simpleString()
    schema = f"vec_id bigint, embedding {vector_type}, scope binary, digest binary, buckets array<bigint>, signs binary"
    hashed = map_batches(valid_df, hash_batches, schema)
    buckets = F.sort_array(
        F.transform("buckets", lambda bucket: F.xxhash64("scope", bucket))
    ).alias("buckets")
    deduplicated = deduplicate_by_key(
        hashed.select("vec_id", "digest", "embedding", buckets, "signs"), "vec_id"
    )
    return materialize(deduplicated.drop("n_rows"), "vectors")


def _compare_in_buckets(unique_vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Return, per clique or tile, each linked vector ``left``, its ``n_links`` and a connected vector ``right``."""
    block_size = BLOCK_VECTORS.of(unique_vectors.sparkSession)
    cliques = find_cliques(unique_vectors, min_cosine, block_size)
    vectors = unique_vectors.join(cliques, "vec_id", "left")
    sketches = vectors.select(
        "vec_id", "clique", "signs", F.explode("buckets").alias("bucket")
    )
    prefilter_fn = partial(_prefilter_tiles, max_hamming_distance(min_cosine))
    prefiltered = map_tiles(
        _build_tiles(sketches, block_size),
        prefilter_fn,
        "vec_id bigint, clique bigint, bucket bigint",
    )
    candidate_buckets = prefiltered.groupBy("vec_id", "clique").agg(
        F.sort_array(F.collect_set("bucket")).alias("buckets")
    )

    candidates = materialize(
        unique_vectors.select("vec_id", "embedding", "n_copies").join(
            candidate_buckets, "vec_id"
        ),
        "candidates",
    )
    members = candidates.select("*", F.posexplode("buckets").alias("rank", "bucket"))
    members = members.withColumn("earlier", F.slice("buckets", 1, "rank")).drop(
        "buckets", "rank"
    )
    link_fn = partial(_link_tiles, min_cosine)
    link_stats = map_tiles(
        _build_tiles(members, block_size),
        link_fn,
        "left bigint, right bigint, n_links bigint",
    )
    return materialize(link_stats.union(cliques), "links")


def _build_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Partition buckets into tiles, allowing pairs within each bucket's largest ``clique`` to be skipped."""
    clique_sizes = members.dropna(subset="clique").groupBy("bucket", "clique").count()
    largest_cliques = clique_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "clique"))["clique"].alias("largest")
    )
    members = Lookup(materialize(largest_cliques, "cliques"), "bucket").attach(members)
    in_largest_clique = (F.col("clique") == F.col("largest")).eqNullSafe(True)
    return partition_into_tiles(
        members, "vec_id", F.lit(1), in_largest_clique, block_size
    ).drop("largest")


def _get_clique_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Return each vector's clique id, falling back to its ``vec_id`` if it is not in a clique."""
    return batch["clique"].fill_null(batch["vec_id"]).to_numpy()


def _prefilter_tiles(
    max_distance: int, batch: pa.RecordBatch, tiles: Iterable[Tile]
) -> Batches:
    """Yield rows whose sketch is within Hamming distance ``max_distance`` of a sketch from another clique."""
    signs = sketches_to_words(batch["signs"])
    cliques = _get_clique_ids(batch)
    has_candidate = np.zeros(batch.num_rows, bool)
    for low, high in tiles:
        is_near = hamming_distances(signs[:, low], signs[:, high]) <= max_distance
        left, right = np.nonzero(is_near & (cliques[low, None] != cliques[high]))
        has_candidate[low][left] = has_candidate[high][right] = True
    yield batch.select(["vec_id", "clique", "bucket"]).filter(has_candidate)


def _shares_earlier_bucket(
    earlier_buckets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Flag row pairs that share a lower-numbered bucket, so each pair is counted only in its first shared bucket."""
    rows, pair_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    bucket_lists = earlier_buckets.take(rows)
    _, bucket_indices, sizes = np.unique(
        bucket_lists.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = sizes[bucket_indices] > 1
    membership = np.zeros((len(rows), np.count_nonzero(sizes > 1)), np.float32)
    membership[
        bucket_lists.value_parent_indices().to_numpy()[is_shared],
        (np.cumsum(sizes > 1) - 1)[bucket_indices[is_shared]],
    ] = 1
    return (membership @ membership.T)[tuple(pair_indices.reshape(2, -1))] > 0


def _link_tiles(
    min_cosine: float, batch: pa.RecordBatch, tiles: Iterable[Tile]
) -> Batches:
    ids = batch["vec_id"].to_numpy()
    n_copies = batch["n_copies"].to_numpy()
    cliques = _get_clique_ids(batch)
    values = batch["embedding"].flatten().to_numpy()
    offsets = lengths_to_offsets(batch["embedding"].value_lengths())
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for low, high in tiles:
        tile = slice(low.start, high.stop)
        size = high.stop - low.start
        vectors = _normalize_rows(
            values[offsets[tile.start] : offsets[tile.stop]], size
        )
        high_offset = high.start - low.start
        left, right = np.nonzero(
            vectors[: low.stop - low.start] @ vectors[high_offset:].T >= min_cosine
        )
        right += high_offset
        if not (
            is_pair := (left < right) & (cliques[tile][left] != cliques[tile][right])
        ).any():
            continue
        left, right = left[is_pair], right[is_pair]
        is_new = ~_shares_earlier_bucket(batch["earlier"][tile], left, right)
        left = left[is_new]
        right = right[is_new]
        weights = n_copies[tile]
        n_links[tile] = np.bincount(left, weights[right], size) + np.bincount(
            right, weights[left], size
        )
        roots[tile] = find_component_roots(size, left, right) + tile.start
    yield pa.record_batch(
        {"left": ids, "right": ids[roots], "n_links": n_links}
    ).filter(n_links > 0)
