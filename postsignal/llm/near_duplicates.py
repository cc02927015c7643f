"""Group near-duplicate documents, finding candidates with Order MinHash and verifying them by banded alignment.

Exact duplicates are collapsed first. Documents with the same sketch share a bucket and are compared in two steps:

1. Each is aligned with its bucket's leader, the document with the smallest id. This connects most of a duplicate
   group at linear cost.
2. Buckets that still contain multiple groups are partitioned into tiles, where documents are compared across groups.

As a result, any two documents in a bucket are connected, have been aligned, or provably share too few shingles.
Bucket size is not capped, and the only pairs emitted are edges that merge two groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.llm.components import connected_components, with_component
from postsignal.llm.groups import (
    Tile,
    partition_into_tiles,
    filter_by_ids,
    map_tiles,
    deduplicate_by_key,
    with_group_aggregates,
)
from postsignal.llm.order_minhash import OrderMinHash, Shingles
from postsignal.llm.scratch import materialize
from postsignal.llm.tasks import (
    runs_to_binary,
    binary_to_runs,
    lengths_to_offsets,
    select_text_columns,
)
from postsignal.llm.words import Characters, Words
from postsignal.operators.batches import Batches, split_batches, map_batches
from postsignal.operators.lookup import Lookup
from postsignal.operators.sizing import ConfigThreshold

BLOCK_SHINGLES = ConfigThreshold("spark.postsignal.blockShingles", 250_000)
# Minimum document weight in shingles, which bounds the number of documents per block.
MIN_WEIGHT = 250
SHINGLES_PER_PRODUCT = 2048

EDGES_SCHEMA = "left bigint, right bigint"


def find_near_duplicate_groups(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Group near duplicates, returning one row per ``doc_id`` with ``group_id``, ``kept`` and ``n_rows``.

    ``group_id`` is the smallest id in the document's connected component, and ``kept`` is true for that id.

    Only ``doc_id`` and ``text`` are read. Texts are compared in full, ignoring case, punctuation and whitespace. A text
    shorter than a shingle matches only the same word sequence, and a text without words only an identical text; null
    is treated as empty. The ``n_rows`` rows sharing an id count as one document, represented by one of their texts,
    chosen deterministically. Rows with a null id are excluded, and empty input returns no rows.
    """
    texts = select_text_columns(docs).filter(F.col("doc_id").isNotNull())
    schema = "doc_id bigint, digest binary, n_shingles bigint, buckets array<bigint>"
    sketches = materialize(
        deduplicate_by_key(
            map_batches(texts, partial(_sketch, method), schema), "doc_id"
        ),
        "sketches",
    )
    exact_groups = materialize(
        with_group_aggregates(sketches, "digest", "doc_id", original=(F.min, "doc_id")),
        "copies",
    )
    members = _bucket_members(exact_groups.filter(F.col("doc_id") == F.col("original")))
    candidates = filter_by_ids(texts, members, "semi")
    words = map_batches(
        candidates, _hash_words, "doc_id bigint, digest binary, words binary"
    )
    words = materialize(
        deduplicate_by_key(words, "doc_id").select("doc_id", "words"), "words"
    )

    groups = connected_components(
        materialize(_find_edges_to_leaders(members, words, method), "links")
    )
    members = with_component(members, "doc_id", groups, "group_id")
    merged_groups = connected_components(
        materialize(_find_edges_between_groups(members, words, method), "links")
    )
    grouped = with_component(
        with_component(exact_groups, "original", groups, "group_id"),
        "group_id",
        merged_groups,
        "group_id",
    )
    return grouped.select(
        "doc_id",
        "group_id",
        (F.col("doc_id") == F.col("group_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Deduplicate to one row per group, keeping the smallest id and all columns. Rows with a null id are retained."""
    groups = find_near_duplicate_groups(docs, method)
    duplicates = materialize(
        groups.filter(~F.col("kept") | (F.col("n_rows") > 1)), "duplicates"
    )
    unique_docs = filter_by_ids(docs, duplicates, "anti")
    repeated_ids = duplicates.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    row = F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("row")
    return unique_docs.union(
        filter_by_ids(docs, repeated_ids, "semi")
        .groupBy("doc_id")
        .agg(row)
        .select("row.*")
    )


def _tokenise_and_digest(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the 32-bit word hashes, the text offsets, and a digest per text for exact deduplication."""
    characters = Characters.of(texts)
    words = Words.of(characters)
    contents = zip(
        np.split(words.hashes, words.offsets[1:-1]),
        np.split(characters.codes, characters.offsets[1:-1]),
    )
    digests = [
        hashlib.blake2b(hashes if len(hashes) else codes, digest_size=16).digest()
        for hashes, codes in contents
    ]
    return words.hashes.astype("<u4"), words.offsets, pa.array(digests)


def _sketch(method: OrderMinHash, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        words, offsets, digests = _tokenise_and_digest(batch["text"])
        shingles = method.shingles(words, offsets)
        n_shingles = np.diff(shingles.offsets)
        bucket_offsets = lengths_to_offsets((n_shingles > 0) * method.n_sketches)
        buckets = pa.ListArray.from_arrays(
            bucket_offsets, method.sketches(shingles).ravel()
        )
        sketches = {"digest": digests, "n_shingles": n_shingles, "buckets": buckets}
        yield pa.record_batch({"doc_id": batch["doc_id"], **sketches})


def _hash_words(batches: Batches) -> Batches:
    for batch in split_batches(batches):
        words, offsets, digests = _tokenise_and_digest(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "digest": digests,
                "words": runs_to_binary(words, offsets),
            }
        )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple documents, each with the bucket's smallest id as ``leader``."""
    entries = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    with_id_range = with_group_aggregates(
        entries, "bucket", "doc_id", leader=(F.min, "doc_id"), last=(F.max, "doc_id")
    )
    return materialize(
        with_id_range.filter(F.col("leader") != F.col("last")).drop("last"), "buckets"
    )


def _to_edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.record_batch({"left": left, "right": right})


def _find_edges_to_leaders(
    members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Align each document with its bucket leaders and return an edge for each match.

    Followers are salted across partitions to avoid skew, and the leader is replicated to each of their salts.
    """
    n_salts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = members.filter(F.col("doc_id") != F.col("leader")).select(
        "leader",
        F.pmod(F.xxhash64("doc_id"), F.lit(n_salts)).alias("salt"),
        F.explode(F.array("leader", "doc_id")).alias("doc_id"),
    )

    def align_with_leaders(batches: Batches) -> Batches:
        leader_shingles = np.empty(0, np.uint64)
        for batch in split_batches(batches):
            shingles = method.shingles(*binary_to_runs(batch["words"], "<u4"))
            edges = []
            for row, (leader, doc_id) in enumerate(
                zip(batch["leader"].to_pylist(), batch["doc_id"].to_pylist())
            ):
                if doc_id == leader:
                    leader_shingles = shingles.of_text(row)
                elif method.are_similar(leader_shingles, shingles.of_text(row)):
                    edges.append((doc_id, leader))
            yield _to_edge_batch(edges)

    partitioned = salted.distinct().join(words, "doc_id").repartition("leader", "salt")
    return map_batches(
        partitioned.sortWithinPartitions("leader", "salt", "doc_id"),
        align_with_leaders,
        EDGES_SCHEMA,
    )


def _find_edges_between_groups(
    members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Find edges between groups that share a bucket. Leaders are skipped, as they were compared with every member."""
    block_size = BLOCK_SHINGLES.of(members.sparkSession)
    followers = members.filter(F.col("doc_id") != F.col("leader"))
    candidates = _filter_multi_group_buckets(
        followers.withColumn("weight", F.greatest("n_shingles", F.lit(MIN_WEIGHT)))
    )
    large_buckets = candidates.filter(F.col("total") > block_size)
    small_buckets = candidates.filter(F.col("total") <= block_size)
    if not large_buckets.isEmpty():
        candidates = _filter_multi_group_buckets(
            small_buckets.union(
                filter_by_ids(
                    large_buckets,
                    _filter_by_shingle_overlap(large_buckets, words, method),
                    "semi",
                )
            )
        )
    tiled = partition_into_tiles(
        candidates, "doc_id", F.col("weight"), F.col("in_largest"), block_size
    ).join(words, "doc_id")
    return map_tiles(tiled, partial(_link_tiles, method), EDGES_SCHEMA)


def _filter_multi_group_buckets(members: DataFrame) -> DataFrame:
    """Keep members of multi-group buckets, adding the bucket's ``total`` weight and an ``in_largest`` group flag."""
    groups = members.groupBy("bucket", "group_id").agg(F.sum("weight").alias("weight"))
    buckets = groups.groupBy("bucket").agg(
        F.count("*").alias("n_groups"),
        F.sum("weight").alias("total"),
        F.max(F.struct("weight", "group_id"))["group_id"].alias("largest"),
    )
    bucket_lookup = Lookup(
        materialize(buckets.filter(F.col("n_groups") > 1), "mixed-buckets"), "bucket"
    )
    joined = bucket_lookup.attach(
        members.select("bucket", "doc_id", "group_id", "weight"), "inner"
    )
    flagged = joined.withColumn("in_largest", F.col("group_id") == F.col("largest"))
    return materialize(flagged.drop("n_groups", "largest"), "mixed-buckets")


def _filter_by_shingle_overlap(
    members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the members that share enough shingles with other groups for a match to be possible.

    This prunes, at linear cost, buckets of unrelated documents that share only a common passage.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingles = method.shingles(
                *binary_to_runs(batch["words"], "<u4")
            ).labelled()
            lengths = np.diff(shingles.offsets)
            min_overlap = pa.array(lengths - method.most_edits(lengths))
            docs = batch.select(["doc_id", "group_id"]).append_column(
                "needed", min_overlap
            )
            yield docs.take(shingles.texts()).append_column(
                "shingle", pa.array(shingles.hashes.view(np.int64))
            )

    docs = members.select("doc_id", "group_id").distinct().join(words, "doc_id")
    doc_shingles = map_batches(
        docs,
        explode_shingles,
        "doc_id bigint, group_id bigint, needed bigint, shingle bigint",
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("group_id") != F.max("group_id")).alias("is_shared")
    )
    shared_shingles = Lookup(
        materialize(
            shingle_flags.filter("is_shared").select("shingle"), "shared-shingles"
        ),
        "shingle",
    )
    return (
        shared_shingles.attach(doc_shingles, "inner")
        .groupBy("doc_id", "needed")
        .count()
        .filter(F.col("count") >= F.col("needed"))
    )


def _count_shared_shingles(labelled: Shingles, left: slice, right: slice) -> np.ndarray:
    """Count the labelled shingles shared by each pair of different texts from the ``left`` and ``right`` blocks."""
    text_ids = labelled.texts()
    _, shingle_ids, counts = np.unique(
        labelled.hashes, return_inverse=True, return_counts=True
    )
    block_masks = text_ids < left.stop, text_ids >= right.start
    left_counts, right_counts = (
        np.bincount(shingle_ids[mask], minlength=len(counts)) for mask in block_masks
    )
    is_shared = (counts > 1) & (left_counts > 0) & (right_counts > 0)
    text_ids = text_ids[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    overlaps = np.zeros((left.stop, right.stop - right.start))
    n_shared = np.count_nonzero(is_shared)
    for start in range(0, n_shared, SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (right.stop, min(SHINGLES_PER_PRODUCT, n_shared - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + SHINGLES_PER_PRODUCT)
        incidence[text_ids[in_chunk], columns[in_chunk] - start] = 1
        overlaps += incidence[left] @ incidence[right].T
    return overlaps


def _merge_groups(
    method: OrderMinHash, shingles: Shingles, group_ids: np.ndarray, tile: Tile
) -> Iterator[tuple[int, int]]:
    """Yield edges that merge groups by aligning a tile's pairs with enough overlap, skipping already connected pairs."""
    left, right = tile
    lengths = np.diff(shingles.offsets)
    max_lengths = np.maximum.outer(lengths[left], lengths[right])
    is_candidate = _count_shared_shingles(
        shingles.labelled(), left, right
    ) >= max_lengths - method.most_edits(max_lengths)
    for i, candidate_mask in enumerate(
        np.triu(is_candidate, 1) if left == right else is_candidate
    ):
        for j in (
            np.flatnonzero(candidate_mask & (group_ids[right] != group_ids[i]))
            + right.start
        ):
            if group_ids[i] != group_ids[j] and method.are_similar(
                shingles.of_text(i), shingles.of_text(j)
            ):
                yield group_ids[i], group_ids[j]
                group_ids = np.where(group_ids == group_ids[j], group_ids[i], group_ids)


def _link_tiles(
    method: OrderMinHash, batch: pa.RecordBatch, tiles: Iterable[Tile]
) -> Batches:
    edges = []
    for left, right in tiles:
        rows = batch.slice(left.start, right.stop - left.start)
        shingles = method.shingles(*binary_to_runs(rows["words"], "<u4"))
        tile = slice(0, left.stop - left.start), slice(
            right.start - left.start, rows.num_rows
        )
        edges.extend(_merge_groups(method, shingles, rows["group_id"].to_numpy(), tile))
    yield _to_edge_batch(edges)
