"""Join posts with vocabularies that are too large to broadcast.

Joining every post's terms with a vocabulary would shuffle hundreds of rows per post and be skewed on common
terms. Instead, posts are hash-partitioned into chunks of bounded size. Only each chunk's distinct terms are
joined, and the chunk is then processed with that slice in place of the full vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.operators.batches import Batches, split_batches, map_groups
from postsignal.operators.sizing import CHUNK_BYTES
from postsignal.operators.terms import Terms, TermTable

CHUNK_COLUMN = "chunk"

# Per-row overhead added to the text size, so that a chunk of empty posts is also bounded.
ROW_BYTES = 64

# Takes batches of posts with the ``source`` column of each term kind, and each kind's table sorted by term.
ChunkFunction = Callable[[Batches, list[TermTable]], Batches]


def estimate_chunk_count(posts: DataFrame) -> float:
    """Estimate the fractional number of chunks needed to hold the posts."""
    n_bytes = (
        posts.agg(F.sum(F.zeroifnull(F.octet_length("body")) + ROW_BYTES)).first()[0]
        or 0
    )
    return n_bytes / CHUNK_BYTES.of(posts.sparkSession)


def map_chunks(
    posts: DataFrame,
    keep: Sequence[str],
    tables: Mapping[Terms, DataFrame],
    func: ChunkFunction,
    schema: str,
    n_chunks: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each chunk of posts. Post IDs must be unique. Batches also include ``keep`` and ``chunk``."""
    chunk = F.pmod(
        F.xxhash64("id"), n_chunks or int(estimate_chunk_count(posts)) + 1
    ).alias(CHUNK_COLUMN)
    chunked = posts.select(chunk, *keep, *(terms.source() for terms in tables))
    slices = {
        f"_{terms.block}_entry": _distinct_terms(chunked, terms).join(table, "term")
        for terms, table in tables.items()
    }
    packed = [
        df.select(CHUNK_COLUMN, F.struct("*").alias(name))
        for name, df in {"_post": chunked, **slices}.items()
    ]
    slice_names = list(slices)

    def apply(batches: Batches) -> Batches:
        chunk_table = pa.Table.from_batches(list(batches))
        chunk_posts, *chunk_slices = (
            _structs_to_table(chunk_table[name]) for name in ("_post", *slice_names)
        )
        return func(
            split_batches(chunk_posts.to_batches()),
            [TermTable(table.sort_by("term")) for table in chunk_slices],
        )

    return map_groups(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), packed),
        CHUNK_COLUMN,
        apply,
        schema,
    )


def _distinct_terms(chunked: DataFrame, terms: Terms) -> DataFrame:
    def extract(batches: Batches) -> Batches:
        sub_batches = list(split_batches(batches))
        names = pa.chunked_array(
            [terms.find(batch[terms.block]).names for batch in sub_batches]
        ).unique()
        return [
            pa.record_batch(
                {
                    CHUNK_COLUMN: pa.repeat(
                        sub_batches[0][CHUNK_COLUMN][0], len(names)
                    ),
                    "term": names,
                }
            )
        ]

    return map_groups(
        chunked.select(CHUNK_COLUMN, terms.block),
        CHUNK_COLUMN,
        extract,
        f"{CHUNK_COLUMN} bigint, term string",
    )


def _structs_to_table(structs: pa.ChunkedArray) -> pa.Table:
    return pa.Table.from_struct_array(structs.drop_null().combine_chunks())
