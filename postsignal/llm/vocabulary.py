"""Build an exact, sharded vocabulary of any size and encode texts as word IDs.

Texts are split into chunks of whole documents. Each chunk deduplicates its words and sends them to their shards, one
block per shard, so each word is shuffled as one entry per chunk regardless of its frequency.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.llm.ngram_trie import NO_WORD
from postsignal.llm.scratch import materialize
from postsignal.llm.shard_files import Arrays, ShardFiles, build_shards, write_shard
from postsignal.llm.tasks import (
    arrow_schema,
    runs_to_binary,
    binary_to_runs,
    map_cogroups,
    lengths_to_offsets,
)
from postsignal.llm.varints import from_varints, to_varints
from postsignal.llm.words import hash_runs
from postsignal.operators.batches import Batches, split_batches, map_batches
from postsignal.operators.sizing import ConfigThreshold

# Bytes of input text per chunk, and per word or n-gram shard.
SHARD_TEXT_BYTES = ConfigThreshold("spark.postsignal.shardTextBytes", 6 << 20)

# End-of-document token. It also serves as the context for the first word of the next document.
BOUNDARY_ID = NO_WORD + 1
FIRST_WORD_ID = BOUNDARY_ID + 1

DOCUMENTS_SCHEMA = (
    "chunk bigint, doc_ids array<bigint>, is_training array<boolean>, tokens binary"
)
CHUNKS_SCHEMA = (
    f"{DOCUMENTS_SCHEMA}, owners binary, shard bigint, words binary, counts binary"
)
ENCODED_SCHEMA = f"{DOCUMENTS_SCHEMA}, id_steps binary, counts binary"


def group_by_shard(shard_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that stably sort entries by shard, the non-empty shard IDs, and their offsets."""
    sizes = np.bincount(shard_ids)
    order = np.argsort(shard_ids.astype(np.min_scalar_type(len(sizes))), kind="stable")
    return order, np.flatnonzero(sizes), lengths_to_offsets(sizes[sizes > 0])


def split_into_chunks(texts_df: DataFrame, n_shards: int) -> DataFrame:
    """Tokenize texts into one documents row per chunk and one word-count row per chunk and shard.

    Expects the columns ``doc_id``, ``text`` and ``is_training``.
    """
    chunk_bytes = SHARD_TEXT_BYTES.of(texts_df.sparkSession)
    return map_batches(
        texts_df,
        partial(_chunk_batches, n_shards, chunk_bytes, arrow_schema(CHUNKS_SCHEMA)),
        CHUNKS_SCHEMA,
    )


def _chunk_batches(
    n_shards: int, chunk_bytes: int, schema: pa.Schema, batches: Batches
) -> Batches:
    def build_batch(n_rows: int, **columns: object) -> pa.RecordBatch:
        return pa.record_batch(
            [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
            schema,
        )

    for chunk_id, batch in enumerate(
        split_batches(batches, chunk_bytes), TaskContext.get().partitionId() << 32
    ):
        tokenized = pc.ascii_split_whitespace(
            pc.ascii_lower(batch["text"].fill_null(""))
        )
        is_word = pc.not_equal(tokenized.flatten(), "")
        encoded = (
            tokenized.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
        )
        doc_offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
            tokenized.offsets
        ]
        word_indices = encoded.indices.to_numpy()
        is_training = batch["is_training"].to_numpy(zero_copy_only=False)
        counts = np.bincount(
            word_indices[np.repeat(is_training, np.diff(doc_offsets))],
            minlength=len(encoded.dictionary),
        )
        word_bytes, word_offsets = binary_to_runs(encoded.dictionary, np.uint8)
        word_shards = (
            hash_runs(word_bytes, word_offsets[:-1]) % np.uint64(n_shards)
        ).astype(np.int64)
        order, shard_ids, shard_offsets = group_by_shard(word_shards)
        yield build_batch(
            1,
            chunk=[chunk_id],
            doc_ids=[batch["doc_id"].to_pylist()],
            is_training=[is_training],
            tokens=to_varints(np.insert(word_indices + 1, doc_offsets[1:], 0)),
            owners=to_varints(word_shards),
        )
        yield build_batch(
            len(shard_ids),
            chunk=np.full(len(shard_ids), chunk_id),
            shard=shard_ids,
            words=pc.binary_join(
                pa.ListArray.from_arrays(shard_offsets, encoded.dictionary.take(order)),
                b" ",
            ),
            counts=to_varints(counts[order], shard_offsets),
        )


class EncodedChunk(NamedTuple):
    """An encoded chunk whose ``tokens`` index into the sorted ``ids`` and their training corpus ``counts``.

    ``NO_WORD`` (any out-of-vocabulary word) and ``BOUNDARY_ID`` have the same value as tokens and as IDs.
    """

    doc_ids: pa.Array
    is_training: np.ndarray
    tokens: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table) -> EncodedChunk:
        is_training = row["is_training"][0].values.to_numpy(zero_copy_only=False)
        tokens, id_deltas, counts = (
            from_varints(row[name])[0] for name in ("tokens", "id_steps", "counts")
        )
        return cls(
            row["doc_ids"][0].values, is_training, tokens, np.cumsum(id_deltas), counts
        )

    def doc_offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.flatnonzero(self.tokens == BOUNDARY_ID) + 1])

    def training_tokens(self) -> np.ndarray:
        return self.tokens[np.repeat(self.is_training, np.diff(self.doc_offsets()))]


@dataclass(frozen=True)
class Vocabulary:
    """The training vocabulary. Each shard assigns IDs by descending count, so frequent words get small IDs.

    ``n_tokens`` and ``n_distinct`` include the boundary token, which occurs once in each of the ``n_docs`` documents.
    """

    files: ShardFiles
    n_docs: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def count(cls, chunks_df: DataFrame, n_shards: int, folder: str) -> Vocabulary:
        blocks_df = chunks_df.select("shard", "words", "counts").dropna()
        schema = "shard bigint, name string, n_tokens bigint, n_distinct bigint"
        shard_stats = sorted(
            materialize(
                build_shards(
                    blocks_df,
                    n_shards,
                    partial(_build_vocabulary_shard, folder),
                    schema,
                ),
                "words",
            ).collect()
        )
        _, file_names, n_tokens, n_distinct = zip(*shard_stats)
        n_docs = (
            chunks_df.select(F.explode("is_training").alias("is_training"))
            .filter("is_training")
            .count()
        )
        return cls(
            ShardFiles(folder, list(file_names)),
            n_docs,
            sum(n_tokens) + n_docs,
            sum(n_distinct) + (n_docs > 0),
        )

    def unigram_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities, with one extra entry shared by all out-of-vocabulary words."""
        return (counts + 1) / (self.n_tokens + self.n_distinct + 1)

    def encode(self, chunks_df: DataFrame, n_tasks: int) -> DataFrame:
        """Encode the chunks and materialize one row per chunk, in the format that ``EncodedChunk`` reads."""
        requests_df = chunks_df.select("chunk", "shard", "words").dropna()
        schema = "chunk bigint, shard bigint, ids binary, counts binary"
        word_ids_df = self.files.ask(
            requests_df,
            n_tasks,
            partial(_lookup_word_ids, len(self.files.names)),
            schema,
        )
        documents_df = chunks_df.select(
            "chunk", "doc_ids", "is_training", "tokens", "owners"
        ).dropna()
        return materialize(
            map_cogroups(
                documents_df,
                word_ids_df,
                "chunk",
                partial(_encode_chunk, self.n_docs),
                ENCODED_SCHEMA,
            ),
            "encoded",
        )


def _split_words(blocks: pa.Array | pa.ChunkedArray) -> pa.Array | pa.ChunkedArray:
    return pc.split_pattern(blocks.cast(pa.large_binary()), b" ")


def _build_vocabulary_shard(
    folder: str, shard: int, blocks: pa.Table
) -> pa.RecordBatch:
    entries = pa.table(
        {
            "word": pc.list_flatten(_split_words(blocks["words"])),
            "n": from_varints(blocks["counts"])[0],
        }
    )
    word_counts = (
        entries.filter(pc.greater(entries["n"], 0))
        .group_by("word", use_threads=False)
        .aggregate([("n", "sum")])
    )
    ranked = word_counts.sort_by([("n_sum", "descending"), ("word", "ascending")])
    (word_bytes, offsets), counts = (
        binary_to_runs(ranked["word"], np.uint8),
        ranked["n_sum"].to_numpy(),
    )
    varint_bytes, _ = binary_to_runs(
        to_varints(np.concatenate([np.diff(offsets), counts])), np.uint8
    )
    file_name = write_shard(
        folder, shard, {"letters": word_bytes, "lengths_and_counts": varint_bytes}
    )
    return pa.record_batch(
        {
            "shard": [shard],
            "name": [file_name],
            "n_tokens": [counts.sum()],
            "n_distinct": [len(counts)],
        }
    )


def _lookup_word_ids(n_shards: int, arrays: Arrays, requests: Batches) -> Batches:
    lengths, counts = from_varints(pa.array([arrays["lengths_and_counts"].tobytes()]))[
        0
    ].reshape(2, -1)
    shard_words = runs_to_binary(arrays["letters"], lengths_to_offsets(lengths)).cast(
        pa.large_binary()
    )
    # A task looks up about as many entries as the shard was built from, so hash them in a single batch.
    blocks = pa.concat_batches(requests)
    words = _split_words(blocks["words"])
    rank = (
        pc.index_in(words.flatten(), shard_words)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    offsets = words.offsets.to_numpy()
    ids = np.where(
        rank < 0, NO_WORD, FIRST_WORD_ID + rank * n_shards + blocks["shard"][0].as_py()
    )
    result_columns = {
        "ids": to_varints(ids, offsets),
        "counts": to_varints(np.append(counts, 0)[rank], offsets),
    }
    yield pa.record_batch(
        {"chunk": blocks["chunk"], "shard": blocks["shard"], **result_columns}
    )


def _encode_chunk(n_docs: int, documents: pa.Table, answers: pa.Table) -> pa.Table:
    """Reindex a chunk's words by ascending ID, so frequent tokens get short varints and ID deltas stay small."""
    order, _, _ = group_by_shard(from_varints(documents["owners"])[0])
    word_ids, word_counts = (
        from_varints(column)[0]
        for column in answers.sort_by("shard").select(["ids", "counts"])
    )
    ids, first_indices, inverse = np.unique(
        np.append([NO_WORD, BOUNDARY_ID], word_ids),
        return_index=True,
        return_inverse=True,
    )
    token_map = np.full(len(order) + 1, BOUNDARY_ID)
    token_map[order + 1] = inverse[FIRST_WORD_ID:]
    return (
        documents.drop_columns(["tokens", "owners"])
        .append_column(
            "tokens", to_varints(token_map[from_varints(documents["tokens"])[0]])
        )
        .append_column("id_steps", to_varints(np.diff(ids, prepend=0)))
        .append_column(
            "counts", to_varints(np.append([0, n_docs], word_counts)[first_indices])
        )
    )
