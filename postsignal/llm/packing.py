"""Pack documents into fixed-length token sequences by concatenating and splitting them.

The first pass tokenises each partition and stores every document with its offset in that partition. Prefix sums of
the partition totals convert those to global offsets, and the second pass splits at every multiple of the window
size. No sort or shuffle is needed, and only the last sequence can be incomplete.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.llm.scratch import materialize
from postsignal.llm.tasks import (
    runs_to_binary,
    binary_to_runs,
    lengths_to_offsets,
    concat_ranges,
    select_text_columns,
)
from postsignal.llm.tokenizer import TextEncoder, TokenizerFile
from postsignal.operators.batches import Batches, split_batches, map_batches

ID_TYPE = np.dtype("<u4")
BATCH_BYTES = 4 << 20

TOKENISED_SCHEMA = (
    "doc_id bigint, part bigint, position bigint, doc_tokens bigint, token_ids binary"
)
SEGMENTS_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, token_ids binary"


def pack_documents(
    docs: DataFrame, tokenizer: TokenizerFile, eos_id: int, window: int = 4096
) -> DataFrame:
    """Pack documents into sequences of ``window`` tokens, returning one row per document segment.

    Each document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` in total. A segment covers
    ``length`` tokens from ``start`` and is placed at ``offset`` in sequence ``sequence_id``. ``token_ids`` holds its ids
    as little-endian unsigned 32-bit integers. Documents are concatenated in read order, which is materialized with
    the tokens so that executor loss cannot change it.

    Only ``doc_id`` and ``text`` are read. A null or empty text encodes to just ``eos_id``, and a long text spans as many
    sequences as needed. Every row is packed, including duplicates and rows with a null id. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("The window must hold at least one token")
    sc = docs.sparkSession.sparkContext
    storage_dtype = np.min_scalar_type(max(tokenizer.n_ids - 1, eos_id)).newbyteorder(
        "<"
    )
    texts = select_text_columns(docs).withColumn("text", F.make_valid_utf8("text"))
    tokenise = partial(
        _tokenise, sc.broadcast(TextEncoder(tokenizer)), eos_id, storage_dtype
    )
    tokenised = materialize(map_batches(texts, tokenise, TOKENISED_SCHEMA), "tokens")
    # Only one total per partition is collected to the driver.
    totals = (
        tokenised.groupBy("part").agg(F.sum("doc_tokens").alias("tokens")).toArrow()
    )
    partition_sizes = np.zeros(totals["part"].to_numpy().max(initial=0) + 1, np.int64)
    partition_sizes[totals["part"].to_numpy()] = totals["tokens"].to_numpy()
    return map_batches(
        tokenised,
        partial(
            _split_into_segments,
            sc.broadcast(lengths_to_offsets(partition_sizes)),
            window,
            storage_dtype,
        ),
        SEGMENTS_SCHEMA,
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, window: int = 4096
) -> DataFrame:
    """Aggregate segments into one row per sequence, with ``n_tokens``, ordered ``boundaries`` and ``token_ids``.

    Token ids are padded to ``window`` unless their count is a power of two. A sequence has at most ``window`` segments.
    """
    segment = F.struct("offset", "length", "doc_id", "start", "token_ids")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(segment)).alias("pieces"),
    )
    n_tokens = F.col("n_tokens")
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, segment: F.concat(acc, segment["token_ids"])
    )
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window).cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda segment: segment.dropFields("token_ids")).alias(
            "boundaries"
        ),
        F.rpad(
            ids,
            padded_length * ID_TYPE.itemsize,
            F.lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("token_ids"),
    )


def _tokenise(
    encoder: Broadcast[TextEncoder],
    eos_id: int,
    storage_dtype: np.dtype,
    batches: Batches,
) -> Batches:
    """Tokenise a partition's documents, appending ``eos_id`` to each and recording its offset in the partition.

    Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    """
    position = 0
    for batch in split_batches(batches, BATCH_BYTES):
        ids, offsets = encoder.value.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        offsets = offsets + np.arange(len(offsets))
        columns = {
            "doc_id": batch["doc_id"],
            "part": np.full(batch.num_rows, TaskContext.get().partitionId()),
            "position": position + offsets[:-1],
            "doc_tokens": np.diff(offsets),
            "token_ids": runs_to_binary(ids.astype(storage_dtype), offsets),
        }
        yield pa.record_batch(columns)
        position += len(ids)


def _split_into_segments(
    partition_offsets: Broadcast[np.ndarray],
    window: int,
    storage_dtype: np.dtype,
    batches: Batches,
) -> Batches:
    for batch in split_batches(batches, BATCH_BYTES):
        doc_tokens = batch["doc_tokens"].to_numpy()
        doc_starts = (
            partition_offsets.value[batch["part"].to_numpy()]
            + batch["position"].to_numpy()
        )
        doc_ends = doc_starts + doc_tokens
        n_segments = (doc_ends - 1) // window - doc_starts // window + 1
        doc_indices = np.repeat(np.arange(batch.num_rows), n_segments)
        sequence_ids = concat_ranges(doc_starts // window, n_segments)
        starts = np.maximum(doc_starts[doc_indices], sequence_ids * window)
        lengths = (
            np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * window) - starts
        )
        ids, _ = binary_to_runs(batch["token_ids"], storage_dtype)
        columns = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts - doc_starts[doc_indices],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids,
            "offset": starts - sequence_ids * window,
            "token_ids": runs_to_binary(
                ids.astype(ID_TYPE), lengths_to_offsets(lengths)
            ),
        }
        yield pa.record_batch(columns)
