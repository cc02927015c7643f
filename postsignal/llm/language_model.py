"""Text scoring with an n-gram language model stored as a sharded Elias-Fano trie.

The model stores every training n-gram, so it grows with the corpus and is never collected to a single node. N-grams
are sharded by their first word, which co-locates all continuations of that word. To limit skew, hot contexts (those
too frequent for one shard) are further partitioned by their next word, and only their totals are broadcast.
Probabilities do not depend on the number of shards.

During scoring, each chunk of texts looks up its distinct n-grams in their shards, receives probabilities and backoff
weights quantised to one byte each, and interpolates them down to a unigram model with add-one smoothing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.llm.ngram_trie import (
    NO_WORD,
    PROBABILITIES,
    NgramTrie,
    extend,
    quantise,
)
from postsignal.llm.scratch import materialize, kept_meanwhile
from postsignal.llm.shard_files import Arrays, ShardFiles, build_shards, write_shard
from postsignal.llm.tasks import (
    runs_to_binary,
    binary_to_runs,
    map_cogroups,
    reduce_runs,
    select_text_columns,
)
from postsignal.llm.varints import delta_decode, from_varints, delta_encode, to_varints
from postsignal.llm.vocabulary import (
    BOUNDARY_ID,
    FIRST_WORD_ID,
    SHARD_TEXT_BYTES,
    EncodedChunk,
    Vocabulary,
    group_by_shard,
    split_into_chunks,
)
from postsignal.llm.words import mix64
from postsignal.operators.batches import Batches, split_batches, map_batches
from postsignal.session import scratch_folder
from postsignal.sources import files

# A context is hot if it would fill more than 1 / HOT_CONTEXTS_PER_SHARD of a shard. This also bounds their number.
HOT_CONTEXTS_PER_SHARD = 4
LOOKUP_BYTES_PER_BATCH = 4 << 20
HASH_FILTER_MASK = (1 << 20) - 1

SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double, perplexity double"
)

NgramColumns = Sequence[np.ndarray]


def _hash_contexts(contexts: NgramColumns) -> np.ndarray:
    return reduce(
        lambda hashes, words: mix64(hashes + words).view(np.int64), contexts, 1
    )


class HotContexts(NamedTuple):
    """Frequent contexts split across shards, sorted by hash, with their total and distinct next-word counts."""

    hashes: np.ndarray = np.zeros(0, np.int64)
    totals: np.ndarray = np.zeros(0, np.int64)
    n_next: np.ndarray = np.zeros(0, np.int64)

    def find(self, contexts: NgramColumns) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the hot contexts in ``contexts`` and their indices in ``self.hashes``."""
        hashes = _hash_contexts(contexts)
        # Prefilter on the low hash bits so most rows skip the binary search.
        rows = np.flatnonzero(
            np.isin(
                hashes & HASH_FILTER_MASK, self.hashes & HASH_FILTER_MASK, kind="table"
            )
        )
        hot_idx = np.searchsorted(self.hashes, hashes[rows])
        is_hot = self.hashes.take(hot_idx, mode="clip") == hashes[rows]
        return rows[is_hot], hot_idx[is_hot]

    def shards_of(self, ngrams: NgramColumns, n_shards: int) -> np.ndarray:
        """Assign each n-gram to a shard by hashing its shortest non-hot prefix."""
        hashes, rows = _hash_contexts(ngrams[:1]), np.arange(len(ngrams[0]))
        for length in range(1, len(ngrams)):
            rows = rows[self.find([words[rows] for words in ngrams[:length]])[0]]
            hashes[rows] = _hash_contexts(
                [words[rows] for words in ngrams[: length + 1]]
            )
        return hashes % n_shards


@dataclass(frozen=True)
class LanguageModel:
    order: int
    discount: float
    vocabulary: Vocabulary
    tries: ShardFiles
    hot: HotContexts

    def score(self, docs: DataFrame) -> DataFrame:
        """Score held-out texts. See ``fit_and_score`` for the output schema."""
        texts_df = select_text_columns(docs, F.lit(False).alias("is_training"))
        n_tasks = _choose_shard_count(docs)
        with kept_meanwhile(
            split_into_chunks(texts_df, len(self.tries.names)), "chunks"
        ) as chunks_df:
            return _score(self, self.vocabulary.encode(chunks_df, n_tasks), n_tasks)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model's JSON manifest. The shard files stay in the folder they were written to during fitting."""
        files.write_json(
            spark,
            path,
            {**asdict(self), "hot": [values.tolist() for values in self.hot]},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        manifest = files.read_json(spark, path)
        vocabulary = Vocabulary(
            **{
                **manifest["vocabulary"],
                "files": ShardFiles(**manifest["vocabulary"]["files"]),
            }
        )
        hot = HotContexts(*(np.array(values, np.int64) for values in manifest["hot"]))
        return cls(
            manifest["order"],
            manifest["discount"],
            vocabulary,
            ShardFiles(**manifest["tries"]),
            hot,
        )


@dataclass(frozen=True)
class NgramSettings:
    """Training settings for the n-gram model.

    Model files are written to ``folder``, which must be accessible to all executors. It defaults to a scratch folder.
    """

    order: int = 3
    discount: float = 0.9
    folder: str | None = None

    def __post_init__(self) -> None:
        if self.order < 2 or not 0 < self.discount < 1:
            raise ValueError(
                "The order must be at least 2, and the discount lie between 0 and 1"
            )


def fit_language_model(
    docs: DataFrame, settings: NgramSettings = NgramSettings()
) -> LanguageModel:
    """Fit a language model on the full ``text`` of every row."""
    return _fit(docs, F.lit(True), settings)[0]


def fit_and_score(
    docs: DataFrame, held_out: Column, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Fit on the rows where ``held_out`` is false, then score every row. Texts are tokenised only once.

    Tokenisation lower-cases A-Z, splits on ASCII whitespace and appends an end token. The output columns are
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the text's log10
    probability under the unigram model (``base_score``) and the full model (``score``), and ``perplexity``.

    A null or empty text yields only the end token, and long texts are not truncated. Duplicate rows and rows with
    null ids are counted and scored as usual. A null ``held_out`` is treated as true. Without training rows, all scores
    are 0. Other columns are not read, and empty input returns no rows.
    """
    model, encoded_df = _fit(docs, held_out.eqNullSafe(False), settings)
    return _score(model, encoded_df, len(model.tries.names))


def _choose_shard_count(docs: DataFrame) -> int:
    spark = docs.sparkSession
    n_rows, n_bytes = (
        docs.agg(F.count("*"), F.sum(F.octet_length("text"))).fillna(0).first()
    )
    return max(
        math.ceil((n_rows + n_bytes) / SHARD_TEXT_BYTES.of(spark)),
        spark.sparkContext.defaultParallelism,
    )


def _fit(
    docs: DataFrame, is_training: Column, settings: NgramSettings
) -> tuple[LanguageModel, DataFrame]:
    spark = docs.sparkSession
    n_shards = _choose_shard_count(docs)
    order = settings.order
    folder = files.qualify_path(
        spark, settings.folder or scratch_folder(spark, "language-model")
    )
    texts_df = select_text_columns(docs, is_training.alias("is_training"))
    with kept_meanwhile(split_into_chunks(texts_df, n_shards), "chunks") as chunks_df:
        vocabulary = Vocabulary.count(chunks_df, n_shards, f"{folder}/vocabulary")
        encoded_df = vocabulary.encode(chunks_df, n_shards)
    hot = _find_hot_contexts(
        encoded_df, order, vocabulary.n_tokens / (HOT_CONTEXTS_PER_SHARD * n_shards)
    )

    hot_bc = spark.sparkContext.broadcast(hot)
    blocks_df = _build_ngram_blocks(
        encoded_df, hot_bc, order, n_shards, for_training=True
    ).drop("chunk")
    build_trie = partial(_build_trie, hot_bc, settings, f"{folder}/trie")
    schema = "shard bigint, name string, hot array<struct<place: bigint, parent: bigint, n_next: bigint>>"
    shards_df = materialize(
        build_shards(blocks_df, n_shards, build_trie, schema), "tries"
    )
    hot = hot._replace(n_next=_count_next_words(shards_df.select(F.inline("hot"))))
    names = [name for _, name in sorted(shards_df.select("shard", "name").collect())]
    return (
        LanguageModel(
            order,
            settings.discount,
            vocabulary,
            ShardFiles(f"{folder}/trie", names),
            hot,
        ),
        encoded_df,
    )


def _ngram_windows(tokens: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the n-gram starting one position before each token, as one column per word position.

    N-grams are padded with ``NO_WORD`` after the end of a text or an unknown word. The model has no continuations for
    unknown words, and looking them up would send all of those queries to the same shard.
    """
    columns = [np.roll(tokens, 1)]
    for position in range(1, order):
        can_extend = columns[-1] >= (BOUNDARY_ID if position == 1 else FIRST_WORD_ID)
        columns.append(np.where(can_extend, np.roll(tokens, 1 - position), NO_WORD))
    return columns


def _distinct_ngrams(
    tokens: np.ndarray, ids: np.ndarray, order: int
) -> tuple[NgramColumns, np.ndarray]:
    """Return a chunk's sorted distinct n-grams as word ids, and the index of the n-gram starting before each token."""
    first, *rest = _ngram_windows(tokens, order)
    ngram_idx, ngrams = first, [np.arange(len(ids))]
    for column in rest:
        prefixes, last_words, ngram_idx = extend(ngram_idx, column)
        ngrams = [*(words[prefixes] for words in ngrams), last_words]
    return [ids[column] for column in ngrams], ngram_idx


def _find_hot_contexts(
    encoded_df: DataFrame, order: int, threshold: float
) -> HotContexts:
    """Find the contexts whose exact count exceeds ``threshold``, with one pass per context length.

    Candidates are pruned at each length: a longer context can only be hot if it extends a hot one by a frequent word.
    """

    def count_candidates(
        prefixes_bc: Broadcast[HotContexts], length: int, batches: Batches
    ) -> Batches:
        for chunk in map(EncodedChunk.of, split_batches(batches, 0)):
            *context, next_words = _ngram_windows(chunk.training_tokens(), length + 1)
            rows = np.flatnonzero(
                (chunk.counts > threshold)[context[-1]] & (next_words != NO_WORD)
            )
            candidates = [chunk.ids[tokens[rows]] for tokens in context]
            hot_prefix_rows = (
                prefixes_bc.value.find(candidates[:-1])[0]
                if length > 1
                else slice(None)
            )
            hashes, totals = np.unique(
                _hash_contexts(candidates)[hot_prefix_rows], return_counts=True
            )
            yield pa.record_batch({"hash": hashes, "total": totals})

    hot, hot_tables = HotContexts(), []
    for length in range(1, order):
        prefixes_bc = encoded_df.sparkSession.sparkContext.broadcast(hot)
        partials = map_batches(
            encoded_df,
            partial(count_candidates, prefixes_bc, length),
            "hash bigint, total bigint",
        )
        totals_df = partials.groupBy("hash").agg(F.sum("total").alias("total"))
        hot_tables.append(totals_df.filter(F.col("total") > threshold).toArrow())
        hot = HotContexts(
            *(
                column.to_numpy()
                for column in pa.concat_tables(hot_tables).sort_by("hash").columns
            )
        )
    return hot


def _build_ngram_blocks(
    encoded_df: DataFrame,
    hot: Broadcast[HotContexts],
    order: int,
    n_shards: int,
    for_training: bool,
) -> DataFrame:
    """Pack distinct n-grams into one row per chunk and destination shard.

    If ``for_training`` is true, use only the training texts and include the n-gram counts.
    """
    names = [f"word_{position}" for position in range(order)] + [
        "counts"
    ] * for_training

    def pack_ngrams(batches: Batches) -> Batches:
        for row in split_batches(batches, 0):
            chunk = EncodedChunk.of(row)
            tokens = chunk.training_tokens() if for_training else chunk.tokens
            ngrams, ngram_idx = _distinct_ngrams(tokens, chunk.ids, order)
            sort_idx, shards, offsets = group_by_shard(
                hot.value.shards_of(ngrams, n_shards)
            )
            deltas = delta_encode([words[sort_idx] for words in ngrams], offsets)
            columns = zip(names, [*deltas, np.bincount(ngram_idx)[sort_idx]])
            packed = {name: to_varints(values, offsets) for name, values in columns}
            yield pa.record_batch(
                {
                    "chunk": pa.repeat(row["chunk"][0], len(shards)),
                    "shard": shards,
                    **packed,
                }
            )

    return map_batches(encoded_df, pack_ngrams, _block_schema(names))


def _block_schema(names: list[str]) -> str:
    return ", ".join(
        ["chunk bigint", "shard bigint", *(f"{name} binary" for name in names)]
    )


def _unpack_ngrams(
    blocks: pa.RecordBatch | pa.Table, order: int
) -> tuple[NgramColumns, np.ndarray]:
    deltas, offsets = zip(
        *(from_varints(blocks[f"word_{position}"]) for position in range(order))
    )
    return delta_decode(deltas, offsets[0]), offsets[0]


def _build_trie(
    hot: Broadcast[HotContexts],
    settings: NgramSettings,
    folder: str,
    shard: int,
    blocks: pa.Table,
) -> pa.RecordBatch:
    """Build and write one shard's trie.

    Returns its file name and, for each hot context, the shard-local next-word count and the parent index (-1 if none).
    """
    stats_batches = []

    def resolve_context_totals(
        contexts: NgramColumns, totals: np.ndarray, n_next: np.ndarray
    ) -> np.ndarray:
        rows, hot_idx = hot.value.find(contexts)
        prefixes = [words[rows] for words in contexts[:-1]]
        parents = hot.value.find(prefixes)[1] if prefixes else np.full(len(rows), -1)
        stats_batches.append(
            pa.record_batch(
                {"place": hot_idx, "parent": parents, "n_next": n_next[rows]}
            )
        )
        totals[rows] = hot.value.totals[hot_idx]
        return totals

    ngrams, _ = _unpack_ngrams(blocks, settings.order)
    trie = NgramTrie.build(
        ngrams,
        from_varints(blocks["counts"])[0],
        settings.discount,
        resolve_context_totals,
    )
    name = write_shard(folder, shard, trie.as_arrays())
    stats = pa.concat_batches(stats_batches).to_struct_array()
    return pa.record_batch(
        {
            "shard": [shard],
            "name": [name],
            "hot": pa.ListArray.from_arrays([0, len(stats)], stats),
        }
    )


def _count_next_words(stats_df: DataFrame) -> np.ndarray:
    """Count the distinct next words of each hot context.

    A next word that forms a longer hot context appears in several shards, so its duplicates are subtracted.
    """
    sums = (
        stats_df.groupBy("place", "parent")
        .agg(F.sum("n_next"), F.count("*"))
        .toArrow()
        .sort_by("place")
    )
    _, parents, n_next, n_shards = (column.to_numpy() for column in sums.columns)
    return n_next - np.bincount(parents + 1, n_shards - 1, len(parents) + 1)[1:].astype(
        np.int64
    )


def _score(model: LanguageModel, encoded_df: DataFrame, n_tasks: int) -> DataFrame:
    sc = encoded_df.sparkSession.sparkContext
    model_bc = sc.broadcast(model)
    hot_bc = sc.broadcast(model.hot)
    queries_df = _build_ngram_blocks(
        encoded_df, hot_bc, model.order, len(model.tries.names), for_training=False
    )
    schema = _block_schema(
        [
            f"{kind}_{length}"
            for length in range(1, model.order)
            for kind in ("next", "backoff")
        ]
    )
    results_df = materialize(
        model.tries.ask(queries_df, n_tasks, partial(_lookup_ngrams, model_bc), schema),
        "answers",
    )
    return map_cogroups(
        encoded_df, results_df, "chunk", partial(_interpolate, model_bc), SCORES_SCHEMA
    )


def _lookup_ngrams(
    model_bc: Broadcast[LanguageModel], arrays: Arrays, queries: Batches
) -> Batches:
    """Look up quantised probabilities and backoff weights in one shard's trie.

    A shard holds only part of a hot context, so the values for that context itself come from the broadcast totals.
    """
    model, hot = model_bc.value, model_bc.value.hot
    trie = NgramTrie.from_arrays(arrays, model.order)
    for blocks in split_batches(queries, LOOKUP_BYTES_PER_BATCH):
        ngrams, offsets = _unpack_ngrams(blocks, model.order)
        results = {"chunk": blocks["chunk"], "shard": blocks["shard"]}
        for length, (probs, backoffs) in enumerate(trie.look_up(ngrams), 1):
            rows, hot_idx = hot.find(ngrams[:length])
            backoffs[rows] = quantise(
                model.discount * hot.n_next[hot_idx] / hot.totals[hot_idx]
            )
            child_rows, child_idx = hot.find(
                [words[rows] for words in ngrams[: length + 1]]
            )
            probs[rows[child_rows]] = quantise(
                (hot.totals[child_idx] - model.discount)
                / hot.totals[hot_idx[child_rows]]
            )
            results[f"next_{length}"] = runs_to_binary(probs, offsets)
            results[f"backoff_{length}"] = runs_to_binary(backoffs, offsets)
        yield pa.record_batch(results)


def _interpolate(
    model_bc: Broadcast[LanguageModel], row: pa.Table, answers: pa.Table
) -> pa.Table:
    model, chunk, answers = (
        model_bc.value,
        EncodedChunk.of(row),
        answers.sort_by("shard"),
    )
    ngrams, ngram_idx = _distinct_ngrams(chunk.tokens, chunk.ids, model.order)
    query_order, _, _ = group_by_shard(
        model.hot.shards_of(ngrams, len(model.tries.names))
    )
    ngram_to_result = np.empty(len(query_order), np.int64)
    ngram_to_result[query_order] = np.arange(len(query_order))
    token_to_result = ngram_to_result[ngram_idx]

    probs = unigram_probs = model.vocabulary.unigram_probabilities(chunk.counts)[
        chunk.tokens
    ]
    for length in range(1, model.order):
        # A context starting in the previous text was truncated at the boundary, so it backs off to the lower order.
        discounted_probs, backoffs = (
            PROBABILITIES[
                np.roll(
                    binary_to_runs(answers[f"{kind}_{length}"], np.uint8)[0][
                        token_to_result
                    ],
                    length - 1,
                )
            ]
            for kind in ("next", "backoff")
        )
        probs = np.minimum(discounted_probs + backoffs * probs, 1)

    offsets = chunk.doc_offsets()
    scores = reduce_runs(np.log10(probs), offsets)
    columns = {
        "doc_id": chunk.doc_ids,
        "held_out": ~chunk.is_training,
        "n_tokens": np.diff(offsets),
        "n_known": reduce_runs((chunk.counts > 0)[chunk.tokens], offsets).astype(
            np.int64
        ),
        "train_tokens": np.full(len(scores), model.vocabulary.n_tokens),
        "base_score": reduce_runs(np.log10(unigram_probs), offsets),
        "score": scores,
        "perplexity": 10 ** (-scores / np.diff(offsets)),
    }
    return pa.table(columns)
