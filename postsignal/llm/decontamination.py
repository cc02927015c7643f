"""Detect exact and edited copies of benchmark items in training documents.

The first pass counts the corpus frequency of every benchmark unigram and bigram. All but the most frequent of an
item's n-grams become its seeds. The second pass runs Smith-Waterman alignment between each item and the passages
that contain enough of its seeds close together. Document text is never shuffled.

Seed filtering has no false negatives. An alignment of M words in R contiguous runs shares M unigrams and M - R bigrams
with the item, and scores at most 2M - (R - 1). A passage with score S therefore shares at least S - 1 n-grams with the
item, and contains at least S - 1 - C seeds if C of the item's n-grams are not seeds. The frequencies affect only
performance, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.llm.alignment import MATCH, Spans, smith_waterman
from postsignal.llm.groups import filter_by_ids
from postsignal.llm.scratch import materialize
from postsignal.llm.tasks import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    select_text_columns,
)
from postsignal.llm.words import Characters, Words, hash_ngrams
from postsignal.operators.batches import Batches, split_batches, map_batches
from postsignal.operators.sizing import ConfigThreshold
from postsignal.sources.tables import empty_table

# Bytes of benchmark text to index and broadcast at once. Larger benchmarks are searched block by block.
BENCHMARK_BLOCK_BYTES = ConfigThreshold(
    "spark.postsignal.benchmarkBlockBytes", 16 << 20
)

# Fraction of a match's required shared n-grams that may be excluded from the seeds as too frequent. Must be below 1.
UNSEEDED_FRACTION = 0.7
SEED_HITS_PER_BATCH = 1 << 20
PASSAGE_WORDS_PER_BATCH = 1 << 19

MATCHES_SCHEMA = "doc_id bigint, item_id bigint, score bigint, similarity double, start bigint, end bigint"


@dataclass(frozen=True)
class ContaminationSettings:
    """Thresholds that determine which alignments count as contamination.

    A matching word scores 2; a substitution, deletion or insertion scores -1. A match must reach ``similarity`` times
    the score of a verbatim copy. This threshold is floored at the score of ``least_words`` verbatim words (or the whole
    item, if shorter) and capped at the score of ``enough_words``, so that a long excerpt from a long item counts. Items
    shorter than ``quotable_words`` match only documents consisting of the same words.
    """

    quotable_words: int = 3
    similarity: float = 0.5
    least_words: int = 8
    enough_words: int = 20

    def least_score(self, item_lengths: np.ndarray) -> np.ndarray:
        required_words = np.clip(
            self.similarity * item_lengths, self.least_words, self.enough_words
        )
        return MATCH * np.minimum(required_words, item_lengths)


def _hash_unigrams_and_bigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word position of every unigram and bigram."""
    bigrams, positions = hash_ngrams(words.hashes, words.offsets, 2)
    return np.concatenate([words.hashes, bigrams]), np.concatenate(
        [np.arange(len(words.hashes)), positions]
    )


class NgramIndex:
    """Inverted index from n-gram hashes to the items containing them, with per-item frequencies in ``times``."""

    def __init__(self, hashes: np.ndarray, items: np.ndarray):
        order = np.lexsort((items, hashes))
        run_starts = np.flatnonzero(run_start_mask(hashes[order], items[order]))
        order = order[run_starts]
        self.items = items[order]
        self.times = np.diff(run_starts, append=len(hashes))
        self.hashes, self.starts, self.n_items = np.unique(
            hashes[order], return_index=True, return_counts=True
        )
        # Prefilter on the leading hash bits so that most n-grams skip the binary search.
        prefix_bits = len(self.hashes).bit_length() + 3
        self.shift = np.uint64(64 - prefix_bits)
        self.sieve = np.zeros(1 << prefix_bits, bool)
        self.sieve[self.hashes >> self.shift] = True

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and index entry for every occurrence of an indexed n-gram."""
        hashes, positions = _hash_unigrams_and_bigrams(words)
        candidates = np.flatnonzero(self.sieve[hashes >> self.shift])
        ngram_ids = np.searchsorted(self.hashes, hashes[candidates])
        is_hit = self.hashes.take(ngram_ids, mode="clip") == hashes[candidates]
        return positions[candidates[is_hit]], ngram_ids[is_hit]


@dataclass(frozen=True)
class SeededItems:
    """Benchmark items and their seeds. A match has at least ``least_seeds`` seeds and at most ``most_words`` words."""

    ids: list[int | None]
    words: Spans
    seeds: NgramIndex
    least_seeds: np.ndarray
    most_words: np.ndarray


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Return the best alignment for each matching pair of document and benchmark item.

    The output columns are ``doc_id``, ``item_id``, ``score``, ``similarity`` (1 for a verbatim copy), and ``start`` and
    ``end``, the passage's code point offsets in the document.

    Only ``doc_id``, ``item_id`` and ``text`` are read, and texts are never truncated. Case, punctuation and spacing
    are ignored. Null, empty and wordless texts never match. Duplicate rows produce one match, and null ids are reported
    like any other id. Ties resolve to the last passage. If either input is empty, the result is empty. Seed filtering
    is not very selective for items with hundreds of words, so searching for them is slow.
    """
    texts = select_text_columns(docs)
    block_matches = [
        _search_block(texts, items, settings)
        for items in _iter_benchmark_blocks(benchmark)
    ]
    matches = reduce(
        DataFrame.union, block_matches, empty_table(docs.sparkSession, MATCHES_SCHEMA)
    )
    best_match = F.max(F.struct("score", "similarity", "start", "end")).alias("best")
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop rows of ``docs`` that match a benchmark item, preserving all columns. Ids may be null or duplicated."""
    content_hash = F.xxhash64("doc_id", "text")
    matches = find_benchmark_matches(
        docs.select(content_hash.alias("doc_id"), "text"), benchmark, settings
    )
    return filter_by_ids(
        docs, matches, "anti", F.xxhash64(docs["doc_id"], docs["text"])
    )


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    items = (
        benchmark.select(F.col("item_id").cast("bigint"), "text")
        .filter(F.col("text") != "")
        .distinct()
    )
    n_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n_blocks = math.ceil(n_bytes / BENCHMARK_BLOCK_BYTES.of(benchmark.sparkSession))
    for block in range(n_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()


def _search_block(
    texts: DataFrame, items: pa.Table, settings: ContaminationSettings
) -> DataFrame:
    words = Words.of(Characters.of(items["text"]))
    hashes, positions = _hash_unigrams_and_bigrams(words)
    index = NgramIndex(hashes, np.searchsorted(words.offsets, positions, "right") - 1)
    seeded_items = _select_seeds(
        items["item_id"].to_pylist(),
        words,
        index,
        _count_ngram_occurrences(texts, index),
        settings,
    )
    broadcast_items = texts.sparkSession.sparkContext.broadcast(seeded_items)
    matches = materialize(
        map_batches(
            texts, partial(_align_passages, broadcast_items, settings), MATCHES_SCHEMA
        ),
        "leaks",
    )
    broadcast_items.destroy()
    return matches


def _count_ngram_occurrences(texts: DataFrame, index: NgramIndex) -> np.ndarray:
    """Count the occurrences of each indexed n-gram across all texts."""
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)
    n_ngrams = len(index.hashes)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(n_ngrams, np.int64)
        for batch in split_batches(batches):
            _, ngram_ids = broadcast_index.value.find(
                Words.of(Characters.of(batch["text"]))
            )
            np.add.at(counts, ngram_ids, 1)
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "times": counts[counts > 0]}
        )

    partial_counts = map_batches(
        texts.select("text"), count_partition, "gram bigint, times bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("times").alias("times")).toArrow()
    broadcast_index.destroy()
    return np.bincount(totals["gram"].to_numpy(), totals["times"].to_numpy(), n_ngrams)


def _select_seeds(
    ids: list[int | None],
    words: Words,
    index: NgramIndex,
    corpus_counts: np.ndarray,
    settings: ContaminationSettings,
) -> SeededItems:
    """Select seeds by excluding each item's most frequent n-grams, always fewer than a match must share with it."""
    lengths = np.diff(words.offsets)
    min_score = np.ceil(settings.least_score(lengths)).astype(np.int64)
    min_shared = np.maximum(min_score - 1, 1)
    order = np.lexsort(
        (-np.repeat(corpus_counts, index.n_items) / index.times, index.items)
    )
    hashes = np.repeat(index.hashes, index.n_items)[order]
    items = index.items[order]
    counts = index.times[order]
    offsets = lengths_to_offsets(counts)
    is_seed = (
        offsets[1:] - offsets[np.searchsorted(items, items)]
        > UNSEEDED_FRACTION * min_shared[items]
    )
    n_unseeded = np.bincount(items[~is_seed], counts[~is_seed], len(ids)).astype(
        np.int64
    )
    spans = Spans(words.hashes, words.offsets[:-1], lengths)
    seeds = NgramIndex(hashes[is_seed], items[is_seed])
    # Each unmatched word in a passage costs one point, which bounds the passage length.
    return SeededItems(
        ids,
        spans,
        seeds,
        min_shared - n_unseeded,
        lengths + MATCH * lengths - min_score,
    )


def _iter_seed_hits(
    words: Words, seeds: NgramIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the item and word position of every seed hit, in batches of items, sorted by item and then position."""
    positions, hit_ngrams = seeds.find(words)
    positions = positions[np.argsort(hit_ngrams)]
    ngram_ids, counts = np.unique(hit_ngrams, return_counts=True)
    items = seeds.items[
        concat_ranges(seeds.starts[ngram_ids], seeds.n_items[ngram_ids])
    ]
    starts, counts = np.repeat(
        [lengths_to_offsets(counts)[:-1], counts], seeds.n_items[ngram_ids], axis=1
    )
    batch_ids = (np.cumsum(np.bincount(items, counts)) // SEED_HITS_PER_BATCH)[items]
    for batch_id in np.unique(batch_ids):
        in_batch = batch_ids == batch_id
        hits = np.sort(
            np.repeat(items[in_batch] << 32, counts[in_batch])
            | positions[concat_ranges(starts[in_batch], counts[in_batch])]
        )
        yield hits >> 32, hits & 0xFFFFFFFF


def _iter_candidate_passages(
    words: Words, benchmark: SeededItems, settings: ContaminationSettings
) -> Iterator[np.ndarray]:
    """Yield batches of (text row, item, start word, length). Overlapping passages for the same item are merged."""
    for items, positions in _iter_seed_hits(words, benchmark.seeds):
        window_ends = np.minimum(
            np.arange(len(items)) + benchmark.least_seeds[items] - 1, len(items)
        )
        last_hits = positions.take(window_ends, mode="clip")
        is_dense = (np.append(items, -1)[window_ends] == items) & (
            last_hits - positions < benchmark.most_words[items]
        )
        items = items[is_dense]
        first_hits = positions[is_dense]
        last_hits = last_hits[is_dense]
        rows = np.searchsorted(words.offsets, first_hits, "right") - 1
        item_lengths = benchmark.words.lengths[items]
        is_candidate = (item_lengths >= settings.quotable_words) | (
            item_lengths == np.diff(words.offsets)[rows]
        )
        is_candidate &= last_hits < words.offsets[rows + 1]
        items = items[is_candidate]
        rows = rows[is_candidate]
        first_hits = first_hits[is_candidate]
        last_hits = last_hits[is_candidate]
        starts = np.maximum(
            last_hits + 1 - benchmark.most_words[items], words.offsets[rows]
        )
        ends = np.minimum(
            first_hits + benchmark.most_words[items], words.offsets[rows + 1]
        )
        run_starts = np.flatnonzero(
            run_start_mask(items, rows) | (starts > np.roll(ends, 1))
        )
        lengths = np.maximum.reduceat(ends, run_starts) - starts[run_starts]
        passages = np.column_stack(
            [rows[run_starts], items[run_starts], starts[run_starts], lengths]
        )
        yield from np.split(
            passages,
            np.flatnonzero(
                run_start_mask(np.cumsum(lengths) // PASSAGE_WORDS_PER_BATCH)
            ),
        )[1:]


def _align_passages(
    broadcast_items: Broadcast[SeededItems],
    settings: ContaminationSettings,
    batches: Batches,
) -> Batches:
    benchmark = broadcast_items.value
    item_ids = pa.array(benchmark.ids, pa.int64())
    for batch in split_batches(batches):
        characters = Characters.of(batch["text"])
        words = Words.of(characters)
        for passages in _iter_candidate_passages(words, benchmark, settings):
            rows, items, starts, lengths = passages.T
            patterns = Spans(
                benchmark.words.values,
                benchmark.words.starts[items],
                benchmark.words.lengths[items],
            )
            scores, first_words, last_words = smith_waterman(
                patterns, Spans(words.hashes, starts, lengths)
            )
            columns = {
                "doc_id": batch["doc_id"].take(rows),
                "item_id": item_ids.take(items),
                "score": scores,
                "similarity": scores / (MATCH * patterns.lengths),
                "start": words.starts[first_words] - characters.offsets[rows],
                "end": words.ends[last_words] - characters.offsets[rows],
            }
            yield pa.record_batch(columns).filter(
                scores >= settings.least_score(patterns.lengths)
            )
