"""Word and character n-gram extraction from the cleaned ``body`` column.

Terms are counted within each post's row, so counting never shuffles the posts.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsignal.functions.arrays import value_counts
from postsignal.functions.text import ngrams, tokens
from postsignal.operators.batches import Batches, split_batches, map_batches, owners

TERM_TOTALS_SCHEMA = "term string, occurrences bigint, n_posts bigint"

HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def pair_keys(row: np.ndarray, term: np.ndarray) -> np.ndarray:
    """Pack each (row, term) pair into a single integer key that preserves sort order."""
    return row << 32 | term


def count_pairs(
    row: np.ndarray, term: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, term) pairs in ascending order, with their counts."""
    keys, counts = np.unique(pair_keys(row, term), return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts


def _hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a polynomial hash of each string's bytes."""
    _, offset_buffer, data_buffer = (
        strings.cast(pa.large_binary()).take(np.arange(len(strings))).buffers()
    )
    offsets = np.frombuffer(offset_buffer, np.int64, len(strings) + 1)
    byte_positions = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
    powers = np.cumprod(np.full(byte_positions.max(initial=0) + 1, HASH_BASE))
    weighted_bytes = powers[byte_positions] * np.frombuffer(
        data_buffer, np.uint8, len(byte_positions)
    )
    return np.diff(np.cumulative_sum(weighted_bytes, include_initial=True)[offsets])


class TermTable:
    """A vocabulary ``table`` with a hash index on its terms, built lazily once per process."""

    def __init__(self, table: pa.Table):
        self.table = table.combine_chunks()

    def __reduce__(self) -> tuple:
        return type(self), (self.table,)

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        batches = split_batches(self.table.select(["term"]).to_batches())
        hashes = np.concatenate([_hash_strings(batch["term"]) for batch in batches])
        order = np.argsort(hashes)
        return hashes[order], order

    def places(self, names: pa.Array) -> np.ndarray:
        """Return the row index of each term in ``names``, or -1 if it is out of vocabulary."""
        if not len(self.table):
            return np.full(len(names), -1)
        (sorted_hashes, rows), hashes, terms = (
            self._index,
            _hash_strings(names),
            self.table["term"],
        )
        candidates = np.searchsorted(sorted_hashes, hashes).clip(
            max=len(sorted_hashes) - 1
        )
        indices = np.where(sorted_hashes[candidates] == hashes, rows[candidates], -1)
        hits = np.flatnonzero(indices >= 0)
        if len(
            collisions := hits[
                pc.not_equal(terms.take(indices[hits]), names.take(hits)).to_numpy()
            ]
        ):
            indices[collisions] = pc.index_in(names.take(collisions), terms).fill_null(
                -1
            )
        return indices


class Occurrences(NamedTuple):
    """All term occurrences in a batch, each with its ``row`` index and its ``term`` index into ``names``."""

    names: pa.Array
    row: np.ndarray
    term: np.ndarray

    @classmethod
    def of(cls, terms: pa.Array, row: np.ndarray) -> Occurrences:
        encoded = terms.dictionary_encode()
        return cls(encoded.dictionary, row, encoded.indices.to_numpy())

    def among(self, vocabulary: TermTable) -> Occurrences:
        """Drop out-of-vocabulary terms and reindex the rest by their vocabulary row."""
        term = vocabulary.places(self.names)[self.term]
        in_vocabulary = term >= 0
        return Occurrences(
            vocabulary.table["term"], self.row[in_vocabulary], term[in_vocabulary]
        )

    def per_row(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return count_pairs(self.row, self.term)

    def per_term(self) -> np.ndarray:
        return np.bincount(self.term, minlength=len(self.names))


class Terms(ABC):
    """Base term extractor. ``block`` names its feature matrix block; ``prefix`` is prepended to its feature names."""

    block: ClassVar[str]
    prefix: ClassVar[str]

    @abstractmethod
    def source(self) -> Column:
        """Return the input text column for ``find``, aliased to the block name."""

    @abstractmethod
    def find(self, texts: pa.Array) -> Occurrences: ...

    @abstractmethod
    def shorten(self, names: pa.Array) -> pa.Array:
        """Drop the last word or character from each term."""

    def stems(self, names: pa.Array) -> np.ndarray:
        """Return the index in ``names`` of each term's (n-1)-gram prefix, or -1 if it is absent."""
        return pc.index_in(self.shorten(names), names).fill_null(-1).to_numpy()

    def totals(self, posts: DataFrame) -> DataFrame:
        """Return each ``term`` with its total ``occurrences`` and document frequency (``n_posts``).

        Batches are pre-aggregated in Arrow, which is several times faster than emitting a row per post and term.
        """

        def count_terms(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                matches = self.find(batch[0])
                n_posts = np.bincount(
                    matches.per_row()[1], minlength=len(matches.names)
                )
                yield pa.record_batch(
                    {
                        "term": matches.names,
                        "occurrences": matches.per_term(),
                        "n_posts": n_posts,
                    }
                )

        return merge_term_totals(
            map_batches(posts.select(self.source()), count_terms, TERM_TOTALS_SCHEMA)
        )


@dataclass(frozen=True)
class WordTerms(Terms):
    """Word n-grams, extracted after stop word removal."""

    stop_words: tuple[str, ...] = ()
    sizes: tuple[int, int] = (1, 2)

    block: ClassVar[str] = "word"
    prefix: ClassVar[str] = ""

    def listed(self) -> Column:
        """Return all of a post's terms as an array column."""
        return ngrams(tokens(F.col("body"), self.stop_words), *self.sizes)

    def source(self) -> Column:
        return F.array_join(tokens(F.col("body")), " ").alias(self.block)

    def find(self, texts: pa.Array) -> Occurrences:
        token_lists = pc.split_pattern(texts.cast(pa.string()), " ")
        keep_mask = ~pc.is_in(
            token_lists.flatten(), pa.array(["", *self.stop_words])
        ).to_numpy(zero_copy_only=False)
        words = token_lists.flatten().filter(keep_mask)
        word_rows = owners(token_lists.value_lengths())[keep_mask]
        grams, rows = [], []
        for size in range(self.sizes[0], self.sizes[1] + 1):
            end_rows = word_rows[size - 1 :]
            starts = np.flatnonzero(end_rows == word_rows[: len(end_rows)])
            grams.append(
                pc.binary_join_element_wise(
                    *(words.take(starts + i) for i in range(size)), " "
                )
            )
            rows.append(word_rows[starts])
        return Occurrences.of(pa.concat_arrays(grams), np.concatenate(rows))

    def shorten(self, names: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(names, " ?[^ ]+$", "")

    def counts(self, posts: DataFrame) -> DataFrame:
        """Return ``id``, ``term`` and ``occurrences`` for each distinct term in each post."""
        return posts.select(
            "id", F.inline(value_counts(self.listed()))
        ).withColumnRenamed("value", "term")


@dataclass(frozen=True)
class CharTerms(Terms):
    """Character n-grams over code points, including spaces and punctuation.

    Extraction uses Arrow because SQL's ``substring`` rescans the text from the start for every n-gram. That is
    quadratic in post length, and the default sizes produce three n-grams per character.
    """

    sizes: tuple[int, int] = (3, 5)

    block: ClassVar[str] = "char"
    prefix: ClassVar[str] = "char::"

    def source(self) -> Column:
        return F.coalesce("body", F.lit("")).alias(self.block)

    def find(self, texts: pa.Array) -> Occurrences:
        """Extract n-grams, using every n-th character boundary as a string offset for zero-copy slicing."""
        data = pa.py_buffer(b"".join(texts.cast(pa.large_binary()).to_pylist()))
        is_char_start = np.frombuffer(data, np.uint8) & 0xC0 != 0x80
        boundaries = np.append(np.flatnonzero(is_char_start), data.size).astype(
            np.int32
        )
        char_rows = owners(pc.utf8_length(texts))
        grams = [pa.array([], pa.string())]
        rows = [char_rows[:0]]
        for size in range(self.sizes[0], self.sizes[1] + 1):
            for shift in range(min(size, len(char_rows))):
                end_rows = char_rows[shift + size - 1 :: size]
                is_same_row = end_rows == char_rows[shift::size][: len(end_rows)]
                offsets = pa.py_buffer(boundaries[shift::size].copy())
                grams.append(
                    pa.StringArray.from_buffers(len(end_rows), offsets, data).filter(
                        is_same_row
                    )
                )
                rows.append(end_rows[is_same_row])
        return Occurrences.of(pa.concat_arrays(grams), np.concatenate(rows))

    def shorten(self, names: pa.Array) -> pa.Array:
        return pc.utf8_slice_codeunits(names, 0, -1)


def merge_term_totals(totals: DataFrame) -> DataFrame:
    """Merge partial term totals computed over disjoint sets of posts."""
    return totals.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "n_posts"))
    )


def feature_name(terms: Terms, term: Column) -> Column:
    """Return a term's feature name. The prefix distinguishes the character n-gram 'the' from the word."""
    return F.concat(F.lit(terms.prefix), term)
