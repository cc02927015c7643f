"""A compact TF-IDF matrix of training posts, optimised for caching and matrix-vector products.

Each weight is term count * IDF / post norm. The IDF is constant within a column and cancels out under max-abs
scaling, so only term occurrences and one norm per post need to be stored. Every occurrence of "otter" also
implies its prefixes "otte" and "ott", so only the longest term starting at each text position is stored.
The resulting encoding is lossless and takes a fifth of the space of a sparse matrix.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from postsignal.models.searches import Moments
from postsignal.operators.terms import Terms, TermTable, count_pairs, pair_keys
from postsignal.operators.tfidf import row_norms


class TextBlock(NamedTuple):
    """An encoded batch of posts. ``lengths`` and ``norms`` have one row per vocabulary, ``labels`` one per label.

    ``terms`` holds the stored occurrences, flattened in the order of ``lengths``, which gives their count per post.
    """

    terms: np.ndarray
    lengths: np.ndarray
    norms: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(
        cls,
        batch: pa.RecordBatch,
        labels: Sequence[str],
        kinds: list[Terms],
        tables: list[TermTable],
        prefixes: TermPrefixes,
    ) -> TextBlock:
        stored_terms = []
        lengths = []
        norms = []
        offset = 0
        for terms, vocabulary in zip(kinds, tables):
            row, term, counts = (
                terms.find(batch[terms.block]).among(vocabulary).per_row()
            )
            norms.append(
                row_norms(
                    row,
                    counts * vocabulary.table["idf"].to_numpy()[term],
                    batch.num_rows,
                )
            )
            counts = prefixes.count_as_longest(row, term + offset, counts)
            stored_terms.append(np.repeat(term + offset, counts).astype(np.int32))
            lengths.append(np.bincount(row, counts, batch.num_rows).astype(np.int32))
            offset += len(vocabulary.table)
        label_values = np.array(
            [batch[label].to_numpy() for label in labels], np.float64
        )
        return cls(
            np.concatenate(stored_terms),
            np.array(lengths),
            np.array(norms),
            label_values,
        )


class TermPrefixes:
    """Maps each term to its longest proper prefix term, or -1. Term indices are global across vocabularies."""

    def __init__(self, prefix_ids: np.ndarray):
        self.of_term = prefix_ids.astype(np.int32)
        # Terms grouped by depth in the prefix tree (1, 2, ...), each paired with its parent prefix.
        self._generations: list[tuple[np.ndarray, np.ndarray]] = []
        at_depth = prefix_ids < 0
        while (at_depth := (prefix_ids >= 0) & at_depth[prefix_ids]).any():
            self._generations.append(
                (np.flatnonzero(at_depth).astype(np.int32), self.of_term[at_depth])
            )

    @classmethod
    def find(cls, kinds: list[Terms], tables: list[TermTable]) -> TermPrefixes:
        parts, offset = [], 0
        for terms, vocabulary in zip(kinds, tables):
            prefix_ids = terms.stems(vocabulary.table["term"])
            parts.append(np.where(prefix_ids < 0, -1, prefix_ids + offset))
            offset += len(vocabulary.table)
        return cls(np.concatenate(parts))

    def count_as_longest(
        self, row: np.ndarray, term: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Count occurrences that are not a prefix of a longer term. The (row, term) pairs must be ascending."""
        has_prefix = self.of_term[term] >= 0
        positions = np.searchsorted(
            pair_keys(row, term),
            pair_keys(row[has_prefix], self.of_term[term[has_prefix]]),
        )
        return counts - np.bincount(positions, counts[has_prefix], len(counts)).astype(
            counts.dtype
        )

    def unfold(
        self, row: np.ndarray, term: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (row, term) pairs to also include a pair for every prefix of each term."""
        rows, terms = [row], [term]
        while (has_prefix := self.of_term[terms[-1]] >= 0).any():
            rows.append(rows[-1][has_prefix])
            terms.append(self.of_term[terms[-1][has_prefix]])
        return np.concatenate(rows), np.concatenate(terms)

    def to_stored(self, vector: np.ndarray) -> np.ndarray:
        """Return each term's weight per stored occurrence: its own value plus those of all its prefixes."""
        weights = vector.copy()
        for terms, prefixes in self._generations:
            weights[terms] += weights.take(prefixes)
        return weights

    def from_stored(self, vector: np.ndarray) -> np.ndarray:
        """Apply the transpose of ``to_stored``."""
        sums = vector.copy()
        for terms, prefixes in reversed(self._generations):
            np.add.at(sums, prefixes, sums.take(terms))
        return sums


def sum_moments(
    blocks: Iterable[TextBlock], prefixes: TermPrefixes, n_labels: int
) -> Moments:
    n, (max_abs, sums, squares) = 0, np.zeros((3, len(prefixes.of_term)))
    (label_sums, label_squares), label_products = np.zeros((2, n_labels)), np.zeros(
        (n_labels, len(sums))
    )
    for block in blocks:
        cells = np.repeat(np.arange(block.lengths.size), block.lengths.ravel())
        cell, term, counts = count_pairs(*prefixes.unfold(cells, block.terms))
        values = counts / block.norms.ravel()[cell]
        row = cell % block.labels.shape[1]
        n += block.labels.shape[1]
        np.maximum.at(max_abs, term, values)
        np.add.at(sums, term, values)
        np.add.at(squares, term, values * values)
        label_sums += block.labels.sum(axis=1)
        label_squares += np.square(block.labels).sum(axis=1)
        for products, label in zip(label_products, block.labels):
            np.add.at(products, term, values * label[row])
    return Moments(n, max_abs, sums, squares, label_sums, label_squares, label_products)


def sum_gram_products(blocks: Iterable[TextBlock], vectors: np.ndarray) -> np.ndarray:
    """Compute ``S.T @ S @ vector`` for each row of ``vectors``, where S is the stored counts divided by the norms."""
    products = np.zeros(vectors.shape)
    for block in blocks:
        non_empty = block.lengths > 0
        terms = block.terms.astype(np.intp)
        lengths = block.lengths[non_empty]
        sums = np.zeros(non_empty.shape)
        for vector, product in zip(vectors, products):
            sums[non_empty] = np.add.reduceat(
                vector.take(terms), lengths.cumsum() - lengths
            )
            outputs = (sums / block.norms).sum(axis=0)
            np.add.at(
                product, terms, np.repeat((outputs / block.norms)[non_empty], lengths)
            )
    return products
