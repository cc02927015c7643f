"""An n-gram trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

Level k stores the n-grams of k + 1 words, sorted by context and then by last word. ``pointers`` holds the start offset
of each context's children. Each child's word id is added to the last value stored before that range, which keeps the
whole level monotonic. A lookup adds the same base value to the word id and runs a successor query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from postsignal.llm.elias_fano import EliasFano
from postsignal.llm.tasks import lengths_to_offsets, run_start_mask

# Sentinel id that terminates an n-gram early and also represents out-of-vocabulary words.
NO_WORD = 0

# Probabilities are quantised to one byte as sqrt(-log10(p)), in steps of 1/64. The last code represents zero.
CODES_PER_UNIT, ZERO_CODE, ONE_CODE = 64, 255, 0
PROBABILITIES = np.append(10 ** -np.square(np.arange(ZERO_CODE) / CODES_PER_UNIT), 0.0)


def quantise(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(
        CODES_PER_UNIT * np.sqrt(-np.log10(probabilities.clip(PROBABILITIES[-2], 1)))
    ).astype(np.uint8)


def extend(
    prefixes: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (prefix id, word) pairs as two arrays, and each input row's index into them."""
    base = int(words.max(initial=0)) + 1
    pairs, inverse = np.unique(prefixes * base + words, return_inverse=True)
    return *np.divmod(pairs, base), inverse


class Level(NamedTuple):
    """A trie level with quantised ``probabilities`` per n-gram and ``backoffs`` per context, both empty at level 0."""

    pointers: EliasFano
    words: EliasFano
    probabilities: np.ndarray
    backoffs: np.ndarray

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the node index for each pair of parent node and word, or -1 if it is not found."""
        is_run_start = run_start_mask(contexts)
        run_contexts = contexts[is_run_start]
        run_ids = np.cumsum(is_run_start) - 1
        bases = self.words.at(self.pointers.at(run_contexts))
        ends = self.pointers.at(run_contexts + 1)
        # The stored words follow a leading 0, so node i has index i + 1.
        index, is_equal = self.words.successor(bases[run_ids] + words)
        return np.where(is_equal & (index <= ends[run_ids]), index - 1, -1)


class NgramTrie(NamedTuple):
    levels: list[Level]

    @classmethod
    def build(
        cls,
        ngrams: Sequence[np.ndarray],
        counts: np.ndarray,
        discount: float,
        context_totals: Callable[
            [list[np.ndarray], np.ndarray, np.ndarray], np.ndarray
        ],
    ) -> NgramTrie:
        """Build a trie from n-gram counts, smoothed by interpolated absolute discounting.

        ``ngrams`` has one column of word ids per position. ``discount`` is subtracted from each count, and the freed
        probability mass becomes the context's backoff weight. ``context_totals`` receives each level's contexts, their
        local counts and their numbers of distinct next words, and returns their corpus-wide counts.
        """
        rows = np.arange(len(counts))
        nodes = np.zeros(len(counts), np.int64)
        n_contexts = 1
        levels = []
        context_words: list[np.ndarray] = []
        for column in ngrams:
            is_word = column[rows] != NO_WORD
            rows = rows[is_word]
            contexts, words, nodes = extend(nodes[is_word], column[rows])
            node_counts = np.bincount(nodes, counts[rows])
            n_children = np.bincount(contexts, minlength=n_contexts)
            probabilities = backoffs = np.zeros(0)
            if levels:
                totals = context_totals(
                    context_words,
                    np.bincount(contexts, node_counts, n_contexts),
                    n_children,
                )
                probabilities = (node_counts - discount) / totals[contexts]
                backoffs = np.where(
                    n_children > 0, discount * n_children / np.maximum(totals, 1), 1
                )
            deltas = np.where(
                run_start_mask(contexts), words, np.diff(words, prepend=0)
            )
            encoded = EliasFano.of(lengths_to_offsets(n_children)), EliasFano.of(
                lengths_to_offsets(deltas)
            )
            levels.append(Level(*encoded, quantise(probabilities), quantise(backoffs)))
            context_words, n_contexts = [
                *(prefix_column[contexts] for prefix_column in context_words),
                words,
            ], len(words)
        return cls(levels)

    def look_up(
        self, ngrams: Sequence[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-grams' quantised next-word probabilities and backoff weights for each context length from 1."""
        n_rows = len(ngrams[0])
        rows = np.arange(n_rows)
        nodes = np.zeros(n_rows, np.int64)
        for depth, (level, column) in enumerate(zip(self.levels, ngrams)):
            context_rows = rows
            context_nodes = nodes
            is_word = column[rows] != NO_WORD
            contexts, words, inverse = extend(nodes[is_word], column[rows[is_word]])
            children = level.find(contexts, words)[inverse]
            rows = rows[is_word][children >= 0]
            nodes = children[children >= 0]
            if depth:
                probabilities = np.full(n_rows, ZERO_CODE, np.uint8)
                backoffs = np.full(n_rows, ONE_CODE, np.uint8)
                probabilities[rows], backoffs[context_rows] = (
                    level.probabilities[nodes],
                    level.backoffs[context_nodes],
                )
                yield probabilities, backoffs

    def as_arrays(self) -> dict[str, np.ndarray]:
        arrays = {}
        for depth, level in enumerate(self.levels):
            for name in ("pointers", "words"):
                arrays |= {
                    f"{depth}.{name}.{field}": array
                    for field, array in getattr(level, name)._asdict().items()
                }
            arrays |= {
                f"{depth}.probabilities": level.probabilities,
                f"{depth}.backoffs": level.backoffs,
            }
        return arrays

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray], order: int) -> NgramTrie:
        def load_level(depth: int) -> Level:
            encoded = (
                EliasFano(
                    *(arrays[f"{depth}.{name}.{field}"] for field in EliasFano._fields)
                )
                for name in ("pointers", "words")
            )
            return Level(
                *encoded, arrays[f"{depth}.probabilities"], arrays[f"{depth}.backoffs"]
            )

        return cls([load_level(depth) for depth in range(order)])
