"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word shingles.

Each shingle is labelled with its occurrence number within its text. A sketch selects the few labelled shingles with
the smallest hashes and lists them in text order. Two texts get the same sketch only if they contain those shingles
equally often and in the same order, which makes the sketch sensitive to edit similarity.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from postsignal.llm.alignment import is_within_edit_distance
from postsignal.llm.tasks import run_start_mask
from postsignal.llm.words import GOLDEN_GAMMA, mix64, hash_ngrams

HALF_WORD_BITS = np.uint64(32)
SELECTED_SENTINEL = np.iinfo(np.uint64).max


class Shingles(NamedTuple):
    """Shingle hashes for a batch of texts, in text order, with the offset of each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of_text(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def texts(self) -> np.ndarray:
        """Return the text index of each shingle."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def labelled(self) -> Shingles:
        """Hash each shingle with its occurrence number, making it unique within its text."""
        keys = self.hashes + mix64(self.texts())
        order = np.argsort(keys, kind="stable")
        rank = np.arange(len(order))
        occurrence = np.empty(len(order), np.uint64)
        occurrence[order] = rank - np.maximum.accumulate(
            rank * run_start_mask(keys[order])
        )
        return Shingles(mix64(self.hashes + occurrence * GOLDEN_GAMMA), self.offsets)


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Similarity is ``1 - edit_distance / max_length`` over two texts' sequences of ``shingle_words``-word shingles.
    Texts are compared if they match in any of ``n_sketches`` sketches of ``sketch_shingles`` shingles each. With the
    defaults, recall is over 99% at a similarity of exactly 0.8, and two pairs in a million are missed at 0.9.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    sketch_shingles: int = 3
    n_sketches: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.similarity <= 1
            or min(self.shingle_words, self.sketch_shingles, self.n_sketches) < 1
        ):
            raise ValueError(
                "The similarity must lie in (0, 1], and all sizes must be positive"
            )

    def shingles(self, words: np.ndarray, offsets: np.ndarray) -> Shingles:
        hashes, start_positions = hash_ngrams(words, offsets, self.shingle_words)
        return Shingles(hashes, np.searchsorted(start_positions, offsets))

    def sketches(self, shingles: Shingles) -> np.ndarray:
        """Return one row of sketch hashes for each text that has shingles."""
        starts = shingles.offsets[:-1][np.diff(shingles.offsets) > 0]
        labels = shingles.labelled().hashes << HALF_WORD_BITS
        position = np.arange(len(shingles.hashes), dtype=np.uint64)
        # Append a sentinel slot, which is selected when a text has no shingles left.
        hashes = np.append(shingles.hashes, np.uint64(0))
        ranks = np.full(len(labels) + 1, SELECTED_SENTINEL)
        multipliers = mix64(
            np.arange(self.n_sketches) + self.seed * self.n_sketches + 1
        ) | np.uint64(1)
        sketches = np.tile(multipliers, (len(starts), 1))
        for sketch, multiplier in zip(sketches.T, multipliers):
            ranks[:-1] = labels * multiplier + position
            selected_indices = np.empty((self.sketch_shingles, len(starts)), np.int64)
            for indices in selected_indices:
                indices[:] = np.minimum(
                    np.minimum.reduceat(ranks, starts).astype(np.uint32), len(labels)
                )
                ranks[indices] = SELECTED_SENTINEL
            for indices in np.sort(selected_indices, axis=0):
                sketch[:] = mix64(sketch + hashes[indices])
        return sketches.view(np.int64)

    def most_edits(self, n_shingles: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a match when the longer text has ``n_shingles`` shingles."""
        return np.floor((1 - self.similarity) * n_shingles + 1e-6).astype(np.int64)

    def are_similar(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Check two shingle sequences for similarity by banded alignment, short-circuiting if they overlap too little."""
        shorter, longer = sorted((first, second), key=len)
        max_edits = int(self.most_edits(len(longer)))
        sorted_shorter = np.sort(shorter)
        n_unmatched = np.count_nonzero(
            sorted_shorter.take(np.searchsorted(sorted_shorter, longer), mode="clip")
            != longer
        )
        return n_unmatched <= max_edits and is_within_edit_distance(
            longer, shorter, max_edits
        )
