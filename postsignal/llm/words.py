"""Tokenize a batch of texts into flat arrays of characters, words and word n-grams."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from postsignal.llm.tasks import lengths_to_offsets

# Kana and Han are written without spaces, so each character is treated as a word.
UNSPACED_SCRIPTS = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 well-distributed bits with the SplitMix64 finalizer. Distinct inputs never collide."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


class Alphabet(NamedTuple):
    """Lookup tables by code point. ``folded`` is the lowercase form of a letter, mark or digit, and 0 otherwise."""

    is_letter: np.ndarray
    is_upper: np.ndarray
    is_digit: np.ndarray
    is_space: np.ndarray
    joins_neighbours: np.ndarray
    folded: np.ndarray


@cache
def alphabet() -> Alphabet:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    is_letter = np.strings.isalpha(characters)
    is_upper = np.strings.isupper(characters)
    is_word_char = np.strings.isalnum(characters)
    is_digit = is_word_char & ~is_letter
    # Skip Unicode planes 2 and up: they hold ideographs and private-use characters, but no script-specific marks.
    is_word_char[
        [code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"]
    ] = True
    folded = code_points.copy()
    folded[is_upper] = [ord(character.lower()[0]) for character in characters[is_upper]]
    joins_neighbours = is_word_char.copy()
    for first, last in UNSPACED_SCRIPTS:
        joins_neighbours[first : last + 1] = False
    return Alphabet(
        is_letter,
        is_upper,
        is_digit,
        np.strings.isspace(characters),
        joins_neighbours,
        folded * is_word_char,
    )


class Characters(NamedTuple):
    """Concatenated code points and per-text offsets for a batch of texts, each with a newline appended."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Characters:
        """Decode texts, treating nulls as empty strings and invalid UTF-8 as replacement characters."""
        lines = [
            (text or b"").decode(errors="replace") + "\n"
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return cls(
            np.frombuffer("".join(lines).encode("utf-32-le"), "<u4"),
            lengths_to_offsets(list(map(len, lines))),
        )


def hash_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each run of values from one start offset to the next. Trailing zeros do not affect a run's hash."""
    weighted = np.full(len(values), GOLDEN_GAMMA)
    np.multiply.accumulate(weighted, out=weighted)
    weighted *= values
    sums = np.add.reduceat(weighted, starts)
    weighted.fill(GOLDEN_GAMMA_INVERSE)
    return mix64(sums * np.multiply.accumulate(weighted, out=weighted)[starts])


class Words(NamedTuple):
    """Case-insensitive hashes of runs of letters, marks and digits. ``starts`` and ``ends`` index the code points."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, characters: Characters) -> Words:
        folded = alphabet().folded.take(characters.codes)
        can_join = alphabet().joins_neighbours.take(characters.codes)
        is_boundary = np.concatenate([[True], ~(can_join[:-1] & can_join[1:]), [True]])
        is_word_char = folded != 0
        starts = np.flatnonzero(is_word_char & is_boundary[:-1])
        ends = np.flatnonzero(is_word_char & is_boundary[1:]) + 1
        return cls(
            hash_runs(folded, starts),
            np.searchsorted(starts, characters.offsets),
            starts,
            ends,
        )


def hash_ngrams(
    words: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every word n-gram in each text.

    A text with fewer than ``n`` words produces a single hash of all its words. A text with no words produces none.
    """
    lengths = np.diff(offsets)
    remaining = np.repeat(offsets[1:], lengths) - np.arange(len(words))
    hashes = words.astype(np.uint64)
    for step in range(1, n):
        hashes *= GOLDEN_GAMMA
        hashes[:-step] += words[step:] * (remaining[:-step] > step)
    is_start = remaining >= n
    is_start[offsets[:-1][lengths > 0]] = True
    start_indices = np.flatnonzero(is_start)
    return mix64(hashes[start_indices]), start_indices
