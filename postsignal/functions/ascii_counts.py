"""Vectorised counts of ASCII characters and character runs over the raw bytes of a batch of strings.

``regexp_count`` decodes its input on every call and allocates a string per match, which is slow for frequent matches
such as words or vowels. In UTF-8, multi-byte characters contain no ASCII bytes, so counting bytes is equivalent.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTS = ("spaces", "tokens", "stop_runs", "vowel_runs", "words_with_vowels")


def ascii_counts(text: Column) -> Column:
    """Return a struct of ``COUNTS`` for non-null text. Spark evaluates it once, however many fields are read.

    Tokens are delimited by any ASCII whitespace and words by plain spaces; stops are ``.!?``. The last field, ``rest``,
    keeps only uppercase letters, digits and non-ASCII characters, for patterns that need Unicode-aware matching.
    """

    @F.arrow_udf(", ".join(f"{name} int" for name in COUNTS) + ", rest string")
    def count_ascii(texts: pa.Array) -> pa.Array:
        large_texts = texts.cast(pa.large_string())
        _, offsets_buf, data_buf = large_texts.buffers()
        offsets = np.frombuffer(
            offsets_buf, np.int64, large_texts.offset + len(large_texts) + 1
        )[large_texts.offset :]
        data, offsets = (
            np.frombuffer(data_buf, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )
        is_text_start = np.zeros(len(data), bool)
        is_text_start[offsets[offsets < len(data)]] = True

        def match_chars(characters: bytes) -> np.ndarray:
            return reduce(
                np.logical_or, (data == character for character in characters)
            )

        def match_ranges(*ranges: bytes) -> np.ndarray:
            return reduce(
                np.logical_or, ((data >= low) & (data <= high) for low, high in ranges)
            )

        def is_run_start(
            mask: np.ndarray, is_first: np.ndarray = is_text_start
        ) -> np.ndarray:
            return mask & (is_first | ~np.roll(mask, 1))

        spaces = match_chars(b" ")
        vowel_starts = is_run_start(match_chars(b"aeiouy"))
        masks = (
            spaces,
            is_run_start(~match_ranges(b"\t\r", b"\x1c ")),
            is_run_start(match_chars(b".!?")),
            vowel_starts,
        )
        # Keep only vowel run starts and word boundaries, so each word's vowels collapse into a single run.
        selected = np.flatnonzero(vowel_starts | spaces | is_text_start)
        positions = (
            *map(np.flatnonzero, masks),
            selected[is_run_start(vowel_starts[selected], is_text_start[selected])],
        )
        counts = [
            np.diff(np.searchsorted(indices, offsets)).astype(np.int32)
            for indices in positions
        ]
        rest_indices = np.flatnonzero(match_ranges(b"AZ", b"09", b"\x80\xff"))
        buffers = pa.py_buffer(np.searchsorted(rest_indices, offsets)), pa.py_buffer(
            data[rest_indices]
        )
        rest = pa.LargeStringArray.from_buffers(len(texts), *buffers).cast(texts.type)
        return pa.StructArray.from_arrays([*counts, rest], [*COUNTS, "rest"])

    return count_ascii(F.make_valid_utf8(text))
