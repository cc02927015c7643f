"""Text cleaning, tokenisation and feature extraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from postsignal.functions.arrays import bind_once
from postsignal.functions.ascii_counts import ascii_counts

# Unicode White_Space and the separators U+001C to U+001F. Java's \s matches only ASCII whitespace.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Any whitespace run except a single plain space, which is by far the most common case and needs no replacement.
IRREGULAR_WHITE_SPACE = rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))"

# Patterns for fenced code blocks, links, emoji and words of two or more characters.
CODE_BLOCK = r"(?s)```.*?```"
LINK = rf"https?://[^{WHITE_SPACE}]+"
EMOJI = r"[\x{1F300}-\x{1FAFF}]"
TOKEN = r"[\p{L}\p{N}_][\p{L}\p{N}_]+"

# A word of any length, including single characters such as "a" and "i".
ANY_WORD = r"[\p{L}\p{N}_]+"


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def lower_case(text: Column) -> Column:
    """Lowercase text using the root locale, regardless of the executors' locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def normalize_text(text: Column) -> Column:
    """Replace links with spaces, then collapse each whitespace run into one space. Nulls are preserved."""
    return F.regexp_replace(
        F.regexp_replace(text, LINK, " "), IRREGULAR_WHITE_SPACE, " "
    )


def clean_text(text: Column, lowercase: bool = True) -> Column:
    """Remove code blocks and links, and normalise whitespace and case. Null becomes an empty string.

    Not idempotent: lowercasing can turn ``HTTP://`` into a link that a second pass would remove.
    """
    cleaned = F.trim(
        normalize_text(F.regexp_replace(_null_to_empty(text), CODE_BLOCK, " "))
    )
    return lower_case(cleaned) if lowercase else cleaned


def tokens(
    text: Column, stop_words: Sequence[str] = (), pattern: str = TOKEN
) -> Column:
    """Extract tokens in order, excluding stop words."""
    matches = F.regexp_extract_all(_null_to_empty(text), F.lit(pattern), 0)
    return (
        F.filter(matches, lambda token: ~token.isin(*stop_words))
        if stop_words
        else matches
    )


def ngrams(words: Column, min_n: int, max_n: int) -> Column:
    """Return all space-joined n-grams of ``min_n`` to ``max_n`` words."""

    def build_ngrams(bound: Column, size: int) -> Column:
        if size == 1:
            return bound
        count = F.greatest(F.size(bound) - (size - 1), F.lit(0))
        grams = F.slice(bound, 1, count)
        for start in range(2, size + 1):
            grams = F.zip_with(
                grams,
                F.slice(bound, start, count),
                lambda a, b: F.concat(a, F.lit(" "), b),
            )
        return grams

    return bind_once(
        words,
        lambda bound: F.concat(
            *(build_ngrams(bound, n) for n in range(min_n, max_n + 1))
        ),
    )


def style_features(text: Column) -> dict[str, Column]:
    """Return text lengths, 0/1 flags for links, punctuation and emoji, and uppercase and digit ratios."""
    text = _null_to_empty(text)
    length = F.greatest(F.length(text), F.lit(1))
    counts = ascii_counts(text)
    has_unicode_space = counts.rest.rlike(f"[{WHITE_SPACE}]")
    return {
        "text_length_chars": F.length(text),
        "text_length_tokens": F.when(
            has_unicode_space, _count_matches(text, f"[^{WHITE_SPACE}]+")
        ).otherwise(counts.tokens),
        "contains_link": text.contains("http").cast("int"),
        "contains_question": text.contains("?").cast("int"),
        "contains_exclaim": text.contains("!").cast("int"),
        "emoji_flag": counts.rest.rlike(EMOJI).cast("int"),
        "caps_ratio": _count_matches(counts.rest, r"\p{Lu}") / length,
        "digit_ratio": _count_matches(counts.rest, r"\p{Nd}") / length,
    }


def reading_ease(cleaned_text: Column) -> dict[str, Column]:
    """Return the Flesch reading ease of cleaned text and its underlying counts, all 0 for empty text.

    Each run of vowels counts as one syllable, as does a word without vowels.
    """
    counts = ascii_counts(_null_to_empty(cleaned_text))
    n_words = counts.spaces + (cleaned_text != "").cast("int")
    n_sentences = F.greatest(counts.stop_runs, F.lit(1))
    n_syllables = counts.vowel_runs + n_words - counts.words_with_vowels
    score = (
        206.835
        - 1.015 * n_words / n_sentences
        - F.try_divide(84.6 * n_syllables, n_words)
    )
    return {
        "n_words": n_words,
        "n_sentences": n_sentences * F.least(n_words, F.lit(1)),
        "n_syllables": n_syllables,
        "readability": F.coalesce(score, F.lit(0.0)),
    }
