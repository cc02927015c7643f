"""Tests for column expressions against plain Python reference implementations."""

import re
from collections import Counter
from fractions import Fraction
from itertools import product
from math import ceil
from statistics import NormalDist

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postsignal.functions import numbers, text
from postsignal.operators.meta_features import with_row_features
from postsignal.operators.terms import CharTerms, WordTerms

TEXT_FRAGMENTS = [
    "```",
    "`",
    "http://",
    "https://",
    "HTTP://",
    "Ab",
    "É",
    "ΟΣ",
    "😂",
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "\u200b",
]
texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
    min_size=30,
    max_size=60,
)


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


@settings(max_examples=10, deadline=None, database=None)
@given(texts)
def test_cleaning_follows_unicode_rules(spark, bodies):
    def clean_in_python(body):
        return " ".join(
            re.sub(r"https?://\S+", " ", re.sub(r"(?s)```.*?```", " ", body)).split()
        ).lower()

    assert evaluate(spark, text.clean_text, bodies) == [
        clean_in_python(body) for body in bodies
    ]


def test_byte_level_counts_match_regex_counts(spark):
    # Synthetic test data, including deliberately invalid UTF-8.
    fragments = [
        *map(str.encode, ["", *"aybZ7.! \t\x1f\x85\u2003É٣😂"]),
        b"\xc3",
        b"\x89",
    ]
    bodies = [
        None,
        *map(b"".join, product(fragments, repeat=3)),
        *(b"a%ca" % byte for byte in range(128)),
        b"",
    ]
    body = F.col("value").cast("string")
    body_or_empty = F.coalesce(F.col("value").cast("string"), F.lit(""))

    def count_matches(pattern, column=body):
        return F.regexp_count(column, F.lit(pattern))

    n_words = F.size(F.split(body, " ")) - (body == "").cast("int")
    length = F.greatest(F.length(body_or_empty), F.lit(1))
    expected = {
        "text_length_tokens": count_matches(f"[^{text.WHITE_SPACE}]+", body_or_empty),
        "emoji_flag": body_or_empty.rlike(text.EMOJI).cast("int"),
        "caps_ratio": count_matches(r"\p{Lu}", body_or_empty) / length,
        "digit_ratio": count_matches(r"\p{Nd}", body_or_empty) / length,
        "n_words": n_words,
        "n_sentences": F.greatest(count_matches("[.!?]+"), F.lit(1))
        * F.least(n_words, F.lit(1)),
        "n_syllables": count_matches("[aeiouy]+")
        + n_words
        - count_matches("[aeiouy][^ ]*"),
    }
    actual = text.style_features(body) | text.reading_ease(body)
    for values in (bodies, [b"", None]):
        df = spark.createDataFrame(pa.table({"value": values}))
        assert (
            df.select(*map(actual.get, expected)).collect()
            == df.select(*expected.values()).collect()
        )


def test_row_features_clean_and_count_text_only_once(spark, capsys):
    posts = spark.range(3).select(
        F.col("id").alias("created_utc"), F.col("id").cast("string").alias("body")
    )
    with_row_features(
        posts.withColumn("body", text.clean_text(F.col("body")))
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("count_ascii(") == plan.count(text.CODE_BLOCK) == 1
    assert "aeiouy" not in plan


@settings(deadline=None, database=None)
@given(st.lists(st.text(max_size=9), min_size=1), st.integers(1, 3), st.integers(0, 3))
def test_char_ngrams_match_substrings_of_each_text(bodies, min_n, n_span):
    sizes = range(min_n, min_n + n_span + 1)
    actual = CharTerms((sizes[0], sizes[-1])).find(
        pa.array(["sliced off", *bodies])[1:]
    )
    expected = [
        (row, body[i : i + n])
        for row, body in enumerate(bodies)
        for n in sizes
        for i in range(len(body) - n + 1)
    ]
    assert Counter(
        zip(actual.row, actual.names.take(actual.term).to_pylist())
    ) == Counter(expected)


def test_word_ngrams_skip_punctuation_and_stop_words(spark):
    rows = [("a", "kelp, the x reef's kelp"), ("b", "the"), ("c", None)]
    posts = spark.createDataFrame(rows, "id string, body string")
    counts = {
        row.term: row.occurrences
        for row in WordTerms(("the",), (1, 3)).counts(posts).collect()
    }
    assert counts == {
        "kelp": 2,
        "reef": 1,
        "kelp reef": 1,
        "reef kelp": 1,
        "kelp reef kelp": 1,
    }


def test_normal_quantile_is_accurate_in_extreme_tails(spark):
    levels = [1e-300, 1e-13, 1e-6, 0.01, 0.074, 0.076, 0.3, 0.5, 0.9, 0.99, 1 - 1e-12]
    expected = [NormalDist().inv_cdf(level) for level in levels]
    assert evaluate(spark, numbers.normal_quantile, levels) == pytest.approx(
        expected, rel=1e-13
    )


@pytest.mark.parametrize("share", [Fraction(1, 5), Fraction(str(1 / 3))])
def test_ceil_fraction_is_exact_for_large_counts(spark, share):
    counts = [0, 1, 5, 6, 15, 10**15 + 1]
    assert evaluate(spark, lambda n: numbers.ceil_fraction(n, share), counts) == [
        ceil(n * share) for n in counts
    ]
