import math
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postsignal.llm.elias_fano import EliasFano
from postsignal.llm.language_model import (
    LanguageModel,
    NgramSettings,
    _ngram_windows,
    fit_and_score,
    fit_language_model,
)
from postsignal.llm.ngram_trie import NO_WORD, PROBABILITIES, quantise
from postsignal.llm.queries import language_model_scores
from postsignal.llm.queries_sql import UNIGRAM_SCORES
from postsignal.llm.varints import delta_decode, from_varints, delta_encode, to_varints
from postsignal.llm.vocabulary import BOUNDARY_ID, FIRST_WORD_ID, SHARD_TEXT_BYTES
from postsignal.session import session_defaults
from tests.compare import assert_same_rows
from tests.llm.made_up import documents, generate_words

numbers = st.lists(
    st.integers(0, 40) | st.integers(0, 5000) | st.integers(0, 2**50),
    min_size=1,
    max_size=300,
)


class ReferenceLanguageModel:
    """Dictionary-based reference n-gram model with interpolated absolute discounting."""

    def __init__(self, texts, order: int, rounded: bool = True):
        self.order = order
        self.discount = NgramSettings.discount
        self.rounded = rounded
        self.counts = Counter(
            suffix
            for text in texts
            for ngram in self.grams(text)
            for suffix in self.tails(ngram)
        )
        self.totals, self.n_next = Counter(), Counter(
            ngram[:-1] for ngram in self.counts
        )
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count

    def grams(self, text):
        tokens = [
            "start",
            *re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()),
            "end",
        ]
        return [
            tuple(tokens[max(end - self.order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def tails(self, ngram):
        return [ngram[-length:] for length in range(1, len(ngram) + 1)]

    def stored(self, value: float) -> float:
        return (
            PROBABILITIES[quantise(np.array(value))]
            if self.rounded and value
            else value
        )

    def probability(self, ngram) -> float:
        unigram, *suffixes = self.tails(ngram)
        probability = (self.counts[unigram] + 1) / (
            self.totals[()] + self.n_next[()] + 1
        )
        for suffix in suffixes:
            if total := self.totals[suffix[:-1]]:
                backoff = self.stored(self.discount * self.n_next[suffix[:-1]] / total)
                discounted = self.stored(
                    max(self.counts[suffix] - self.discount, 0) / total
                )
                probability = min(discounted + backoff * probability, 1)
        return probability

    def score(self, text) -> float:
        return sum(
            count * math.log10(self.probability(ngram))
            for ngram, count in Counter(self.grams(text)).items()
        )


def skewed_texts() -> list[str | None]:
    """Return a skewed corpus in which one bigram accounts for a third of the tokens."""
    word_lists = (
        generate_words(doc_id, 60, ["ka", "lo", "mi"]) for doc_id in range(40)
    )
    texts = [
        " ".join(f"{word} of the" if len(word) == 2 else word for word in words)
        for words in word_lists
    ]
    edge_cases = [None, "", " \t", "Of THE\x0bka\u00a0lo É é \x00 \x1c", "of"]
    return [*texts, *edge_cases, texts[0], texts[0], "unseen words of the"]


@settings(deadline=None)
@given(numbers, numbers)
def test_elias_fano_access_and_successor_match_numpy(values, targets):
    values, targets = np.sort(values), np.array([*targets, *values])
    encoded = EliasFano.of(values)
    assert encoded.at(np.arange(len(values))).tolist() == values.tolist()
    indices, is_equal = encoded.successor(targets)
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_bits_per_value_stay_near_log_of_mean_gap():
    values = np.sort(np.random.default_rng(0).integers(0, 100_000 * 1024, 100_000))
    assert (
        8 * sum(array.nbytes for array in EliasFano.of(values)) / len(values) < 10 + 4
    )


@given(numbers, st.integers(0, 300))
def test_varints_round_trip(values, split_index):
    offsets = np.array([0, min(split_index, len(values)), len(values)])
    assert [
        part.tolist() for part in from_varints(to_varints(np.array(values), offsets))
    ] == [values, offsets.tolist()]


@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(0, 3) | st.integers(0, 2**40)] * 3)).map(
            sorted
        ),
        max_size=5,
    )
)
def test_delta_encoding_round_trips_sorted_runs_with_bounded_deltas(runs):
    columns = np.array([row for run in runs for row in run], np.int64).reshape(-1, 3).T
    offsets = np.cumsum([0, *map(len, runs)])
    deltas = np.array(delta_encode(columns, offsets))
    assert ((deltas >= 0) & (deltas <= columns)).all()
    assert np.array_equal(delta_decode(deltas, offsets), columns)


def test_ngrams_starting_with_unknown_word_share_one_lookup_key():
    tokens = np.array(
        [
            *(token for i in range(100) for token in (NO_WORD, FIRST_WORD_ID + i)),
            BOUNDARY_ID,
        ]
    )
    assert {
        ngram for ngram in zip(*_ngram_windows(tokens, 3)) if ngram[0] == NO_WORD
    } == {(NO_WORD,) * 3}


def test_smoothed_probabilities_sum_to_one_within_quantisation_error():
    exact = ReferenceLanguageModel(skewed_texts(), 3, rounded=False)
    quantised = ReferenceLanguageModel(skewed_texts(), 3)
    unigrams = [*(ngram for ngram in exact.counts if len(ngram) == 1), (b"unknown",)]
    for context in [(b"of", b"the"), ("start",), (b"never", b"ka"), (b"ka", b"never")]:
        assert sum(
            exact.probability(context + unigram) for unigram in unigrams
        ) == pytest.approx(1)
        assert sum(
            quantised.probability(context + unigram) for unigram in unigrams
        ) == pytest.approx(1, abs=0.03)


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(2, 1 << 20), (3, 1 << 20), (3, 500), (5, 500)]
)
def test_scores_match_reference_model_regardless_of_sharding(spark, order, shard_bytes):
    texts = skewed_texts()
    with session_defaults(spark, {SHARD_TEXT_BYTES.setting: str(shard_bytes)}):
        docs = documents(spark, enumerate(texts))
        actual = fit_and_score(
            docs, F.col("doc_id") % 8 == 7, NgramSettings(order)
        ).collect()
    reference = ReferenceLanguageModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 8 != 7], order
    )
    assert [row.score for row in sorted(actual)] == pytest.approx(
        list(map(reference.score, texts))
    )


def test_saved_model_scores_edge_case_rows(spark, tmp_path):
    model = fit_language_model(
        documents(spark, enumerate(skewed_texts())), NgramSettings(folder=str(tmp_path))
    )
    assert len(model.hot.hashes) >= 3
    model.save(spark, str(tmp_path / "model.json"))
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(generate_words(0, 100_000, ["ka", "zu"]))),
        (None, "of the"),
        (4, "ka"),
        (4, "ka"),
    ]
    with session_defaults(spark, {SHARD_TEXT_BYTES.setting: "20000"}):
        actual = LanguageModel.load(spark, str(tmp_path / "model.json")).score(
            documents(spark, rows)
        )
    reference = ReferenceLanguageModel(skewed_texts(), 3)
    expected = [(doc_id, True, reference.score(text)) for doc_id, text in rows]
    assert_same_rows(actual.select("doc_id", "held_out", "score"), expected)
    assert not any(
        array.flags.owndata or array.flags.writeable
        for array in model.tries.open(0).values()
    )


def test_corpus_counts_match_sql_and_model_beats_unigram_on_held_out_texts(
    spark, data_dir
):
    actual = language_model_scores(spark, data_dir).collect()
    with duckdb.connect() as connection:
        docs = connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        held_out = [
            doc_id
            for (doc_id,) in docs.select("doc_id").fetchall()
            if zlib.crc32(b"%d" % doc_id) % 7 == 2
        ]
        connection.register("held_out_ids", pa.table({"doc_id": held_out}))
        assert_same_rows(
            [row[:6] for row in actual], connection.sql(UNIGRAM_SCORES).fetchall()
        )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_empty_training_set(spark):
    docs = documents(spark, [(1, "two words")])
    assert fit_and_score(docs, F.lit(None).cast("boolean")).collect() == [
        (1, True, 3, 0, 0, 0, 0, 1)
    ]
    assert fit_and_score(docs.limit(0), F.lit(False)).collect() == []
