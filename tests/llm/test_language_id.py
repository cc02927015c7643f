import zlib

import numpy as np
import pyarrow as pa
import pytest

from postsignal.llm.language_id import (
    build_codewords,
    drop_unidentified,
    fit_language_identifier,
    identify_languages,
)
from postsignal.llm.queries import document_languages
from postsignal.llm.tables import read_corpus_table
from tests.llm.made_up import documents, generate_words, table

SCHEMA = "doc_id bigint, text string, lang string"


def generate_language_text(language: int, seed: object, n_words: int = 40) -> str:
    """Generate text in a synthetic language that shares half of its syllables with the next language."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprжλ" for vowel in "aeiouя"
    ]
    return " ".join(
        generate_words(
            (language, seed), n_words, syllables[5 * language : 5 * language + 10]
        )
    )


def fit_test_identifier(spark, n_languages: int):
    rows = [
        (
            doc,
            generate_language_text(doc % n_languages, doc),
            f"l{doc % n_languages:02d}",
        )
        for doc in range(20 * n_languages)
    ]
    return fit_language_identifier(
        table(spark, [*rows, (None, "ignored", None), (0, None, "l99")], SCHEMA)
    )


@pytest.fixture(scope="module")
def twelve_languages(spark):
    return fit_test_identifier(spark, 12)


@pytest.mark.parametrize(
    ("n_languages", "least_distance"), [(2, 1), (4, 4), (6, 16), (12, 15), (100, 18)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    n_languages, least_distance
):
    codewords = build_codewords(n_languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ].min() >= least_distance
    assert (np.ptp(codewords, axis=0) == 2).all()


def test_decoding_minimizes_weighted_loss_and_corrects_bit_errors(twelve_languages):
    model = twelve_languages
    rng = np.random.default_rng(0)
    margins = rng.normal(size=(50, model.code.shape[1]))
    losses = (model.trust * np.log1p(np.exp(-margins[:, None] * model.code))).sum(
        axis=2
    )
    assert (model.decode(margins).argmax(axis=1) == losses.argmin(axis=1)).all()
    bit_flips = rng.permuted(
        np.where(np.arange(model.code.shape[1]) < 5, -1, np.ones((12, 1))), axis=1
    )
    assert model.decode(3 * model.code * bit_flips).argmax(axis=1).tolist() == list(
        range(12)
    )


def test_classifies_unseen_texts_in_related_languages(twelve_languages):
    predictions = twelve_languages.predict(
        pa.array([generate_language_text(doc % 12, f"new{doc}") for doc in range(120)])
    )
    assert predictions.field("lang_pred").to_pylist() == [
        f"l{doc % 12:02d}" for doc in range(120)
    ]
    assert all(predictions.field("accepted").to_pylist())


def test_flags_mixed_language_text_as_ambiguous(twelve_languages):
    mixed_texts = [
        f"{generate_language_text(2, 0, 400 - n_words)} {generate_language_text(9, 0, n_words)}"
        for n_words in range(401)
    ]
    predictions = twelve_languages.predict(pa.array(mixed_texts)).to_pylist()
    ambiguous_indices = [
        index
        for index, row in enumerate(predictions)
        if row["ambiguous"] and not row["accepted"]
    ]
    assert (
        ambiguous_indices
        and 100 < min(ambiguous_indices)
        and max(ambiguous_indices) < 300
    )
    assert (predictions[0]["lang_pred"], predictions[-1]["lang_pred"]) == ("l02", "l09")


def test_held_out_accuracy_on_the_corpus(spark, data_dir):
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = document_languages(spark, data_dir).join(docs_df, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_edge_case_rows(spark, twelve_languages):
    long_mixed_text = f"{generate_language_text(1, 0, 20_000)} {generate_language_text(7, 0, 200_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! \u0301"),
        (4, long_mixed_text),
        *[(None, generate_language_text(3, 0).upper())] * 2,
    ]
    docs_df = documents(spark, rows)
    predictions = identify_languages(docs_df, twelve_languages).collect()
    assert [row[1:] for row in predictions[:3]] == [("und", 0, None, False, False)] * 3
    assert [row.lang_pred for row in predictions[3:]] == ["l07", "l03", "l03"]
    identified_df = drop_unidentified(docs_df, twelve_languages)
    assert identified_df.columns == docs_df.columns and [
        row.doc_id for row in identified_df.collect()
    ] == [4, None, None]
    assert identify_languages(docs_df.limit(0), twelve_languages).collect() == []


@pytest.mark.parametrize(
    ("n_languages", "expected"), [(0, ("und", 0, None)), (1, ("l00", 1, None))]
)
def test_fewer_than_two_languages(spark, n_languages, expected):
    (prediction,) = identify_languages(
        documents(spark, [(1, "words")]), fit_test_identifier(spark, n_languages)
    ).collect()
    assert prediction[1:4] == expected and prediction.accepted


def test_ties_resolve_to_first_language(spark):
    model = fit_language_identifier(
        table(spark, [(1, "same", "b"), (2, "same", "a")], SCHEMA)
    )
    assert identify_languages(documents(spark, [(1, "same")]), model).collect() == [
        (1, "a", 0.5, "b", True, False)
    ]
