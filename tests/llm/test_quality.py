import zlib

import numpy as np
import pyarrow as pa
import pytest

from postsignal.llm.quality import (
    MIN_VARIANCE,
    STATISTICS,
    compute_document_statistics,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from postsignal.llm.queries import document_quality
from postsignal.llm.tables import read_corpus_table
from tests.llm.made_up import documents, generate_words, table

LABELS_SCHEMA = "doc_id bigint, quality int"


def labelled_texts() -> list[tuple[str, int]]:
    # Negative examples are deliberately corrupted, some only slightly.
    positives = [" ".join(generate_words(i, 20 + i)) + "." for i in range(60)]
    negatives = [
        text.replace(" ", "### ", i // 4).replace("ka", "KA", i % 4)
        for i, text in enumerate(positives[:30])
    ]
    return [(text, 1) for text in positives] + [(text, 0) for text in negatives]


def test_document_statistics_for_short_text():
    values = compute_document_statistics(
        pa.array([None, "Go go GO, 42 walruses!\n#", "other"])
    )[1]
    actual = dict(zip(STATISTICS, [*np.expm1(values[:3]), *np.sin(values[3:]) ** 2]))
    per_character = {
        "upper": 3 + 1.2,
        "digit": 2,
        "punctuation": 1 + 1.8,
        "exclamation": 1,
        "symbol": 1,
    }
    per_word = {"log_word_length": 16 + 50, "short": 4 + 4, "seen_before": 2 + 3}
    per_word |= {"same_as_last": 2, "most_frequent": 2 + 0.5}
    assert actual == pytest.approx(
        {"log_words": 5, "log_line_words": 7.5}
        | {name: count / (25 + 60) for name, count in per_character.items()}
        | {name: count / (5 + 10) for name, count in per_word.items()}
    )


def test_scores_match_reference_regularised_discriminant_analysis(spark):
    texts, labels = zip(*labelled_texts())
    docs = documents(spark, enumerate(texts))
    model = fit_quality_model(
        docs,
        table(spark, list(enumerate(labels)), LABELS_SCHEMA),
        pooling=0.2,
        shrinkage=0.3,
    )

    features = compute_document_statistics(pa.array(texts))
    class_samples = [features[np.array(labels) == label] for label in (0, 1)]
    pooled = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in class_samples
    ) / len(features)
    densities = []
    for samples in class_samples:
        blended = 0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled
        covariance = 0.7 * blended + np.diag(0.3 * np.diag(pooled) + MIN_VARIANCE)
        deviations = features - samples.mean(axis=0)
        sq_mahalanobis = (deviations * np.linalg.solve(covariance, deviations.T).T).sum(
            axis=1
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-sq_mahalanobis / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    expected = densities[1] / sum(densities)
    actual = sorted(score_quality(docs, model).collect())
    assert [row.score for row in actual] == pytest.approx(expected, abs=1e-8)
    assert [row.predicted for row in actual] == (expected >= 0.3).tolist()


def test_held_out_accuracy_on_the_corpus(spark, data_dir):
    rows = (
        document_quality(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > 0.9
        )


def test_scores_and_filters_edge_case_rows(spark):
    texts, labels = zip(*labelled_texts())
    label_rows = [*enumerate(labels), (0, 1), (None, 0), (1, None), (2, 7), (999, 0)]
    model = fit_quality_model(
        documents(spark, [*enumerate(texts), (None, "x")]),
        table(spark, label_rows, LABELS_SCHEMA),
    )
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "?!"),
            (4, generate_words(0, 300_000)),
            *[(None, texts[20])] * 2,
        ],
    )
    actual = score_quality(docs, model).collect()
    assert [row.score for row in actual[:3]] == [0, 0, 0] and 0 <= actual[3].score <= 1
    assert actual[4] == actual[5] and actual[4].predicted == 1
    filtered = drop_low_quality(docs, model)
    assert filtered.columns == docs.columns
    assert [row.doc_id for row in filtered.collect()] == [
        row.doc_id for row in actual if row.predicted
    ]
    assert score_quality(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1 / 2), ([(1, 1)], 2 / 3), ([(1, 0), (2, 0)], 1 / 4)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, labels, score
):
    docs = documents(spark, [(1, "some words"), (2, "OTHER WORDS")])
    model = fit_quality_model(docs, table(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 2
    )
