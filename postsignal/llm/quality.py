"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) of document statistics."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.llm.scratch import materialize
from postsignal.llm.tasks import (
    matrix_to_list_array,
    apply_text_udf,
    run_start_mask,
    reduce_runs,
    select_text_columns,
)
from postsignal.llm.words import Characters, Words, alphabet
from postsignal.operators.batches import Batches, map_batches

# Approximate per-character and per-word rates in typical prose. They act as smoothing priors with the weight of a
# few words, so that very short texts do not produce extreme rates.
PRIOR_CHARACTER_RATES = {
    "upper": 0.02,
    "digit": 0.0,
    "punctuation": 0.03,
    "exclamation": 0.0,
    "symbol": 0.0,
}
PRIOR_WORD_RATES = {
    "short": 0.4,
    "seen_before": 0.3,
    "same_as_last": 0.0,
    "most_frequent": 0.05,
}
PROSE_WORDS, PROSE_WORD_LENGTH = 10, 5

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_words",
    *PRIOR_CHARACTER_RATES,
    *PRIOR_WORD_RATES,
)

# Standard prose punctuation. Any remaining non-word, non-whitespace character is classified as a symbol.
PUNCTUATION = ".,;:'\"()-–—‘’“”«»…、。，"
EXCLAMATIONS = "!?¡¿！？"
SHORT_WORD_LENGTH = 3

UPPER, DIGIT, PUNCTUATING, EXCLAIMING, SYMBOL, LINE_END, OTHER = KINDS = range(7)

# Keeps the covariance matrix invertible when a statistic is constant.
MIN_VARIANCE = 1e-4

QUALITY_THRESHOLD = 0.3


@cache
def _build_character_classes() -> np.ndarray:
    char_table = alphabet()
    is_word_or_space = char_table.is_space | (char_table.folded > 0)
    classes = np.select(
        [char_table.is_upper, char_table.is_digit, is_word_or_space],
        [UPPER, DIGIT, OTHER],
        SYMBOL,
    )
    for characters, char_class in (
        (PUNCTUATION, PUNCTUATING),
        (EXCLAMATIONS, EXCLAIMING),
        ("\n", LINE_END),
    ):
        classes[list(map(ord, characters))] = char_class
    return classes.astype(np.uint8)


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, variance-stabilised with log (sizes) and arcsine-sqrt (rates)."""
    characters = Characters.of(texts)
    words = Words.of(characters)
    doc_indices = np.arange(len(texts))
    n_characters = np.diff(characters.offsets)
    n_words = np.diff(words.offsets)
    bins = np.repeat(
        doc_indices * len(KINDS), n_characters
    ) + _build_character_classes().take(characters.codes)
    class_counts = (
        np.bincount(bins, minlength=len(doc_indices) * len(KINDS))
        .reshape(-1, len(KINDS))
        .T
    )

    word_lengths = words.ends - words.starts
    doc_word_keys = np.repeat(doc_indices.astype(np.uint64), n_words) << np.uint64(
        40
    ) | words.hashes >> np.uint64(24)
    rank = np.arange(len(doc_word_keys))
    occurrence_index = rank - np.maximum.accumulate(
        rank * run_start_mask(np.sort(doc_word_keys))
    )
    word_counts = [
        reduce_runs(word_lengths <= SHORT_WORD_LENGTH, words.offsets),
        reduce_runs(occurrence_index > 0, words.offsets),
        reduce_runs(~run_start_mask(doc_word_keys), words.offsets),
        reduce_runs(occurrence_index, words.offsets, np.maximum),
    ]

    mean_length = _smoothed_rates(
        [reduce_runs(word_lengths, words.offsets)],
        n_words,
        [PROSE_WORD_LENGTH],
        PROSE_WORDS,
    )
    sizes = np.vstack(
        [n_words, mean_length, (n_words + PROSE_WORDS) / class_counts[LINE_END]]
    )
    character_counts = class_counts[UPPER : SYMBOL + 1]
    prior_weight = PROSE_WORDS * (PROSE_WORD_LENGTH + 1)
    character_rates = _smoothed_rates(
        character_counts, n_characters, PRIOR_CHARACTER_RATES.values(), prior_weight
    )
    word_rates = _smoothed_rates(
        word_counts, n_words, PRIOR_WORD_RATES.values(), PROSE_WORDS
    )
    return np.vstack(
        [np.log1p(sizes), np.arcsin(np.sqrt(np.vstack([character_rates, word_rates])))]
    ).T


def _smoothed_rates(
    counts: Iterable[np.ndarray],
    totals: np.ndarray,
    priors: Iterable[float],
    weight: int,
) -> np.ndarray:
    return np.array(
        [
            (count + weight * rate) / (totals + weight)
            for count, rate in zip(counts, priors, strict=True)
        ]
    )


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian density, with the inverse Cholesky factor of its covariance precomputed."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return np.log(np.diag(self.inverse_factor)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> QualityModel:
        """Build a model from per-class sums of ``outer(x, x)``, where ``x`` is a document's ``[1, *statistics]``."""
        counts, sums = moments[:, 0, 0], moments[:, 0, 1:]
        prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            standard_normal = Gaussian.of(
                np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
            )
            return cls(standard_normal, standard_normal, prior_log_odds)
        means = sums / counts[:, None]
        scatter_matrices = moments[:, 1:, 1:] - sums[:, :, None] * means[:, None, :]
        pooled_cov = scatter_matrices.sum(axis=0) / counts.sum()
        blended_covs = (1 - pooling) * scatter_matrices / counts[
            :, None, None
        ] + pooling * pooled_cov
        shrunk_covs = (1 - shrinkage) * blended_covs + np.diag(
            shrinkage * np.diag(pooled_cov) + MIN_VARIANCE
        )
        return cls(*map(Gaussian.of, means, shrunk_covs), prior_log_odds)

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        log_odds = (
            self.good.log_density(statistics)
            - self.bad.log_density(statistics)
            + self.prior_log_odds
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score_column(self, spark: SparkSession) -> Column:
        """Return the probability that the ``text`` column is of good quality, or 0 if it contains no words."""

        def score(texts: pa.Array) -> pa.Array:
            statistics = compute_document_statistics(texts)
            return pa.array(
                self.scores(statistics)
                * (statistics[:, STATISTICS.index("log_words")] > 0)
            )

        return apply_text_udf(spark, score, "double")


def _sum_moments(batches: Batches) -> Batches:
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        statistics = (
            batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
        )
        design_matrix = np.column_stack([np.ones(len(statistics)), statistics])
        for label, moment in enumerate(moments):
            class_rows = design_matrix[batch["quality"].to_numpy() == label]
            moment += class_rows.T @ class_rows
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.3, shrinkage: float = 0.1
) -> QualityModel:
    """Fit the model in a single pass over the documents whose ``quality`` in ``labels`` is 0 (bad) or 1 (good).

    ``pooling`` shrinks each class covariance towards the pooled covariance, and ``shrinkage`` towards a diagonal one.
    Only statistics are shuffled, never texts. Other labels and null ids are ignored. Labels are deduplicated, but
    documents are not. If either class is missing, every text scores the smoothed fraction of good labels.
    """
    statistics = apply_text_udf(
        docs.sparkSession,
        lambda texts: matrix_to_list_array(compute_document_statistics(texts)),
        "array<double>",
    )
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("int"))
        .distinct()
    )
    # Materialize here: two Python operators in one stage would double the resident Python workers on each executor.
    labelled = materialize(
        select_text_columns(docs)
        .select("doc_id", statistics.alias("statistics"))
        .join(valid_labels, "doc_id"),
        "statistics",
    )
    totals = (
        map_batches(labelled, _sum_moments, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
        .collect()
    )
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for flat_index, total in totals:
        moments.flat[flat_index] = total
    return QualityModel.from_moments(moments, pooling, shrinkage)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``) per row.

    The score depends only on the full, untruncated text. Null or empty texts and texts without words score 0.
    Rows with null ids and duplicate rows are scored as usual, and empty input returns no rows.
    """
    scored = select_text_columns(docs).select(
        "doc_id", model.score_column(docs.sparkSession).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter to the rows that ``score_quality`` predicts to be good. Preserves all columns and does not shuffle."""
    return docs.filter(model.score_column(docs.sparkSession) >= threshold)
