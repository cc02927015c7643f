"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword. For each bit, a binary classifier over hashed character n-grams separates the
languages coded 1 from those coded -1. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) picks the language
whose codeword has the lowest weighted loss against the classifier margins, so predictions tolerate a few bit errors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.llm.scratch import materialize
from postsignal.llm.tasks import (
    matrix_to_list_array,
    apply_text_udf,
    reduce_runs,
    select_text_columns,
)
from postsignal.llm.words import GOLDEN_GAMMA, Characters, alphabet
from postsignal.operators.batches import Batches, split_batches, map_batches

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 18
N_NGRAM_BUCKETS = 1 << NGRAM_HASH_BITS
# Additive smoothing applied to the relative frequency of every n-gram in every language.
NGRAM_FREQUENCY_FLOOR = 0.1 / N_NGRAM_BUCKETS
# Added to the text length when averaging bit scores, so very short texts get lower confidence.
NEUTRAL_CHARACTERS = 4

# Limits the size of the broadcast model to 100 binary classifiers of 1 MiB each.
MAX_LANGUAGES = 1024
MAX_LANGUAGES_FOR_ALL_SPLITS = 6
LANGUAGES_PER_BATCH = 32
RANDOM_CODE_TRIES = 200
CALIBRATION_STEPS, CALIBRATION_PENALTY = 25, 0.1

AMBIGUITY_THRESHOLD = 0.2

PREDICTION_SCHEMA = "struct<lang_pred: string, score: double, runner_up: string, ambiguous: boolean, accepted: boolean>"


def build_codewords(n_languages: int) -> np.ndarray:
    """Return a +1/-1 codeword per language: an exhaustive code for few languages, else the best sampled random code."""
    if n_languages <= MAX_LANGUAGES_FOR_ALL_SPLITS:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.resize([1, -1], n_languages)[:, None], n_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(RANDOM_CODE_TRIES))
    return min(
        candidates,
        key=lambda code: (code @ code.T.astype(float))[
            np.triu_indices(n_languages, 1)
        ].max(),
    )


def _extract_letters(characters: Characters) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-cased letter codes, with a 0 terminating each word, and the offset of each text."""
    letters = alphabet().folded.take(characters.codes) * ~alphabet().is_digit.take(
        characters.codes
    )
    keep_indices = np.flatnonzero(letters | np.roll(letters, 1))
    return letters[keep_indices], np.searchsorted(keep_indices, characters.offsets)


def _hash_ngrams(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each length, yield the hash bucket of the n-gram ending at each position, truncated at the word start."""
    prefix_hashes = np.zeros(len(letters), np.uint64)
    in_word = letters[:-1] != 0
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (prefix_hashes + letters + np.uint64(length << 32)) * GOLDEN_GAMMA
        prefix_hashes[1:] = hashes[:-1] * in_word
        yield (hashes >> np.uint64(64 - NGRAM_HASH_BITS)).view(np.int64)


def _compute_bit_scores(weights: np.ndarray, characters: Characters) -> np.ndarray:
    """Return the length-normalised sum of n-gram weights for each text and bit."""
    letters, offsets = _extract_letters(characters)
    ngrams = list(_hash_ngrams(letters))
    totals = np.zeros((len(offsets) - 1, len(weights)))
    for bit, bit_weights in enumerate(weights):
        totals[:, bit] = reduce_runs(
            sum(bit_weights.take(buckets) for buckets in ngrams), offsets
        )
    return totals / (np.diff(offsets) + NEUTRAL_CHARACTERS)[:, None]


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted ECOC language classifier.

    Each bit's margin is ``slope * bit_score + intercept``. ``trust`` holds the decoding weights per language and bit.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    slopes: np.ndarray
    intercepts: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of margins to language probabilities by a softmax over negated weighted logistic losses."""
        losses = sum(
            np.logaddexp(0, -sign * margins) @ (self.trust * (self.code == sign)).T
            for sign in (1, -1)
        )
        # Two codewords differ in about half of their bits, so doubling puts the gap on the scale of one margin.
        odds = np.exp(-2 * (losses - losses.min(axis=1, initial=np.inf, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(
        self, texts: pa.Array, ambiguity_threshold: float = AMBIGUITY_THRESHOLD
    ) -> pa.StructArray:
        characters = Characters.of(texts)
        has_letter = (
            reduce_runs(
                alphabet().is_letter.take(characters.codes),
                characters.offsets,
                np.logical_or,
            )
            > 0
        )
        scores = self.decode(
            _compute_bit_scores(self.weights, characters) * self.slopes
            + self.intercepts
        )
        # Prepend two zero-score placeholders, which fill the top two ranks if too few languages score above zero.
        scores = np.pad(scores * has_letter[:, None], ((0, 0), (2, 0)))
        ranking = np.argsort(-scores, axis=1, kind="stable")[:, :2]
        (best, second), (best_score, second_score) = (
            ranking.T,
            np.take_along_axis(scores, ranking, axis=1).T,
        )
        ambiguous = (best_score > 0) & (best_score - second_score < ambiguity_threshold)
        columns = {
            "lang_pred": pa.array([UNDETERMINED, None, *self.languages]).take(best),
            "score": best_score,
            "runner_up": pa.array([None, None, *self.languages], pa.string()).take(
                second
            ),
            "ambiguous": ambiguous,
            "accepted": has_letter & ~ambiguous,
        }
        return pa.record_batch(columns).to_struct_array()

    def prediction_column(
        self, spark: SparkSession, ambiguity_threshold: float = AMBIGUITY_THRESHOLD
    ) -> Column:
        """Broadcast the model and return a column that applies ``predict`` to ``text``."""
        model_bc = spark.sparkContext.broadcast(self)
        return apply_text_udf(
            spark,
            lambda texts: model_bc.value.predict(texts, ambiguity_threshold),
            PREDICTION_SCHEMA,
        )


def fit_language_identifier(
    docs: DataFrame, calibration_rows: int = 20_000
) -> LanguageIdentifier:
    """Fit a language identifier on all rows with non-null ``text`` and ``lang``.

    The n-gram weights are naive Bayes log ratios computed over the full training set. Each bit's slope, intercept
    and per-language accuracy are estimated on a language-balanced sample of at most ``calibration_rows`` rows.
    A model trained on one language always predicts it; with no languages, every text is undetermined.
    """
    train_df = select_text_columns(docs, F.col("lang").cast("string")).dropna(
        subset=["text", "lang"]
    )
    doc_counts = dict(
        train_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    languages = sorted(doc_counts)
    code = build_codewords(len(doc_counts))
    if len(languages) < 2:
        return LanguageIdentifier(
            languages,
            code,
            np.zeros((0, N_NGRAM_BUCKETS)),
            np.zeros(0),
            np.zeros(0),
            code,
        )

    train_df = train_df.withColumn(
        "language", (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    )
    weights = _fit_bit_weights(train_df, code)
    fractions = [
        calibration_rows / len(languages) / doc_counts[language]
        for language in languages
    ]
    bit_scores, labels = _sample_bit_scores(
        train_df, weights, fractions, calibration_rows
    )
    slopes, intercepts = np.array(
        [_calibrate(*bit_data) for bit_data in zip(bit_scores.T, code[labels].T)]
    ).T
    is_correct = (bit_scores * slopes + intercepts) * code[labels] > 0
    accuracy = np.array(
        [
            is_correct[labels == language].sum(axis=0) + 1
            for language in range(len(languages))
        ]
    )
    return LanguageIdentifier(
        languages,
        code,
        weights,
        slopes,
        intercepts,
        accuracy / accuracy.sum(axis=1)[:, None],
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageIdentifier,
    ambiguity_threshold: float = AMBIGUITY_THRESHOLD,
) -> DataFrame:
    """Predict the language of each row.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``runner_up``, ``ambiguous`` and ``accepted``. A text is
    ambiguous if its score exceeds the runner-up's by less than ``ambiguity_threshold``; ties are broken
    alphabetically. It is accepted if it contains a letter and is not ambiguous.

    Predictions use only the text, which is never truncated. Null texts and texts without letters get "und" with
    score 0. Null ids and duplicate rows get no special handling, and empty input returns no rows.
    """
    prediction = model.prediction_column(docs.sparkSession, ambiguity_threshold)
    return (
        select_text_columns(docs)
        .select("doc_id", prediction.alias("prediction"))
        .select("doc_id", "prediction.*")
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageIdentifier,
    ambiguity_threshold: float = AMBIGUITY_THRESHOLD,
) -> DataFrame:
    """Filter to the rows that ``identify_languages`` accepts. Preserves all columns and does not shuffle."""
    return docs.filter(
        model.prediction_column(docs.sparkSession, ambiguity_threshold)["accepted"]
    )


def _count_ngrams(batches: Batches) -> Batches:
    counts_by_language: dict[int, np.ndarray] = {}

    def flush_counts() -> Batches:
        while counts_by_language:
            language, counts = counts_by_language.popitem()
            ngrams = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(ngrams), language),
                    "gram": ngrams,
                    "count": counts[ngrams],
                }
            )

    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            if (
                language not in counts_by_language
                and len(counts_by_language) == LANGUAGES_PER_BATCH
            ):
                yield from flush_counts()
            counts = counts_by_language.setdefault(
                language, np.zeros(N_NGRAM_BUCKETS, np.int64)
            )
            for sub_batch in split_batches([batch.filter(languages == language)]):
                for ngrams in _hash_ngrams(
                    _extract_letters(Characters.of(sub_batch["text"]))[0]
                ):
                    counts += np.bincount(ngrams, minlength=N_NGRAM_BUCKETS)
    yield from flush_counts()


def _fit_bit_weights(train_df: DataFrame, code: np.ndarray) -> np.ndarray:
    """For each bit and n-gram, compute the log ratio of its mean frequency in positive versus negative languages."""
    partials = map_batches(
        train_df.select("text", "language"),
        _count_ngrams,
        "language int, gram bigint, count bigint",
    )
    counts_df = materialize(
        partials.groupBy("language", "gram").agg(F.sum("count").alias("count")),
        "gram-counts",
    )
    totals = dict(counts_df.groupBy("language").sum("count").collect())
    corpus_sizes = np.array([totals.get(language, 1) for language in range(len(code))])[
        :, None
    ]
    positive, negative = (
        mask / mask.sum(axis=0) / corpus_sizes for mask in (code > 0, code < 0)
    )

    def compute_log_ratios(batches: Batches) -> Batches:
        for batch in batches:
            counts = np.zeros((batch.num_rows, len(code)))
            entries = batch["counts"].flatten()
            counts[
                batch["counts"].value_parent_indices(), entries.field("language")
            ] = entries.field("count")
            ratios = np.log(
                (counts @ positive + NGRAM_FREQUENCY_FLOOR)
                / (counts @ negative + NGRAM_FREQUENCY_FLOOR)
            )
            yield pa.record_batch(
                {
                    "gram": batch["gram"],
                    "weights": matrix_to_list_array(ratios.astype(np.float32)),
                }
            )

    ngrams_df = counts_df.groupBy("gram").agg(
        F.collect_list(F.struct("language", "count")).alias("counts")
    )
    weights = np.zeros((code.shape[1], N_NGRAM_BUCKETS), np.float32)
    for batch in (
        map_batches(ngrams_df, compute_log_ratios, "gram bigint, weights array<float>")
        .toArrow()
        .to_batches()
    ):
        weights[:, batch["gram"]] = (
            batch["weights"].flatten().to_numpy().reshape(-1, len(weights)).T
        )
    return weights


def _sample_bit_scores(
    train_df: DataFrame, weights: np.ndarray, fractions: list[float], max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bit scores and labels for a deterministic sample, stratified by language using ``fractions``."""
    spark = train_df.sparkSession
    weights_bc = spark.sparkContext.broadcast(weights)
    bit_scores = apply_text_udf(
        spark,
        lambda texts: matrix_to_list_array(
            _compute_bit_scores(weights_bc.value, Characters.of(texts))
        ),
        "array<double>",
    )
    hashed_df = train_df.withColumn(
        "draw", F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    )
    sampled_df = hashed_df.filter(F.col("draw") < F.lit(fractions)[F.col("language")])
    scored_df = materialize(
        sampled_df.select("draw", "language", bit_scores.alias("evidence")),
        "calibration",
    )
    sample = scored_df.orderBy("draw", "language").limit(max_rows).toArrow()
    weights_bc.destroy()
    values = sample["evidence"].combine_chunks().flatten().to_numpy()
    return values.reshape(-1, len(weights)), sample["language"].to_numpy()


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression's slope and intercept by Newton's method, with a weak L2 penalty towards (1, 0)."""
    features = np.column_stack([scores, np.ones(len(scores))]) * labels[:, None]
    prior = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(CALIBRATION_STEPS):
        residuals = np.exp(-np.logaddexp(0, features @ coefs))
        hessian = features.T @ (
            features * (residuals * (1 - residuals))[:, None]
        ) + CALIBRATION_PENALTY * np.eye(2)
        coefs += np.linalg.solve(
            hessian, features.T @ residuals - CALIBRATION_PENALTY * (coefs - prior)
        )
    return coefs
