"""Word and character n-grams: counts, vocabularies and TF-IDF weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.operators.lines import clean_posts
from postsignal.operators.lookup import Lookup
from postsignal.operators.splits import stratified_split
from postsignal.operators.term_reports import (
    max_abs_scaled,
    row_summaries,
    build_matrix_with_summaries,
    top_terms,
)
from postsignal.operators.terms import CharTerms, WordTerms, feature_name
from postsignal.operators.tfidf import (
    TfidfBundle,
    Vocabulary,
    rank_terms,
    with_coverage,
    with_idf,
)
from postsignal.plans.hashed import preprocess_hashed
from postsignal.plans.upkeep import TermCounts
from postsignal.plans.workspace import Workspace
from postsignal.queries.inputs import (
    DEFAULT_SETTINGS,
    read_cleaned_posts,
    new_posts,
    read_raw_posts,
    stop_words,
)
from postsignal.session import scratch_folder
from postsignal.sources.tables import MATRIX_PARQUET_OPTIONS, store, table_path

WORD_LIMITS = (
    DEFAULT_SETTINGS.vocabulary.min_word_posts,
    DEFAULT_SETTINGS.vocabulary.max_words,
)


def _fit_word_vocabulary(posts: DataFrame, data_dir: str) -> Vocabulary:
    return Vocabulary.fit(
        posts, WordTerms(stop_words(posts.sparkSession, data_dir)), *WORD_LIMITS
    )


def word_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unigrams and bigrams in each post after removing stop words."""
    counts = WordTerms(stop_words(spark, data_dir)).counts(
        read_cleaned_posts(spark, data_dir)
    )
    n_words = F.when(F.col("term").contains(" "), 2).otherwise(1)
    return counts.select("id", "term", n_words.alias("n_words"), "occurrences")


def word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload a vocabulary of the 5,000 most frequent unigrams and bigrams found in at least two posts."""
    output_dir = scratch_folder(spark, "vocabulary")
    _fit_word_vocabulary(read_cleaned_posts(spark, data_dir), data_dir).save(output_dir)
    table = Vocabulary.load(spark, output_dir).table
    return table.select(
        "term", F.col("term_index").cast("int"), "occurrences", "n_posts", "idf"
    )


def word_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the vocabulary terms in each post, L2-normalized per post."""
    posts = read_cleaned_posts(spark, data_dir)
    return _fit_word_vocabulary(posts, data_dir).entries(posts, ["id"])


def char_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every character 3-, 4- and 5-gram with its counts and inverse document frequency."""
    analyzer = CharTerms()
    term_stats = with_idf(
        analyzer.totals(read_cleaned_posts(spark, data_dir)),
        read_raw_posts(spark, data_dir).count(),
    )
    return term_stats.select(
        feature_name(analyzer, F.col("term")).alias("feature"),
        "occurrences",
        "n_posts",
        "idf",
    )


def capped_char_vocabulary(
    spark: SparkSession, data_dir: str, max_chars: int | None = 20_000
) -> DataFrame:
    """Rank all character n-grams by frequency, with cumulative coverage, and save the top ``max_chars``."""
    analyzer = CharTerms()
    output_dir = scratch_folder(spark, "vocabulary")
    term_stats = with_idf(
        analyzer.totals(read_cleaned_posts(spark, data_dir)),
        read_raw_posts(spark, data_dir).count(),
    )
    is_kept = F.lit(True) if max_chars is None else F.col("position") <= max_chars
    ranked = store(
        with_coverage(rank_terms(term_stats)).withColumn("is_kept", is_kept),
        f"{output_dir}/ranking",
    )
    Vocabulary.numbered(analyzer, ranked.filter("is_kept").select("term", "idf")).save(
        output_dir
    )
    term_indices = Vocabulary.load(spark, output_dir).table.select(
        "term", F.col("term_index").cast("int").alias("feature_index")
    )
    indexed = Lookup(term_indices, "term").attach(ranked)
    return indexed.select(
        feature_name(analyzer, F.col("term")).alias("feature"), *indexed.columns[1:]
    )


def char_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the character TF-IDF matrix and its vocabulary, and return summary statistics for each row."""
    posts = read_cleaned_posts(spark, data_dir)
    output_dir = scratch_folder(spark, "char-tfidf")
    vocabulary = Vocabulary.fit(posts, CharTerms())
    vocabulary.save(f"{output_dir}/vocabulary")
    matrix = store(
        build_matrix_with_summaries(posts, vocabulary),
        f"{output_dir}/matrix",
        **MATRIX_PARQUET_OPTIONS,
    )
    return row_summaries(matrix, vocabulary)


def tfidf_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit word and character vocabularies on the corpus, save and reload them, and compute TF-IDF for new posts."""
    output_dir = scratch_folder(spark, "vocabularies")
    TfidfBundle.fit(
        read_cleaned_posts(spark, data_dir), stop_words(spark, data_dir)
    ).save(output_dir)
    return TfidfBundle.load(spark, output_dir).entries(
        clean_posts(new_posts(spark, data_dir))
    )


def maxabs_scaled_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return max-abs scaled word TF-IDF for linear models, fitting the vocabulary and scaler on training posts only."""
    split_posts = clean_posts(stratified_split(read_raw_posts(spark, data_dir)))
    return max_abs_scaled(
        split_posts, _fit_word_vocabulary(split_posts.filter("not is_test"), data_dir)
    )


def top_terms_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms by TF-IDF weight in each subreddit."""
    posts = read_cleaned_posts(spark, data_dir)
    return top_terms(posts, _fit_word_vocabulary(posts, data_dir), "subreddit")


def refresh_word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new posts to the saved term counts and return the updated word vocabulary with new terms flagged."""
    counts = TermCounts(
        Workspace.scratch(spark).output("term_counts"),
        WordTerms(stop_words(spark, data_dir)),
    )
    counts.add(read_raw_posts(spark, data_dir))
    previous_terms = counts.vocabulary(*WORD_LIMITS).select(
        "term", F.lit(False).alias("is_new")
    )
    counts.add(new_posts(spark, data_dir))
    return (
        counts.vocabulary(*WORD_LIMITS)
        .join(previous_terms, "term", "left")
        .fillna(True, "is_new")
    )


def preprocess_hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return time, length, and hashed unigram and bigram TF-IDF features for lightly cleaned posts."""
    return preprocess_hashed(
        spark, table_path(data_dir, "posts"), scratch_folder(spark, "hashed-features")
    )
