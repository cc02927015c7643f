"""Input readers and settings shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postsignal.operators.lines import clean_posts
from postsignal.operators.sizing import deduplicate_by_id
from postsignal.plans.prepare import prepare
from postsignal.plans.workspace import Workspace
from postsignal.settings import Settings, VocabularySettings
from postsignal.sources.tables import read_stop_words, read_table, table_path

DEFAULT_SETTINGS = Settings(embedding_size=64)
WORDS_ONLY_SETTINGS = Settings(vocabulary=VocabularySettings(use_chars=False))


def read_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def read_cleaned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean posts on read, for queries that scan the text only once or twice."""
    return clean_posts(read_raw_posts(spark, data_dir))


def materialize_cleaned_posts(workspace: Workspace, data_dir: str) -> DataFrame:
    """Clean posts once and materialize the result, for queries that scan the text repeatedly."""
    return prepare(workspace, table_path(data_dir, "posts")).posts()


def new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw posts awaiting prediction, deduplicated by id."""
    return deduplicate_by_id(read_table(spark, data_dir, "new_posts"))


def read_stored_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_embeddings")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_predictions")


def stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    return read_stop_words(spark, table_path(data_dir, "stop_words"))
