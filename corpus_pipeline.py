"""Pipeline from raw documents to packed training data: filter, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory. All but the last
return a subset of the rows of ``docs`` unchanged, including any extra columns. Every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postsignal.llm.decontamination import drop_contaminated
from postsignal.llm.language_id import drop_unidentified, fit_language_identifier
from postsignal.llm.near_duplicates import drop_near_duplicates
from postsignal.llm.quality import drop_low_quality, fit_quality_model
from postsignal.llm.queries import pack_for_training
from postsignal.llm.scratch import materialize
from postsignal.llm.tables import read_corpus_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on ``labels`` and drop low-scoring documents, including those with null text or no words."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on rows with a ``lang``, and drop documents with no letters or no clear language."""
    return drop_unidentified(docs, fit_language_identifier(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of a ``benchmark`` item anywhere in their text."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them into sequences. Return one row per piece, with its position and token ids."""
    return pack_for_training(docs)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
