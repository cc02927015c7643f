"""Predefined corpus jobs. Each takes a session and a directory containing the tables defined in ``tables.py``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.llm.decontamination import find_benchmark_matches
from postsignal.llm.embedding_duplicates import find_embedding_duplicate_groups
from postsignal.llm.host_reputation import fit_host_reputation, classify_urls
from postsignal.llm.language_id import fit_language_identifier, identify_languages
from postsignal.llm.language_model import fit_and_score
from postsignal.llm.near_duplicates import find_near_duplicate_groups
from postsignal.llm.packing import pack_documents
from postsignal.llm.quality import fit_quality_model, score_quality
from postsignal.llm.tables import read_corpus_table
from postsignal.llm.tokenizer import TokenizerFile
from postsignal.llm.urls import ALLOW, BLOCK, Rule, url_path

DUPLICATE_COSINE = 0.93

PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
WINDOW = 4096

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _with_held_out_flag(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a verbatim or edited benchmark item, along with the item and matching passage."""
    return find_benchmark_matches(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and an edit similarity of 0.8."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("n_rows")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group, comparing only vectors with the same label."""
    return find_embedding_duplicate_groups(
        read_corpus_table(spark, data_dir, "embeddings"), DUPLICATE_COSINE, "label"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on three quarters of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    return _with_held_out_flag(
        identify_languages(docs, fit_language_identifier(docs.filter(~held_out))),
        held_out,
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and return each segment with its token ids and their checksum."""
    segments = pack_documents(
        docs,
        TokenizerFile.read(PACKING_TOKENIZER, ignores_spacing=True),
        END_ID,
        WINDOW,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document segment in the packed corpus."""
    return pack_for_training(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on four fifths of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(0, 5)
    return _with_held_out_flag(
        score_quality(docs, fit_quality_model(docs, labels.filter(~held_out))), held_out
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on six sevenths of the documents."""
    return fit_and_score(read_corpus_table(spark, data_dir, "documents"), in_fold(2, 7))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    Pages join to labels on the document id at the end of the URL path. A page is bad if labelled toxic or low quality.
    """
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "labels")
    )
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/(\d++)(\.\w++|/)?\z", 1
    ).try_cast("bigint")
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    outcomes = (
        pages.select("url", doc_id.alias("doc_id"))
        .join(labels, "doc_id")
        .select("url", is_bad.alias("is_bad"))
    )
    return classify_urls(pages, fit_host_reputation(outcomes), URL_RULES)
