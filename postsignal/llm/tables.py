"""Text corpus tables, with explicit schemas to avoid schema inference on read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postsignal.sources.tables import table_path

CORPUS_TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(CORPUS_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )
