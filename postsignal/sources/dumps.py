"""Read raw JSON Lines dump files into a DataFrame with line IDs and crawl times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.operators.lookup import Lookup
from postsignal.operators.ranking import with_running_total
from postsignal.session import checkpoint_to_parquet
from postsignal.settings import CrawlTime
from postsignal.sources import files
from postsignal.sources.tables import is_parquet

# Columns that identify a file split, the byte range read by a single task.
FILE_SPLIT_KEYS = ["source_path", "split_start"]


def read_source(
    spark: SparkSession, path: str, crawl_time: CrawlTime = CrawlTime()
) -> DataFrame:
    """Read a Parquet table as is, or JSON Lines files as one ``post_lines`` row per line."""
    if not files.glob_exists(spark, path):
        raise FileNotFoundError(f"No input at {path}")
    return (
        spark.read.parquet(path)
        if is_parquet(path)
        else add_line_ids(add_source_metadata(spark.read.text(path), crawl_time))
    )


def add_source_metadata(text_df: DataFrame, crawl_time: CrawlTime) -> DataFrame:
    """Add the source file and crawl time to each line. With a pattern set, a path with no crawl time is an error."""
    path = F.col("_metadata.file_path")
    fetched_at = F.col("_metadata.file_modification_time")
    if crawl_time.pattern:
        utc_string = F.concat(
            F.regexp_extract(path, crawl_time.pattern, 1), F.lit(" Z")
        )
        parsed_time = F.try_to_timestamp(utc_string, F.lit(f"{crawl_time.format} X"))
        fetched_at = F.coalesce(
            parsed_time,
            F.raise_error(F.concat(F.lit("No crawl time in the path "), path)),
        )
    return text_df.select(
        F.col("_metadata.file_name").alias("source_file"),
        fetched_at.alias("fetched_at"),
        F.col("value").alias("line"),
        path.alias(FILE_SPLIT_KEYS[0]),
        F.col("_metadata.file_block_start").alias(FILE_SPLIT_KEYS[1]),
    )


def add_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add a ``line_id``, ordered by path and offset, to the output of ``add_source_metadata``.

    IDs do not depend on how Spark packs files into partitions. Counting the lines per split takes one pass.
    Input that already has a ``line_id`` is returned unchanged.
    """
    if "line_id" in lines_df.columns:
        return lines_df
    scanned_df = lines_df.withColumn("scan_order", F.monotonically_increasing_id())
    splits_df = checkpoint_to_parquet(
        scanned_df.groupBy(FILE_SPLIT_KEYS).agg(
            F.min("scan_order").alias("first"), F.count("*").alias("n")
        ),
        "splits",
    )
    offsets_df = with_running_total(
        splits_df, [], FILE_SPLIT_KEYS, F.col("n")
    ).selectExpr(*FILE_SPLIT_KEYS, "before - first as shift")
    line_id = (F.col("scan_order") + F.col("shift")).alias("line_id")
    return (
        Lookup(offsets_df, *FILE_SPLIT_KEYS)
        .attach(scanned_df)
        .select(line_id, *lines_df.drop(*FILE_SPLIT_KEYS).columns)
    )
