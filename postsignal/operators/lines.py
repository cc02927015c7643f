"""Parse raw JSON dump lines into typed posts."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.functions.json_lines import parse_object, string_value, whole_number
from postsignal.functions.text import clean_text
from postsignal.functions.times import is_valid_time
from postsignal.operators.sizing import spread
from postsignal.settings import ColumnMapping
from postsignal.sources.keyed_table import get_latest_per_key
from postsignal.sources.schemas import POST_COLUMNS

LINE_COLUMNS = ("line_id", "source_file", "fetched_at", "line")
NUMBER_FIELDS = ("created_utc", "ups")

# Ordering columns for deduplication: for a given id, the line that sorts last is the latest crawl.
CRAWL_ORDER = ("fetched_at", "line_id")


def is_raw_lines_table(df: DataFrame) -> bool:
    """Return whether the DataFrame holds raw dump lines rather than typed posts."""
    return set(LINE_COLUMNS) <= set(df.columns)


def parse_lines(
    lines: DataFrame, column_mapping: ColumnMapping = ColumnMapping()
) -> DataFrame:
    """Add the six typed post fields and a nullable rejection ``reason`` to each line.

    A line is rejected as ``blank``, ``malformed`` (not exactly one JSON object) or ``no_id``.
    In an accepted line, a field that is missing or of the wrong type is null.
    """
    source_names = asdict(column_mapping)
    record = F.col("_record")
    fields = {
        name: (whole_number if name in NUMBER_FIELDS else string_value)(
            record[source_name]
        )
        for name, source_name in source_names.items()
    }
    rejection_reason = (
        F.when(F.col("id").isNotNull(), None)
        .when(record.isNotNull(), "no_id")
        .when(F.col("line").rlike(r"[^ \t\r\n]"), "malformed")
        .otherwise("blank")
    )
    # Wrap the parse in a generator so it runs once per line. A plain column would be re-evaluated by
    # every filter that the optimizer pushes down.
    parsed_record = F.explode(
        F.array(parse_object(F.col("line"), list(source_names.values())))
    )
    return (
        spread(lines, "line_id")
        .withColumn("_record", parsed_record)
        .withColumns(fields)
        .withColumn("reason", rejection_reason)
        .drop("_record")
    )


def accepted(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("id").isNotNull())


def rejected(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("id").isNull()).select(*LINE_COLUMNS, "reason")


def get_latest_crawls(posts: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the latest crawl. Ties go to the row loaded last."""
    return get_latest_per_key(
        posts.select(*POST_COLUMNS, *CRAWL_ORDER), ["id"], CRAWL_ORDER
    )


def with_standard_names(
    posts: DataFrame, column_mapping: ColumnMapping = ColumnMapping()
) -> DataFrame:
    """Map a typed table to the six-field post schema. Missing columns and failed casts become null."""
    if column_mapping.id not in posts.columns:
        raise ValueError(
            f"The input has no id column {column_mapping.id!r}; it has {posts.columns}"
        )
    fields = []
    for name, source_name in asdict(column_mapping).items():
        value = posts[source_name] if source_name in posts.columns else F.lit(None)
        fields.append(
            value.try_cast("bigint" if name in NUMBER_FIELDS else "string").alias(name)
        )
    return posts.select(fields)


def to_typed_posts(
    source_df: DataFrame, column_mapping: ColumnMapping = ColumnMapping()
) -> DataFrame:
    """Return the six uncleaned post fields from a typed table or from the latest crawls in raw dump lines."""
    if is_raw_lines_table(source_df):
        return get_latest_crawls(
            accepted(parse_lines(source_df, column_mapping))
        ).select(*POST_COLUMNS)
    return accepted(with_standard_names(source_df, column_mapping))


def clean_posts(posts: DataFrame) -> DataFrame:
    """Clean and lowercase ``body``, as required by all features and models."""
    return spread(posts).withColumn("body", clean_text(F.col("body")))


def audit_files(parsed_df: DataFrame) -> DataFrame:
    """Count rejected lines, missing or invalid fields and distinct ids per dump file."""
    is_accepted = F.col("id").isNotNull()
    conditions = {
        "n_lines": F.lit(True),
        **{
            f"n_{reason}": F.col("reason") == reason
            for reason in ("blank", "malformed", "no_id")
        },
        "n_accepted": is_accepted,
        **{
            f"n_no_{name}": is_accepted & F.col(name).isNull()
            for name in ("subreddit", "author", "body")
        },
        "n_bad_time": is_accepted & ~is_valid_time(F.col("created_utc")),
        "n_bad_ups": is_accepted & (F.col("ups").isNull() | (F.col("ups") < 0)),
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return parsed_df.groupBy("source_file").agg(
        *counts, F.count_distinct("id").alias("n_ids")
    )
