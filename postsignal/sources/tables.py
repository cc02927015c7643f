"""Input table readers, and shared Parquet and CSV conventions for outputs."""

from __future__ import annotations

from typing import TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postsignal.sources import files
from postsignal.sources.schemas import TABLES

MAX_STOP_WORDS = 100_000

# Use RFC 4180 quoting. Preserve leading and trailing whitespace, which is significant in character n-grams.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Tuned for long arrays of sorted indices and of doubles: Parquet v2 pages delta-encode the indices losslessly.
MATRIX_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


class TableDescriptor(TypedDict):
    """JSON-serialisable metadata needed to read a stored table."""

    path: str
    format: str
    schema: str


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer can treat as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def is_parquet(path: str) -> bool:
    """Return whether ``path`` has a Parquet extension. Other inputs are treated as JSON Lines."""
    return path.rstrip("/").endswith((".parquet", ".pq"))


def read_stop_words(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Read stop words from a Parquet table with a ``word`` column, or a text file with one word per line."""
    words_df = (
        spark.read.schema(TABLES["stop_words"]).parquet(path)
        if is_parquet(path)
        else spark.read.text(path)
    )
    words = [word for (word,) in words_df.take(MAX_STOP_WORDS + 1)]
    if len(words) > MAX_STOP_WORDS:
        raise ValueError(
            f"{path} holds more than {MAX_STOP_WORDS} words, too many for a stop list"
        )
    return tuple(sorted({word for word in words if word}))


def store(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back, so that downstream steps avoid recomputing it."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``. A null sentinel that never occurs in text preserves quoted empty strings."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, nullValue="\uffff")
        .csv(path)
    )


def write_table(df: DataFrame, path: str, file_format: str) -> TableDescriptor:
    """Write a new table as "csv" or "parquet" and return its descriptor."""
    if file_format == "csv":
        write_csv(df, path)
    else:
        df.write.parquet(path)
    return TableDescriptor(
        path=files.to_absolute_path(df.sparkSession, path),
        format=file_format,
        schema=df.schema.toDDL(),
    )


def read_stored_table(spark: SparkSession, descriptor: TableDescriptor) -> DataFrame:
    if descriptor["format"] == "csv":
        return read_csv(spark, descriptor["path"], descriptor["schema"])
    return spark.read.schema(descriptor["schema"]).parquet(descriptor["path"])
