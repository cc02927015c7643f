"""Skew-tolerant many-to-one joins against lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.operators.sizing import ROWS_PER_SALT, check_size
from postsignal.session import checkpoint

# Caps the broadcast list of salted keys. Any key beyond the cap accounts for under 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000


class Lookup:
    """A lookup table that uses a broadcast join if it passes the size check, and a salted join otherwise."""

    def __init__(self, lookup_df: DataFrame, *join_keys: str):
        self.table, self.is_small = check_size(lookup_df)
        self.keys = list(join_keys)

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add the lookup columns to ``df`` with a left or inner join. Null join keys never match."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``df`` (including null) across multiple tasks.

    Only the hot-key rows of ``lookup_df`` are replicated. The salt is derived from the input partition id,
    which is stable across task retries and also distributes exact duplicate rows.
    """
    spark = df.sparkSession
    max_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.least(F.ceil(F.count("*") / ROWS_PER_SALT.of(spark)), F.lit(max_salts))
    hot_keys = checkpoint(
        df.groupBy(F.xxhash64(*join_keys).alias("_hot_key"))
        .agg(F.count("*").alias("_rows"), n_salts.alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_rows"))
        .limit(MAX_HOT_KEYS)
    )

    def with_n_salts(input_df: DataFrame) -> DataFrame:
        joined_df = input_df.join(
            F.broadcast(hot_keys), F.xxhash64(*join_keys) == F.col("_hot_key"), "left"
        )
        return joined_df.select(
            *input_df.columns, F.coalesce("_salts", F.lit(1)).alias("_salts")
        )

    salted_df = with_n_salts(df).withColumn(
        "_salt", F.spark_partition_id() % F.col("_salts")
    )
    replicated_df = with_n_salts(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
