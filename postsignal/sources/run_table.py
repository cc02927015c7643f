"""A Parquet table with one partition per run, so that each run can be replaced independently."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postsignal.sources.outputs import Output


@dataclass
class RunTable:
    """A standard Parquet table partitioned by ``run_id``."""

    output: Output
    schema: StructType | str

    def publish(self, df: DataFrame) -> None:
        """Replace the partitions for the runs in ``df``. Rows are written without a shuffle."""
        with self.output.replace_partitions() as staging_dir:
            df.write.partitionBy("run_id").parquet(staging_dir)

    def read(self) -> DataFrame:
        df = self.output.spark.read.schema(self.schema).parquet(self.output.path)
        # Spark writes an empty run_id to the null partition, so restore the empty string.
        return df.select(
            F.coalesce("run_id", F.lit("")).alias("run_id"), *df.drop("run_id").columns
        )
