"""Streaming file sources, and idempotent sinks that make micro-batches safe to replay after a restart."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from postsignal.session import is_local, session_defaults
from postsignal.settings import CrawlTime
from postsignal.sources import files
from postsignal.sources.dumps import add_source_metadata
from postsignal.sources.keyed_table import KeyedTable
from postsignal.sources.outputs import Output
from postsignal.sources.schemas import TABLES
from postsignal.sources.tables import empty_table, is_parquet
from postsignal.sources.versions import VersionStore

# Without a watermark, state is never evicted. RocksDB keeps it on disk and checkpoints only the changelog.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A streaming file source and the output directory for its table and checkpoint.

    Without a ``poll_interval``, such as "1 minute", the query stops after processing all available data.
    Restarting with the same ``output`` resumes from the checkpoint.
    """

    spark: SparkSession
    source: str
    output: str
    files_per_batch: int | None = None
    poll_interval: str | None = None

    def rows(self, table_name: str) -> DataFrame:
        """Stream Parquet or JSON Lines files using the declared schema for ``table_name``."""
        return self._load(
            self._reader("parquet" if is_parquet(self.source) else "json").schema(
                TABLES[table_name]
            )
        )

    def first_deliveries(self, *columns: str) -> DataFrame:
        """Stream new posts deduplicated by ID. Seen IDs are in the state store, so batches never scan the output."""
        return (
            self.rows("new_posts")
            .select("id", *columns)
            .dropna(subset="id")
            .dropDuplicates(["id"])
        )

    def lines(self, crawl_time: CrawlTime) -> DataFrame:
        """Stream lines from raw dump files or from ``post_lines`` Parquet files."""
        if is_parquet(self.source):
            return self.rows("post_lines")
        return add_source_metadata(self._load(self._reader("text")), crawl_time)

    def versions(self, name: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.output}/{name}")

    def run(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``write_batch`` with each micro-batch and its ID, blocking until the query terminates."""
        trigger = (
            {"processingTime": self.poll_interval}
            if self.poll_interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .trigger(**trigger)
            .foreachBatch(write_batch)
        )
        # Each state partition is a separate RocksDB instance, and Spark's default of 200 overloads a single machine.
        shuffle_config = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        with session_defaults(
            self.spark,
            ROCKSDB_STATE_CONFIG | (shuffle_config if is_local(self.spark) else {}),
        ):
            query = writer.option(
                "checkpointLocation", f"{self.output}/progress"
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def upsert(self, aggregated_df: DataFrame, keys: list[str]) -> DataFrame:
        """Run a streaming aggregation, upsert the groups updated by each micro-batch, and return the stored table."""
        table = KeyedTable(self.versions("table"), aggregated_df.schema, keys)
        self.run(
            aggregated_df, lambda batch_df, _: table.upsert(batch_df), mode="update"
        )
        return table.read()

    def append(
        self,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        schema: str,
    ) -> DataFrame:
        """Apply ``transform`` to each micro-batch, append the result, and return the stored table.

        Each batch is published atomically as its own partition, which is replaced if the batch is replayed.
        """
        output = Output(self.spark, f"{self.output}/table")
        empty_df = empty_table(self.spark, schema)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                result_df = (
                    transform(batch_df.persist())
                    .select(empty_df.columns)
                    .hint("rebalance")
                )
                with output.replace_partitions() as staging_dir:
                    result_df.write.parquet(f"{staging_dir}/batch={batch_id}")
            finally:
                batch_df.unpersist()

        self.run(stream_df, write_batch)
        if not files.exists(self.spark, output.path):
            return empty_df
        return self.spark.read.schema(schema).parquet(output.path).drop("batch")

    def _reader(self, file_format: str) -> DataStreamReader:
        reader = self.spark.readStream.format(file_format)
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = reader.option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

    def _load(self, reader: DataStreamReader) -> DataFrame:
        """Load the source. File streams require a directory or glob, so a single file is passed as a glob."""
        if not files.is_file(self.spark, self.source):
            return reader.load(self.source)
        return reader.load(f"{self.source[:-1]}[{self.source[-1]}]")
