"""Streaming jobs that prepare, score and encode incoming posts, producing one row per post."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from postsignal.operators.lines import parse_lines, rejected
from postsignal.operators.target_stats import KeyMeans
from postsignal.plans.scoring import Scorer
from postsignal.plans.upkeep import merge_crawls, posts_table
from postsignal.settings import ColumnMapping, CrawlTime
from postsignal.sources.dumps import add_line_ids
from postsignal.sources.keyed_table import KeyedTable
from postsignal.streaming.feed import Feed

SCORED_POSTS = "id string, received_at timestamp, run_id string, prediction_log double, prediction double"
ENCODED_POSTS = "id string, subreddit_n bigint, subreddit_target_mean double, author_n bigint, author_target_mean double"


def prepare_arrivals(
    stream: Feed,
    table: KeyedTable | None = None,
    columns: ColumnMapping = ColumnMapping(),
    crawl_time: CrawlTime = CrawlTime(),
) -> DataFrame:
    """Upsert each post's latest crawl into a ``posts_table`` (by default the stream's) and quarantine invalid lines."""
    table, quarantine = table or posts_table(stream.versions("table")), stream.versions(
        "rejected"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_lines(
            _repartition_for_parsing(add_line_ids(batch_df)), columns
        ).persist()
        try:
            merge_crawls(table, parsed_df)
            latest_version = quarantine.newest()
            if latest_version is None or latest_version.label != f"batch{batch_id}":
                quarantine.store(rejected(parsed_df), label=f"batch{batch_id}")
        finally:
            parsed_df.unpersist()

    stream.run(stream.lines(crawl_time), write_batch)
    return table.read().drop("origin", "replaced")


def score_arrivals(stream: Feed, scorer: Scorer) -> DataFrame:
    """Score each incoming post once, regardless of late or duplicate deliveries."""
    score = partial(scorer.score, keep=["received_at"])
    return _append_deduplicated(stream, ["received_at", "body"], score, SCORED_POSTS)


def encode_arrivals(stream: Feed, means: KeyMeans) -> DataFrame:
    """Target-encode each incoming post once, using the saved counts and mean scores for its subreddit and author."""
    return _append_deduplicated(
        stream, ["subreddit", "author"], means.attach, ENCODED_POSTS
    )


def _append_deduplicated(
    stream: Feed,
    columns: list[str],
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Deduplicate incoming posts, apply ``transform`` to the selected ``columns``, and append the result."""
    return stream.append(stream.first_deliveries(*columns), transform, schema)


def _repartition_for_parsing(lines_df: DataFrame) -> DataFrame:
    """Repartition a batch with too few partitions, which would otherwise leave most cores idle during parsing."""
    parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
    return (
        lines_df.repartition(parallelism, "line_id")
        if 2 * lines_df.rdd.getNumPartitions() <= parallelism
        else lines_df
    )
