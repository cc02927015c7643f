"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, ordering and restarts."""

import json
import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from postsignal.operators.target_stats import KeyMeans
from postsignal.plans.scoring import Scorer
from postsignal.plans.upkeep import save_key_totals
from postsignal.plans.workspace import Workspace
from postsignal.queries import ingestion_sql, streams_sql
from postsignal.queries.inputs import read_raw_posts
from postsignal.streaming import aggregates, posts
from postsignal.streaming.feed import Feed
from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_tables import make_edge_case_rows, write_table


class FailBeforeCommitStream(Feed):
    """Stream that fails after writing a micro-batch but before Spark commits it, so it is replayed on restart."""

    def run(self, stream_df, write_batch, mode="append"):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped")

        super().run(stream_df, write_then_fail, mode)


def scorer(spark, tables):
    return [Scorer.from_archive(spark, tables)]


def means(spark, tables):
    return [
        KeyMeans(
            save_key_totals(Workspace.scratch(spark), read_raw_posts(spark, tables))
        )
    ]


JOBS = {
    posts.prepare_arrivals: ("post_lines", None, ingestion_sql.NEWEST_CRAWLS),
    posts.score_arrivals: ("new_posts", scorer, streams_sql.STREAMED_POST_SCORES),
    posts.encode_arrivals: ("new_posts", means, streams_sql.STREAMED_POST_TARGET_MEANS),
    aggregates.track_score_statistics: ("posts", None, streams_sql.TARGET_STATISTICS),
    aggregates.track_daily_posts: ("new_posts", None, streams_sql.DAILY_POSTS),
    aggregates.track_weekly_errors: (
        "run_predictions",
        None,
        streams_sql.WEEKLY_ERRORS,
    ),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_out_of_order_stream_matches_batch_result_after_restart(
    spark, odd_dir, tmp_path, job
):
    table_name, load_job_args, expected_sql = JOBS[job]
    job_args = load_job_args(spark, odd_dir) if load_job_args else []
    rows = make_edge_case_rows()[table_name]
    source_dir = tmp_path / "arrivals.parquet"
    random.Random(1).shuffle(rows)
    stream_args = spark, str(source_dir), str(tmp_path / "stream")

    write_table(source_dir / "0.parquet", table_name, rows[0::4])
    job(Feed(*stream_args), *job_args)
    for file_index in (1, 2, 3):
        write_table(
            source_dir / f"{file_index}.parquet", table_name, rows[file_index::4]
        )
    os.utime(source_dir / "3.parquet", (1e9, 1e9))
    with pytest.raises(StreamingQueryException, match="stopped"):
        job(FailBeforeCommitStream(*stream_args, files_per_batch=1), *job_args)
    assert_matches_sql(
        job(Feed(*stream_args, files_per_batch=1), *job_args), expected_sql, odd_dir
    )


def test_raw_dumps_are_prepared_and_malformed_lines_quarantined_exactly_once(
    spark, tmp_path
):
    source_dir = tmp_path / "dumps"
    output_dir = tmp_path / "stream"
    source_dir.mkdir()

    def write_dump_file(filename, crawled_at, ups):
        # The second line is intentionally truncated.
        (source_dir / filename).write_text(
            json.dumps({"id": "a", "body": "Kelp", "ups": ups}) + '\n{"id": "cut'
        )
        os.utime(source_dir / filename, (crawled_at, crawled_at))

    write_dump_file("newer.jsonl", 1_750_000_000, ups=2)
    with pytest.raises(StreamingQueryException, match="stopped"):
        posts.prepare_arrivals(
            FailBeforeCommitStream(spark, str(source_dir), str(output_dir))
        )
    write_dump_file("late.jsonl", 1_700_000_000, ups=1)
    prepared_df = posts.prepare_arrivals(Feed(spark, str(source_dir), str(output_dir)))
    assert_same_rows(prepared_df.select("id", "body", "ups"), [("a", "kelp", 2)])
    rejected_df = spark.read.parquet(*map(str, Path(output_dir, "rejected").iterdir()))
    assert_same_rows(
        rejected_df.select("source_file"), [("newer.jsonl",), ("late.jsonl",)]
    )
