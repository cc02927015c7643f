"""Tests for table maintenance under reruns, out-of-order batches and write failures."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postsignal.operators.lines import clean_posts, parse_lines
from postsignal.operators.target_stats import score_totals
from postsignal.operators.terms import WordTerms
from postsignal.operators.tfidf import Vocabulary
from postsignal.plans.publishing import export_sample, update_leaderboard
from postsignal.plans.upkeep import (
    TermCounts,
    merge_crawls,
    posts_table,
    refresh_score_totals,
    seed_posts,
    with_origin,
)
from postsignal.queries.ingestion_sql import MERGED_POSTS
from postsignal.queries.inputs import predictions, read_raw_posts
from postsignal.queries.runs_sql import LEADERBOARD
from postsignal.sources.keyed_table import KeyedTable
from postsignal.sources.run_table import RunTable
from postsignal.sources.schemas import POST_COLUMNS
from postsignal.sources.tables import read_csv, read_table, write_csv
from postsignal.sources.versions import VersionStore
from tests.compare import assert_matches_sql, assert_same_rows
from tests.odd_tables import KEYS


def test_crawl_merge_and_totals_are_idempotent_and_order_independent(
    spark, workspace, odd_dir
):
    table = replace(posts_table(workspace.output("posts")), max_batches=3)
    lines_df = read_table(spark, odd_dir, "post_lines")
    for dump_index in (2, 0, 1, 2):
        seed_posts(table, clean_posts(read_raw_posts(spark, odd_dir)))
        if dump_index != 1:
            refresh_score_totals(table, workspace.output("totals"), "subreddit")
        merge_crawls(
            table,
            parse_lines(lines_df.filter(F.col("source_file") == f"dump-{dump_index}")),
        )
    assert_matches_sql(
        with_origin(table.read()).select(*POST_COLUMNS, "origin"), MERGED_POSTS, odd_dir
    )
    for _ in range(2):
        totals_df = refresh_score_totals(table, workspace.output("totals"), "subreddit")
        assert_same_rows(totals_df, score_totals(table.read(), "subreddit"))


def test_merge_prunes_body_column_and_refresh_skips_snapshot_scan(
    spark, workspace, odd_dir, monkeypatch, capsys
):
    table = posts_table(workspace.output("posts"))
    totals_output = workspace.output("totals")
    seed_posts(table, clean_posts(read_raw_posts(spark, odd_dir)))
    refresh_score_totals(table, totals_output, "author")
    original_store = VersionStore.store
    monkeypatch.setattr(
        VersionStore,
        "store",
        lambda self, df, label: df.explain("formatted")
        or original_store(self, df, label),
    )

    def get_snapshot_scan_body_flags() -> list[bool]:
        scans = re.findall(
            r"Output \[\d+\]: (.*)\nBatched.*\nLocation: .*-snapshot",
            capsys.readouterr().out,
        )
        return ["body" in columns for columns in scans]

    merge_crawls(table, parse_lines(read_table(spark, odd_dir, "post_lines")))
    assert get_snapshot_scan_body_flags() == [False]
    refresh_score_totals(table, totals_output, "author")
    assert get_snapshot_scan_body_flags() == []
    with_origin(table.read()).explain("formatted")
    assert get_snapshot_scan_body_flags() == [True]


def test_small_upserts_are_compacted_without_rewriting_snapshot(spark, workspace):
    table = KeyedTable(
        workspace.output("table"), "id long, value long", ["id"], max_batches=2
    )
    table.upsert(spark.range(20_000).withColumn("value", F.xxhash64("id")))
    for value in range(3):
        table.upsert(
            spark.range(value, 4, numPartitions=1).withColumn(
                "value", F.lit(value).cast("long")
            )
        )
    assert [version.label for version in table.versions.newest_first()].count(
        "snapshot"
    ) == 1
    assert table.read().count() == 20_000
    assert_same_rows(table.read().filter("id < 4"), [(0, 0), (1, 1), (2, 2), (3, 2)])


def test_failed_upsert_leaves_table_readable(spark, workspace):
    table = KeyedTable(workspace.output("table"), "id long, value long", ["id"])
    assert table.read().count() == 0
    table.upsert(spark.range(2).withColumn("value", F.lit(1).cast("long")))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(3).withColumn(
                "value", F.expr("if(id = 2, raise_error('stopped'), 9L)")
            )
        )
    assert_same_rows(table.read(), [(0, 1), (1, 1)])
    table.upsert(spark.range(1, 3).withColumn("value", F.lit(5).cast("long")))
    assert_same_rows(table.read(), [(0, 1), (1, 5), (2, 5)])


def test_term_counts_from_overlapping_batches_match_full_refit(
    spark, workspace, odd_dir
):
    posts_df = read_raw_posts(spark, odd_dir)
    term_counts = TermCounts(workspace.output("counts"), WordTerms())
    for batch_filter in ("id < 'p5'", "id > 'p3'", "id > 'p3'"):
        term_counts.add(posts_df.filter(batch_filter))
    expected_df = Vocabulary.fit(
        clean_posts(posts_df), WordTerms(), min_posts=2, max_terms=30
    ).table.drop("term_index")
    assert_same_rows(term_counts.vocabulary(2, 30), expected_df)


def test_republishing_run_overwrites_only_that_run(spark, workspace):
    table = RunTable(workspace.result("published"), "run_id string, value double")
    other_run_rows = [
        (run_id, float("nan")) for run_id in ("", "007", "a/b=c *", "ü", "{x}")
    ] * 2
    table.publish(
        spark.createDataFrame(
            [("again", 1.0), ("again", 1.0), *other_run_rows], table.schema
        )
    )
    table.publish(spark.createDataFrame([("again", 2.0)], table.schema))
    assert_same_rows(table.read(), [("again", 2.0), *other_run_rows])
    assert spark.read.parquet(table.output.path).count() == 1 + len(other_run_rows)


def test_output_is_overwritten_only_on_success_and_unmanaged_paths_are_rejected(
    spark, workspace, tmp_path
):
    output = workspace.result("numbers")
    output.store(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        output.store(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) as id")
        )
    assert spark.read.parquet(output.path).count() == 3
    output.store(spark.range(2))
    assert spark.read.parquet(output.path).count() == 2
    assert spark.read.parquet(f"{output.path}.history/*_replaced").count() == 3
    with pytest.raises(FileExistsError):
        workspace.result("numbers", str(tmp_path)).store(spark.range(1))


def test_leaderboard_rerun_preserves_earlier_runs_without_duplicates(
    spark, workspace, odd_dir
):
    runs_df = read_table(spark, odd_dir, "runs")
    predictions_df = predictions(spark, odd_dir)
    update_leaderboard(
        workspace.output("board"), runs_df, predictions_df.filter("run_id != 'gbdt_a'")
    )
    leaderboard_df = update_leaderboard(
        workspace.output("board"), runs_df.filter("model_type = 'gbdt'"), predictions_df
    )
    assert_matches_sql(leaderboard_df, LEADERBOARD, odd_dir)


def test_export_sample_writes_single_csv_with_header(spark, workspace):
    predictions_df = spark.range(50).selectExpr(
        "string(id)", "0.5d as prediction", "id as label"
    )
    output = workspace.result("csv")
    export_sample(predictions_df, output, size=20)
    assert export_sample(predictions_df, output, size=5).count() == 5
    (csv_path,) = Path(output.path).glob("*.csv")
    assert csv_path.read_text().splitlines()[0] == "id,prediction,label"


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    names = [
        *KEYS,
        '"',
        '""',
        "\\",
        '\\"',
        "a\tb",
        "\t",
        "a\r\nb",
        "\r",
        "name",
        "NaN",
        "a,b",
        "\x00",
    ]
    df = spark.createDataFrame(
        [(name, i) for i, name in enumerate(names)], "name string, n long"
    ).coalesce(1)
    write_csv(df, str(tmp_path / "csv"))
    assert_same_rows(read_csv(spark, str(tmp_path / "csv"), df.schema), df)
