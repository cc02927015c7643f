"""Tests for the prepare job, which ingests files into a complete table and never reuses partial output."""

import json

import pytest
from postsignal.queries.ingestion_sql import MERGED_POSTS
from postsignal.session import session_defaults
from postsignal.settings import ColumnMapping, CrawlTime
from postsignal.sources.dumps import read_source
from tests.compare import assert_same_rows

# Synthetic test data, including deliberately malformed lines.
DUMP_LINES = [
    '{"key": "a", "text": "First ```x``` Try", "score": 1}',
    '{"key": "a", "text": "Second Try", "score": "2", "author": "otter"}',
    '{"key": "b", "text": "cut of',
    "",
    '{"id": "c"}',
]
COLUMN_MAPPING = ColumnMapping(id="key", body="text", ups="score")


@pytest.fixture
def dumps(tmp_path):
    dump_dir = tmp_path / "dumps"
    dump_dir.mkdir()
    (dump_dir / "day-1.jsonl").write_text("\n".join(DUMP_LINES))
    return dump_dir


@pytest.mark.parametrize("split_bytes", ["40", "128m"])
def test_orders_lines_by_path_and_offset_and_parses_crawl_time_from_filename(
    spark, tmp_path, split_bytes
):
    lines_by_day = {
        "2025-03-01": [f"a{i}" for i in range(3)],
        "2025-03-02": [f"b{i}" for i in range(40)],
    }
    for day, lines in reversed(lines_by_day.items()):
        (tmp_path / f"dump-{day}.jsonl").write_text("\n".join(lines))
    with session_defaults(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = read_source(spark, str(tmp_path), CrawlTime(r"dump-(.*)\.jsonl"))
        actual = df.selectExpr(
            "line_id",
            "line",
            "string(date_from_unix_date(int(unix_seconds(fetched_at) / 86400)))",
        )
        expected = [
            (line, day) for day, lines in lines_by_day.items() for line in lines
        ]
        assert_same_rows(
            actual, [(line_id, *row) for line_id, row in enumerate(expected)]
        )
    with pytest.raises(Exception, match="No crawl time"):
        read_source(spark, str(tmp_path), CrawlTime("(never)")).collect()
