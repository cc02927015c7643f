"""Small input tables of edge-case rows. All names, texts and malformed lines are synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import cycle
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from postsignal.sources.schemas import POST_COLUMNS, TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}

BASE_TIME = datetime(2025, 7, 1, 12, tzinfo=UTC)
WORDS = (
    "kelp brine otter reef tide coral squid the and of null nan x_1 42 größe".split()
)
STOP_WORDS = ("and", "it's", "of", "the")
KEYS = [
    None,
    "",
    "sea",
    "Sea",
    "sea ",
    " ",
    "null",
    'a,"b"',
    "two\nlines",
    "#tag",
    "[deleted]",
    "🐙",
    "\uffee",
]
TIMES = [
    None,
    0,
    -1,
    1_750_000_000_000,
    9_223_372_036,
    -9_223_372_036,
    9_223_372_037,
    2**63 - 1,
    -(2**63),
]
BODIES = [
    None,
    "",
    " \t\n",
    "ab",
    "a b c",
    "kelp\xa0\u2003brine\x1freef\u200btide\x85",
    "```one``````two``` otter ```never closed",
    "see https://example.org/a?b=c and HTTP://EXAMPLE.ORG, http:// or xhttp://y",
    "reef ```\nhttps://example.org\n``` https://example.org/end",
    "ÄÖ İstanbul ΟΔΟΣ ǅ e\u0301e\u0301 ² ٤٢ タスク",
    "Really?! 😂✨🫠 yes... rhythm tsk",
    "it's the OTTER's, \"quoted\" \\ back\r\nslash",
    "x" * 3000,
    "otter reef. " * 700 + "lastword",
]
MALFORMED_LINES = [
    None,
    "",
    " \t",
    "null",
    "42",
    "[]",
    '[{"id": "a"}]',
    "{",
    '{"id": "cut", "body": "o',
    "<html>",
]
EDGE_CASE_JSON_LINES = [
    "{}",
    '{"id": 7}',
    '{"ID": "upper"}',
    '{"id": null}',
    '{"id": "a"} trailing',
    '{"id": "a"}{"id": "b"}',
    '{"id": "a"},{"id": "b"}',
    "{'id': 'single'}",
    ' {"id": "", "ups": "12", "created_utc": 12.0} ',
    '{"id": "types", "subreddit": 1, "author": ["a"], "body": {"a": 1}, "ups": true, "created_utc": "2025-01-01"}',
    '{"ups": -3.0, "created_utc": "-7", "\\u0069d": "escaped", "body": "\\ud83d\\ude02 \\u00c4\\n", "x": {"id": "y"}}',
    '{"id": "range", "ups": 9223372036854775808, "created_utc": -9223372036854775808}',
    '{"id": "fraction", "ups": 1.5, "created_utc": " 12"}',
]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet using the declared schema of the input table ``table_name``."""
    fields = (field.split() for field in TABLES[table_name].split(", "))
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_edge_case_tables(output_dir: Path, **overrides: list[tuple]) -> str:
    for table_name, rows in (make_edge_case_rows() | overrides).items():
        write_table(output_dir / f"{table_name}.parquet", table_name, rows)
    return str(output_dir)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    posts = _make_posts(rng, "p", 120)
    return {
        "posts": posts,
        "post_lines": _make_post_lines(rng),
        "new_posts": _make_new_posts(rng),
        "post_embeddings": _make_embeddings(
            rng, [post[0] for post in posts[5:]] + ["unknown"]
        ),
        "new_post_embeddings": _make_embeddings(
            random.Random(2), [f"n{i}" for i in range(30)] + ["unknown"]
        ),
        "runs": _make_runs(),
        "run_predictions": _make_predictions(rng),
        "run_coefficients": _make_coefficients(rng),
        "run_importances": [("gbdt_b", f"embed_{i}", i % 4) for i in range(25)],
        "token_vectors": [(word, _make_vector(rng)) for word in WORDS[2:]]
        + [("kelp", [1.0]), ("brine", [nan] * 64)],
        "stop_words": [(word,) for word in STOP_WORDS],
    }


def _make_posts(rng: random.Random, id_prefix: str, n: int) -> list[tuple]:
    """Generate posts with skewed keys: one subreddit and one author each account for over a third of the rows."""
    bodies = (
        BODIES
        + BODIES[5:8]
        + [" ".join(rng.choices(WORDS, k=rng.randint(1, 12))) for _ in range(n)]
    )
    timestamps = TIMES + [
        int(BASE_TIME.timestamp()) - rng.randrange(10**7) for _ in range(n - len(TIMES))
    ]
    scores = [None, None, -4, 0, 0, 10**6] + [
        int(rng.paretovariate(0.8)) for _ in range(n - 6)
    ]
    rng.shuffle(timestamps)
    rng.shuffle(scores)
    keys = KEYS + ["sea"] * 7
    return [
        (
            f"{id_prefix}{i}",
            *rng.choices(keys, k=2),
            timestamps[i],
            bodies[i],
            scores[i],
        )
        for i in range(n)
    ]


def _make_post_lines(rng: random.Random) -> list[tuple]:
    posts = (
        _make_posts(rng, "p", 30)
        + _make_posts(rng, "p", 20)
        + _make_posts(rng, "q", 40)
    )
    lines = [
        json.dumps(dict(zip(POST_COLUMNS, post)), ensure_ascii=i % 2 == 0)
        for i, post in enumerate(posts)
    ]
    lines += lines[:5] + MALFORMED_LINES + EDGE_CASE_JSON_LINES
    rng.shuffle(lines)
    return [
        (i, f"dump-{i % 3}", BASE_TIME + timedelta(minutes=rng.randrange(3)), line)
        for i, line in enumerate(lines)
    ]


def _make_new_posts(rng: random.Random) -> list[tuple]:
    rows = [
        (*post[:5], BASE_TIME)
        for post in _make_posts(rng, "n", 40) + _make_posts(rng, "p", 20)[17:]
    ]
    for i, delay in enumerate(
        (timedelta(hours=1), timedelta(hours=1, microseconds=1), timedelta(days=-1))
    ):
        rows.append(
            (
                f"edge{i}",
                "unseen",
                "stranger",
                int(BASE_TIME.timestamp()),
                "zzz qqq",
                BASE_TIME + delay,
            )
        )
    return rows + rows[20:21] * 25


def _make_vector(rng: random.Random) -> list[float]:
    return [rng.gauss(0, 1) for _ in range(64)]


def _make_embeddings(rng: random.Random, ids: list[str]) -> list[tuple]:
    edge_case_vectors = [
        None,
        [],
        [1.0] * 32,
        [0.0] * 64,
        *([1.0] * 63 + [last] for last in (None, nan, inf)),
    ]
    rows = list(zip(ids, edge_case_vectors + [_make_vector(rng) for _ in ids]))
    return rows + rows[:10]


def _make_runs() -> list[tuple]:
    durations = {
        "baseline_a": 1,
        "baseline_b": 2,
        "embed_a": 1,
        "embed_gone": 3,
        "gbdt_a": 5,
        "gbdt_b": 5,
        "gbdt_c": None,
    }
    return [
        (
            run_id,
            run_id.split("_")[0],
            BASE_TIME,
            hours and BASE_TIME + timedelta(hours=hours),
            None,
            0.2,
            True,
            1.5,
        )
        for run_id, hours in durations.items()
    ]


def _make_predictions(rng: random.Random) -> list[tuple]:
    def sample_prediction() -> float | None:
        return (
            rng.choice([None, nan, inf, -inf, -0.5, 1.0])
            if rng.random() < 0.15
            else rng.uniform(0, 9)
        )

    posts, rows = _make_posts(rng, "old", 90), []
    for run_id in (
        "baseline_b",
        "embed_a",
        "gbdt_a",
        "gbdt_b",
        "gbdt_c",
        "unregistered",
    ):
        for *post, body, ups in rng.sample(posts, 80):
            quantiles = [
                sample_prediction() if run_id.startswith("gbdt") else None
                for _ in range(3)
            ]
            rows.append(
                (run_id, *post, body or "", ups, sample_prediction(), 0.0, *quantiles)
            )
    for run_id, n, prediction in (
        ("baseline_a", 3, 5.0),
        ("constant", 3, 4.0),
        ("single", 1, 2.0),
    ):
        rows += [
            (
                run_id,
                f"old{i}",
                "sea",
                "sea",
                0,
                "same",
                5,
                prediction,
                0.0,
                5.0,
                5.0,
                5.0,
            )
            for i in range(n)
        ]
    return rows + rows[250:260] * 3


def _make_coefficients(rng: random.Random) -> list[tuple]:
    features = [
        *WORDS,
        "otter reef",
        "char::ott",
        "char:: re",
        "char::ef ",
        "char::xxxxx",
        "char::😂✨🫠",
        "char::s, ",
    ]
    rows = [
        (
            run_id,
            feature,
            rng.choice([0.25, rng.gauss(0, 1)]),
            rng.uniform(1, 4),
            max_abs,
        )
        for run_id in ("baseline_a", "baseline_b")
        for feature, max_abs in zip(features, cycle([0.5, 1.0, 0.0]))
    ]
    return rows + [
        ("baseline_a", "broken", nan, 1.0, 1.0),
        ("baseline_a", "endless", inf, 1.0, 1.0),
    ]
