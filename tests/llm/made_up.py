"""Synthetic text generators and reference implementations for testing the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ru ne sa ti vo pe du ba zi".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "salt bucket digest score group_id kept words host rule path file original turns chunk _salt".split()


def generate_words(
    seed: object, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def edited(words: list[str], seed: object, n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random substitutions, deletions or insertions."""
    rng, words = random.Random(str(seed)), list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [], [words[index], new_word]]
        )
    return words


def replace_every_nth(nth: int, words: list[str]) -> list[str]:
    """Return a copy of ``words`` with every ``nth`` word replaced."""
    return [
        word if position % nth else f"edit{position}"
        for position, word in enumerate(words, 1)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | list[str] | None]]
) -> DataFrame:
    text_rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return table(spark, text_rows, "doc_id bigint, text string")


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with extra columns to expose name collisions with the operators' internal columns."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema).cache()
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def edit_distance(source: Sequence, target: Sequence) -> int:
    row = np.arange(len(target) + 1)
    offsets = np.arange(len(target) + 1)
    target_hashes = np.array(list(map(hash, target)))
    for item in source:
        is_mismatch = target_hashes != hash(item)
        row = np.concatenate(
            [[row[0] + 1], np.minimum(row[1:] + 1, row[:-1] + is_mismatch)]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
