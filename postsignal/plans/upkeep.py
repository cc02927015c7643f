"""Incremental updates to stored posts, score statistics and term counts as new crawls and posts arrive."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsignal.functions.text import clean_text
from postsignal.operators.lines import (
    CRAWL_ORDER,
    accepted,
    clean_posts,
    get_latest_crawls,
)
from postsignal.operators.splits import labelled
from postsignal.operators.target_stats import KEYS, score_totals, update_totals
from postsignal.operators.terms import TERM_TOTALS_SCHEMA, Terms, merge_term_totals
from postsignal.operators.tfidf import select_terms, with_idf
from postsignal.plans.workspace import Workspace
from postsignal.session import run_concurrently
from postsignal.sources.keyed_table import KeyedTable
from postsignal.sources.schemas import POSTS
from postsignal.sources.versions import VersionStore

# Previous values stored with an upserted post, so the replaced row can be subtracted from saved totals.
REPLACED_POST_SCHEMA = "subreddit string, author string, ups bigint"


def posts_table(versions: VersionStore) -> KeyedTable:
    """Return the table holding the latest crawl of each cleaned post. Uncrawled posts have a null ``line_id``."""
    schema = f"{POSTS}, line_id bigint, fetched_at timestamp, origin string, replaced struct<{REPLACED_POST_SCHEMA}>"
    return KeyedTable(versions, schema, ["id"])


def seed_posts(table: KeyedTable, posts: DataFrame) -> None:
    """Seed the table with cleaned posts, which must have unique IDs. No-op if the table already has a version."""
    if not table.version():
        table.upsert(posts)


def merge_crawls(table: KeyedTable, parsed_lines: DataFrame) -> None:
    """Upsert accepted lines, regardless of batching or arrival order. Late data never overwrites a newer crawl.

    A single left join identifies the newer lines, their origin and the rows they replace, without reading stored text.
    """
    existing = table.read().select(
        "id",
        F.struct(*CRAWL_ORDER).alias("stored_crawl"),
        F.coalesce("origin", F.lit("updated")).alias("origin"),
        F.struct(*KEYS, "ups").alias("replaced"),
    )
    is_newer = F.col("replaced").isNull() | (
        F.struct(*CRAWL_ORDER) >= F.col("stored_crawl")
    )
    upserts = (
        get_latest_crawls(accepted(parsed_lines))
        .join(existing, "id", "left")
        .filter(is_newer)
        .drop("stored_crawl")
    )
    table.upsert(
        upserts.withColumn("body", clean_text(F.col("body"))).fillna(
            "inserted", "origin"
        )
    )


def with_origin(merged_posts: DataFrame) -> DataFrame:
    """Fill null ``origin`` values so each ``posts_table`` row is ``kept`` (as seeded), ``updated`` or ``inserted``."""
    return merged_posts.fillna("kept", "origin")


def save_key_totals(workspace: Workspace, posts: DataFrame) -> dict[str, DataFrame]:
    """Save the ``score_totals`` of the labelled posts by subreddit and by author, and return the saved copies."""
    save_tasks = [
        partial(
            workspace.output(f"{key}_totals").store, score_totals(labelled(posts), key)
        )
        for key in KEYS
    ]
    return dict(zip(KEYS, run_concurrently(workspace.spark, *save_tasks)))


def refresh_score_totals(
    table: KeyedTable, totals_store: VersionStore, key: str
) -> DataFrame:
    """Incrementally refresh and return the saved ``score_totals`` of a posts table.

    Totals are labelled with their source table version, and only posts written after that version are read.
    Their previous values are subtracted and their new values added, so reruns do not double-count.
    """
    snapshot = totals_store.newest()
    current_version = table.version()
    saved_version = int(snapshot.label) if snapshot else 0
    recomputed = score_totals(table.read(), key)
    if not saved_version:
        return totals_store.store(recomputed, label=str(current_version))
    totals = totals_store.spark.read.schema(recomputed.schema).parquet(snapshot.path)
    if saved_version == current_version:
        return totals
    added = table.written_after(saved_version)
    removed = added.filter(F.col("replaced").isNotNull()).select("replaced.*")
    return totals_store.store(
        update_totals(totals, removed, added, key), label=str(current_version)
    )


@dataclass
class TermCounts:
    """Persisted totals for all terms in a growing corpus, including rare terms, and the IDs of the counted posts."""

    versions: VersionStore
    terms: Terms

    def add(self, posts: DataFrame) -> None:
        """Add term counts from raw posts, skipping posts already counted. Post IDs must be unique."""
        spark = self.versions.spark
        snapshot = self.versions.newest()
        if snapshot:
            posts = posts.join(self._counted_ids(), "id", "left_anti")
        totals = self.terms.totals(clean_posts(posts))
        if snapshot:
            totals = merge_term_totals(totals.unionByName(self._totals()))
        with self.versions.add() as folder:
            run_concurrently(
                spark,
                lambda: totals.write.parquet(f"{folder}/totals"),
                lambda: posts.select("id").write.parquet(f"{folder}/ids"),
            )

    def vocabulary(self, min_posts: int, max_terms: int | None) -> DataFrame:
        """Build the same vocabulary as a full-corpus fit from the saved totals, without reading any text."""
        return with_idf(
            select_terms(self._totals(), min_posts, max_terms),
            self._counted_ids().count(),
        )

    def _totals(self) -> DataFrame:
        return self.versions.spark.read.schema(TERM_TOTALS_SCHEMA).parquet(
            f"{self.versions.current_path()}/totals"
        )

    def _counted_ids(self) -> DataFrame:
        folders = (f"{version.path}/ids" for version in self.versions.newest_first())
        return self.versions.spark.read.schema("id string").parquet(*folders)
