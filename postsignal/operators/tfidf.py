"""Vocabularies and TF-IDF weights for word and character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.operators.batches import (
    Batches,
    to_list_array,
    split_batches,
    map_batches,
)
from postsignal.operators.chunks import map_chunks
from postsignal.operators.ranking import with_row_number, with_running_total
from postsignal.operators.sizing import TableSize, measure_table_size, size_aggregates
from postsignal.operators.terms import (
    CharTerms,
    Terms,
    TermTable,
    WordTerms,
    feature_name,
)
from postsignal.session import checkpoint, run_concurrently
from postsignal.settings import VocabularySettings
from postsignal.sources import files

# Spark's monotonically_increasing_id stores the row number in the lower 33 bits and the partition ID above them.
PARTITION_SHIFT = 33

# A limit gathers the top rows of every partition in a single task, so larger limits are applied by rank instead.
MAX_TOP_TERMS = 10_000


def select_terms(
    totals: DataFrame, min_posts: int = 1, max_terms: int | None = None
) -> DataFrame:
    """Filter terms by minimum document frequency and keep up to ``max_terms`` of the most frequent."""
    eligible = totals.filter(F.col("n_posts") >= min_posts)
    if max_terms is None:
        return eligible
    if max_terms <= MAX_TOP_TERMS:
        return eligible.orderBy(F.desc("occurrences"), "term").limit(max_terms)
    return (
        rank_terms(eligible)
        .filter(F.col("position") <= max_terms)
        .select(eligible.columns)
    )


def rank_terms(totals: DataFrame) -> DataFrame:
    """Add a 1-based ``position`` by descending occurrences, breaking ties in code-point order."""
    with_sort_key = totals.withColumn("rarity", -F.col("occurrences"))
    return with_row_number(with_sort_key, [], ["rarity", "term"], "position").drop(
        "rarity"
    )


def with_coverage(ranked: DataFrame) -> DataFrame:
    """Add ``coverage``, the cumulative share of all occurrences up to and including each ``position``."""
    cumulative = with_running_total(ranked, [], ["position"], F.col("occurrences"))
    return cumulative.select(
        *ranked.columns, (F.col("through") / F.col("total")).alias("coverage")
    )


def with_idf(totals: DataFrame, n_posts: int) -> DataFrame:
    """Add each term's smoothed inverse document frequency in a corpus of ``n_posts``."""
    return totals.withColumn("idf", F.log((1 + n_posts) / (1 + F.col("n_posts"))) + 1)


def _with_term_index(terms: DataFrame) -> tuple[DataFrame, TableSize]:
    """Assign a 0-based ``term_index`` in code-point order, using a distributed sort and per-partition offsets."""
    ordered = checkpoint(
        terms.orderBy("term").withColumn("term_index", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("term_index", PARTITION_SHIFT)
    partition_stats = (
        ordered.groupBy(partition_id.alias("number"))
        .agg(*size_aggregates(ordered))
        .collect()
    )
    sizes = {row.number: row.n_rows for row in partition_stats}
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0)
    )
    indexed = ordered.withColumn(
        "term_index",
        F.lit(offsets)[partition_id] + F.col("term_index") % 2**PARTITION_SHIFT,
    )
    return indexed, TableSize.of(
        terms.sparkSession,
        sum(sizes.values()),
        sum(row.n_bytes for row in partition_stats),
    )


class Vocabulary:
    """A term extractor and a materialized table of each selected ``term``, its ``idf`` and any extra columns."""

    def __init__(self, terms: Terms, table: DataFrame, size: TableSize | None = None):
        self.terms = terms
        self.table = table
        self._known_size = size

    @classmethod
    def fit(
        cls,
        posts: DataFrame,
        terms: Terms,
        min_posts: int = 1,
        max_terms: int | None = None,
    ) -> Vocabulary:
        selected = select_terms(terms.totals(posts), min_posts, max_terms)
        (table, size), n_posts = run_concurrently(
            posts.sparkSession, partial(_with_term_index, selected), posts.count
        )
        return cls(terms, with_idf(table, n_posts), size)

    @classmethod
    def numbered(cls, terms: Terms, table: DataFrame) -> Vocabulary:
        """Build a vocabulary from ``table``, assigning each row a ``term_index``."""
        return cls(terms, *_with_term_index(table))

    @cached_property
    def size(self) -> TableSize:
        return self._known_size or measure_table_size(self.table)

    def with_table(self, table: DataFrame) -> Vocabulary:
        """Return a copy backed by ``table``, which must contain the same terms."""
        return Vocabulary(self.terms, table, self.size)

    def save(self, folder: str) -> None:
        self.table.write.parquet(f"{folder}/terms")
        metadata = {
            "block": self.terms.block,
            **asdict(self.terms),
            "schema": self.table.schema.toDDL(),
        }
        files.write_json(self.table.sparkSession, f"{folder}/vocabulary.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Vocabulary:
        metadata = files.read_json(spark, f"{folder}/vocabulary.json")
        sizes = tuple(metadata["sizes"])
        terms = (
            WordTerms(tuple(metadata["stop_words"]), sizes)
            if metadata["block"] == "word"
            else CharTerms(sizes)
        )
        return cls(
            terms, spark.read.schema(metadata["schema"]).parquet(f"{folder}/terms")
        )

    def weigh(
        self, posts: DataFrame, keep: Sequence[str], vocab_col: str = "term"
    ) -> DataFrame:
        """Return each post's ``keep`` columns and its TF-IDF vector as two parallel arrays in term order.

        ``weight`` is count times IDF, L2-normalized. The other array holds the vocabulary's ``vocab_col`` values.
        """

        def to_arrays(blocks: list[Weights], n_posts: int) -> list[pa.Array]:
            (block,) = blocks
            return [
                to_list_array(values, block.row, n_posts)
                for values in (block.column(vocab_col), block.weight)
            ]

        output_types = {
            vocab_col: f"array<{dict(self.table.dtypes)[vocab_col]}>",
            "weight": "array<double>",
        }
        return TfidfBundle([self]).derive(posts, keep, to_arrays, output_types)

    def entries(self, posts: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the matrix in long format: ``keep``, ``term`` and ``weight`` per post and in-vocabulary term."""
        return self.weigh(posts, keep).select(
            *keep, F.inline(F.arrays_zip("term", "weight"))
        )

    @property
    def without_counts(self) -> DataFrame:
        return self.table.drop("occurrences", "n_posts")

    @cached_property
    def on_executors(self) -> Broadcast[TermTable]:
        """The vocabulary table as a broadcast variable, sorted by term."""
        if not self.size.is_small:
            raise ValueError(
                f"A vocabulary of {self.size.rows} terms is too large to broadcast."
            )
        return self.table.sparkSession.sparkContext.broadcast(
            TermTable(self.without_counts.toArrow().sort_by("term"))
        )


class Weights(NamedTuple):
    """Sparse TF-IDF entries for a batch of posts and one vocabulary ``table``, sorted by ``row`` and ``term``."""

    table: pa.Table
    row: np.ndarray
    term: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, terms: Terms, vocabulary: TermTable) -> Weights:
        row, term, counts = terms.find(batch[terms.block]).among(vocabulary).per_row()
        raw_weights = counts * vocabulary.table["idf"].to_numpy()[term]
        return cls(
            vocabulary.table,
            row,
            term,
            raw_weights / row_norms(row, raw_weights, batch.num_rows)[row],
        )

    def column(self, name: str) -> pa.Array:
        """Look up the vocabulary column ``name`` for each entry."""
        return self.table[name].take(self.term).combine_chunks()


def row_norms(row: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Return the L2 norm of each row, replacing zero norms with 1."""
    norms = np.sqrt(np.bincount(row, values * values, n_rows))
    return np.where(norms == 0, 1.0, norms)


@dataclass
class TfidfBundle:
    """Vocabularies whose TF-IDF matrices are L2-normalized separately and stacked horizontally."""

    vocabularies: list[Vocabulary]

    @classmethod
    def fit(
        cls,
        posts: DataFrame,
        stop_words: Sequence[str],
        settings: VocabularySettings = VocabularySettings(),
    ) -> TfidfBundle:
        word_terms = WordTerms(tuple(stop_words), settings.word_ngrams)
        tasks = [
            partial(
                Vocabulary.fit,
                posts,
                word_terms,
                settings.min_word_posts,
                settings.max_words,
            )
        ]
        if settings.use_chars:
            tasks.append(
                partial(
                    Vocabulary.fit,
                    posts,
                    CharTerms(settings.char_ngrams),
                    1,
                    settings.max_chars,
                )
            )
        return cls(run_concurrently(posts.sparkSession, *tasks))

    def __iter__(self) -> Iterator[Vocabulary]:
        return iter(self.vocabularies)

    @property
    def kinds(self) -> list[Terms]:
        return [vocab.terms for vocab in self]

    @property
    def is_small(self) -> bool:
        return all(vocab.size.is_small for vocab in self)

    def tables(self) -> dict[Terms, DataFrame]:
        return {vocab.terms: vocab.without_counts for vocab in self}

    def numbered_throughout(self) -> TfidfBundle:
        """Return a copy with ``term_index`` offset so that it is contiguous across vocabularies."""
        reindexed, offset = [], 0
        for vocab in self:
            reindexed.append(
                vocab.with_table(
                    vocab.table.withColumn("term_index", F.col("term_index") + offset)
                )
            )
            offset += vocab.size.rows
        return TfidfBundle(reindexed)

    def save(self, folder: str) -> None:
        tasks = (
            partial(vocab.save, f"{folder}/{i}-{vocab.terms.block}")
            for i, vocab in enumerate(self.vocabularies)
        )
        run_concurrently(self.vocabularies[0].table.sparkSession, *tasks)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TfidfBundle:
        names = files.list_names(spark, folder)
        if not names:
            raise FileNotFoundError(f"No vocabularies in {folder}")
        return cls(
            run_concurrently(
                spark,
                *(
                    partial(Vocabulary.load, spark, f"{folder}/{name}")
                    for name in names
                ),
            )
        )

    def derive(
        self,
        posts: DataFrame,
        keep: Sequence[str],
        compute_columns: Callable[[list[Weights], int], list[pa.Array | np.ndarray]],
        output_types: Mapping[str, str],
    ) -> DataFrame:
        """Return the ``keep`` columns plus the derived columns in ``output_types``. Post ids must be unique.

        ``compute_columns`` receives a batch's weights for each vocabulary and its row count. Small vocabularies
        are broadcast to avoid shuffling the posts. With large ones, posts are partitioned into chunks.
        """
        extractors = self.kinds
        names = [*keep, *output_types]
        passthrough_types = {
            name: posts.schema[name].dataType.simpleString() for name in keep
        }
        schema = ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in {**passthrough_types, **output_types}.items()
        )

        def transform(batches: Batches, tables: list[TermTable]) -> Batches:
            for batch in batches:
                arrays = compute_columns(
                    [Weights.of(batch, *pair) for pair in zip(extractors, tables)],
                    batch.num_rows,
                )
                yield pa.record_batch(
                    [*(batch[name] for name in keep), *arrays], names=names
                )

        if not self.is_small:
            return map_chunks(posts, keep, self.tables(), transform, schema)
        broadcasts = [vocab.on_executors for vocab in self]
        df = posts.select(*keep, *(e.source() for e in extractors))
        return map_batches(
            df,
            lambda batches: transform(
                split_batches(batches), [b.value for b in broadcasts]
            ),
            schema,
        )

    def entries(self, posts: DataFrame) -> DataFrame:
        """Return the matrices in long format: ``id``, ``feature``, ``block`` and ``weight``."""
        block_dfs = [
            vocab.entries(posts, ["id"]).select(
                "id",
                feature_name(vocab.terms, F.col("term")).alias("feature"),
                F.lit(vocab.terms.block).alias("block"),
                "weight",
            )
            for vocab in self.vocabularies
        ]
        return reduce(DataFrame.union, block_dfs)
