"""Merge conversations into prefix trees, so that shared turns are computed only once during training.

Sorting conversations by their turns makes those with a common prefix adjacent, in depth-first order. They are evenly
range-partitioned to avoid skew when most conversations share a first turn. Conversations with a unique first turn
share no prefix and skip this global sort. Each task merges consecutive conversations into trees of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postsignal.llm.chat_template import ChatTemplate, Turn
from postsignal.llm.groups import with_group_aggregates
from postsignal.llm.scratch import materialize
from postsignal.llm.tasks import (
    arrow_schema,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from postsignal.llm.tokenizer import TextEncoder, TokenizerFile
from postsignal.operators.batches import Batches, split_batches, map_batches
from postsignal.operators.sizing import check_size

TREES_SCHEMA = (
    "tree_id bigint, token_ids array<int>, position_ids array<int>, loss_weights array<int>, "
    "nodes array<struct<start: int, end: int, attends: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: bigint, last_node: int>>"
)
CONVERSATIONS_SCHEMA = (
    "conv_id bigint, tree_id bigint, formatted string, "
    "turns array<struct<role: string, text: string>>, loss_text string"
)

ENCODED_BYTES_PER_BATCH = 4 << 20

Interval = tuple[int, int]


@dataclass(frozen=True)
class ChatFormat:
    """A chat template and its tokenizer. The three markers get the token ids just after the tokenizer's vocabulary.

    Regular text never encodes to those ids. Trees round-trip exactly with a lossless (e.g. byte-level) tokenizer.
    """

    template: ChatTemplate
    tokenizer: TokenizerFile

    def __reduce__(self) -> tuple:
        return type(self), (self.template, self.tokenizer)

    @cached_property
    def _encoder(self) -> TextEncoder:
        return TextEncoder(self.tokenizer)

    def encode(self, turn: Turn) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask for a turn."""
        return self.encode_each([turn])[0]

    def encode_each(self, turns: list[Turn]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the token ids and loss mask for each turn in a batch."""
        parts = pa.array(
            [self.template.escape(part) for turn in turns for part in turn],
            pa.large_string(),
        )
        ids, offsets = self._encoder.encode(parts)
        positions = np.column_stack(
            [offsets[:-1:2], offsets[1::2], offsets[2::2]]
        ).ravel()
        ids = np.insert(
            ids.astype(np.int32),
            positions,
            self.tokenizer.n_ids + np.arange(len(positions)) % 3,
        )
        markers = (positions + np.arange(len(positions))).reshape(-1, 3).tolist()
        loss_mask = np.zeros(len(ids), bool)
        for turn, (_, role_end, turn_end) in zip(turns, markers):
            if turn.role in self.template.learned_roles:
                loss_mask[role_end + 1 : turn_end + self.template.learns_to_stop] = True
        return [
            (ids[start : end + 1].copy(), loss_mask[start : end + 1].copy())
            for start, _, end in markers
        ]

    def decode(self, ids: np.ndarray) -> str:
        is_marker = ids >= self.tokenizer.n_ids
        ends = np.append(np.flatnonzero(is_marker), len(ids))
        texts = self.tokenizer.decode_each(
            ids[~is_marker], np.append(0, ends - np.arange(len(ends)))
        )
        markers = [
            self.template.markers[marker]
            for marker in (ids[is_marker] - self.tokenizer.n_ids).tolist()
        ]
        return "".join(text + marker for text, marker in zip(texts, [*markers, ""]))

    def learned_text(self, ids: np.ndarray, loss_mask: np.ndarray) -> str:
        """Decode and unescape the tokens selected by the loss mask, excluding markers."""
        positions = np.flatnonzero(loss_mask & (ids < self.tokenizer.n_ids))
        offsets = np.append(
            np.flatnonzero(run_start_mask(positions - np.arange(len(positions)))),
            len(positions),
        )
        return "".join(
            map(
                self.template.unescape,
                self.tokenizer.decode_each(ids[positions], offsets),
            )
        )


class _EncodedTurn(NamedTuple):
    turn: Turn
    ids: np.ndarray
    is_learned: np.ndarray


@dataclass
class _Node:
    step: _EncodedTurn
    index: int
    start: int
    ancestors: list[Interval]
    uses: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.step.ids)

    def lineage(self) -> list[Interval]:
        """Return the token intervals of the node and its ancestors, merging adjacent intervals."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


@dataclass
class _Tree:
    """A prefix tree built depth-first, so a new conversation can only branch off the most recently added path."""

    nodes: list[_Node] = field(default_factory=list)
    path: list[_Node] = field(default_factory=list)
    conversations: list[tuple[int, int]] = field(default_factory=list)

    @property
    def n_tokens(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def shared_steps(self, turns: list[Turn]) -> list[_EncodedTurn]:
        return [
            node.step
            for node, _ in takewhile(
                lambda pair: pair[0].step.turn == pair[1], zip(self.path, turns)
            )
        ]

    def add(self, conv_id: int, prefix_length: int, suffix: list[_EncodedTurn]) -> None:
        del self.path[prefix_length:]
        for turn in suffix:
            self.nodes.append(
                _Node(
                    turn,
                    len(self.nodes),
                    self.n_tokens,
                    self.path[-1].lineage() if self.path else [],
                )
            )
            self.path.append(self.nodes[-1])
        for node in self.path:
            node.uses += 1
        self.conversations.append((conv_id, self.path[-1].index))

    def as_row(self) -> dict:
        offsets = [
            sum(end - start for start, end in node.ancestors) for node in self.nodes
        ]
        return {
            "tree_id": self.conversations[0][0],
            "token_ids": np.concatenate([node.step.ids for node in self.nodes]),
            "position_ids": concat_ranges(
                np.array(offsets), [len(node.step.ids) for node in self.nodes]
            ).astype(np.int32),
            "loss_weights": np.concatenate(
                [node.step.is_learned * np.int32(node.uses) for node in self.nodes]
            ),
            "nodes": [(node.start, node.end, node.ancestors) for node in self.nodes],
            "conversations": self.conversations,
        }


def build_prefix_trees(
    turns: DataFrame,
    chat_format: ChatFormat,
    max_tokens: int = 8192,
    max_conversations: int = 1024,
) -> DataFrame:
    """Build tokenised prefix trees for training from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each output row holds one or more trees, and its ``tree_id`` is the id of its first conversation. ``token_ids``
    stores each shared turn once, in depth-first order. ``position_ids`` are positions within a conversation.
    ``loss_weights`` count the conversations in which a token contributes to the loss, so the loss equals that of the
    unmerged conversations. ``nodes`` holds each turn's token range; a token attends to earlier tokens in its turn and
    to the ancestor ranges in ``attends``. ``conversations`` maps each conversation to its last node.

    Rows are limited to ``max_conversations`` and ``max_tokens``, but a longer conversation is kept untruncated, in a
    row shared only with its duplicates and prefixes. A null text or role is treated as empty. Turns are ordered by
    turn number (nulls last), then role and text, and duplicate rows are kept as repeated turns. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored, and empty input produces no rows.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in Turn._fields
    )
    conversations = _sort_depth_first(
        turns.dropna(subset="conv_id").select("conv_id", "turn", role, text)
    )
    format_bc = turns.sparkSession.sparkContext.broadcast(chat_format)
    schema = arrow_schema(TREES_SCHEMA)
    return map_batches(
        conversations,
        partial(_build_trees, format_bc, max_tokens, max_conversations, schema),
        TREES_SCHEMA,
    )


def read_conversations(trees: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Each row has the ``formatted`` text, the parsed ``turns``, and ``loss_text``, the unescaped text the loss covers.
    """
    format_bc = trees.sparkSession.sparkContext.broadcast(chat_format)
    schema = arrow_schema(CONVERSATIONS_SCHEMA)

    def decode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            rows = [
                row
                for tree in batch.to_struct_array()
                for row in _decode_conversations(tree, format_bc.value)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    projected = trees.select(
        "tree_id", "token_ids", "loss_weights", "nodes", "conversations"
    )
    return map_batches(projected, decode_batches, CONVERSATIONS_SCHEMA)


def _find_shared_prefix_conversations(turns: DataFrame) -> DataFrame:
    """Return each ``conv_id`` with a first turn (including ties) that occurs more than once as a first turn."""
    hashed = turns.select("conv_id", "turn", F.xxhash64(*Turn._fields).alias("opening"))
    rank = F.rank().over(
        Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"))
    )
    first_turns = materialize(
        hashed.withColumn("place", rank)
        .filter("place = 1")
        .select("conv_id", "opening"),
        "openings",
    )
    with_counts = with_group_aggregates(
        first_turns, "opening", "conv_id", n_uses=(F.sum, F.lit(1))
    )
    return materialize(
        with_counts.filter(F.col("n_uses") > 1).select("conv_id"),
        "related-conversations",
    )


def _sort_depth_first(turns: DataFrame) -> DataFrame:
    """Group turns by ``conv_id`` and sort depth-first. Only conversations with a shared prefix are shuffled again."""
    shared_ids, is_small = check_size(_find_shared_prefix_conversations(turns))
    shared_ids = shared_ids.hint("broadcast" if is_small else "merge")
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct(F.isnull("turn").alias("is_last"), "turn", *Turn._fields)
        )
    )
    path = F.transform("turns", lambda turn: F.xxhash64(turn["role"], turn["text"]))
    with_shared_prefix, without_shared_prefix = (
        turns.join(shared_ids, "conv_id", how)
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
        .withColumn("path", path)
        for how in ("semi", "anti")
    )
    partitioned = with_shared_prefix.repartitionByRange("path", "conv_id").union(
        without_shared_prefix
    )
    return partitioned.sortWithinPartitions("path", "conv_id").drop("path")


def _build_trees(
    format_bc: Broadcast[ChatFormat],
    max_tokens: int,
    max_conversations: int,
    schema: pa.Schema,
    batches: Batches,
) -> Batches:
    tree = _Tree()
    for batch in split_batches(batches, ENCODED_BYTES_PER_BATCH):
        all_turns = list(
            map(
                Turn,
                *(
                    batch["turns"].flatten().field(name).to_pylist()
                    for name in Turn._fields
                ),
            )
        )
        distinct, output_rows = list(dict.fromkeys(all_turns)), []
        encoded = {
            turn: _EncodedTurn(turn, *arrays)
            for turn, arrays in zip(distinct, format_bc.value.encode_each(distinct))
        }
        bounds = pairwise(lengths_to_offsets(batch["turns"].value_lengths()))
        for conv_id, (start, end) in zip(batch["conv_id"].to_pylist(), bounds):
            turns = all_turns[start:end]
            prefix = tree.shared_steps(turns)
            suffix = [encoded[turn] for turn in turns[len(prefix) :]]
            exceeds_max_tokens = (
                suffix
                and tree.n_tokens + sum(len(turn.ids) for turn in suffix) > max_tokens
            )
            if tree.nodes and (
                exceeds_max_tokens or len(tree.conversations) >= max_conversations
            ):
                output_rows.append(tree.as_row())
                tree, prefix, suffix = _Tree(), [], prefix + suffix
            tree.add(conv_id, len(prefix), suffix)
        yield pa.RecordBatch.from_pylist(output_rows, schema)
    if tree.nodes:
        yield pa.RecordBatch.from_pylist([tree.as_row()], schema)


def _decode_conversations(
    tree: pa.StructScalar, chat_format: ChatFormat
) -> Iterator[dict]:
    ids, weights = (
        tree[name].values.to_numpy() for name in ("token_ids", "loss_weights")
    )
    for conversation in tree["conversations"].as_py():
        last_node = tree["nodes"][conversation["last_node"]].as_py()
        indices = np.concatenate(
            [
                np.arange(span["start"], span["end"])
                for span in [*last_node["attends"], last_node]
            ]
        )
        formatted = chat_format.decode(ids[indices])
        yield {
            "conv_id": conversation["conv_id"],
            "tree_id": tree["tree_id"].as_py(),
            "formatted": formatted,
            "turns": [turn._asdict() for turn in chat_format.template.parse(formatted)],
            "loss_text": chat_format.learned_text(ids[indices], weights[indices] > 0),
        }
