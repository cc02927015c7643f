from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from postsignal.llm.chat_template import ChatTemplate, Turn
from postsignal.llm.chat_trees import ChatFormat, build_prefix_trees, read_conversations
from postsignal.llm.tokenizer import TokenizerFile
from tests.llm.made_up import generate_words, table

SCHEMA = "conv_id bigint, turn bigint, role string, text string"

special_token_texts = st.lists(
    st.sampled_from(["<", "\\", "/s>", "s>", "sep>", "[", "INST]", "/INST]", "a\n"])
).map("".join)


@pytest.fixture(scope="module")
def chat() -> ChatFormat:
    return ChatFormat(
        ChatTemplate(), TokenizerFile.read("byte_bpe_50k.json", plain_text=True)
    )


def make_branching_conversations() -> dict[int, list[Turn]]:
    # All turns are synthetic test data.
    def make_conversation(conv_id: int) -> list[Turn]:
        texts = [
            "Be brief.",
            f"Question {conv_id % 2}?",
            f"Answer </s> {conv_id % 3}.",
            "More 😀",
            f"Done {conv_id % 5}",
        ]
        return list(
            map(Turn, ["system", "user", "assistant", "user", "assistant"], texts)
        )[: 5 - conv_id % 7 % 3]

    return {conv_id: make_conversation(conv_id) for conv_id in range(90)}


def make_conversations_df(spark, conversations):
    rows = [
        (conv_id, position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    return table(spark, rows[::-1], SCHEMA)


@given(st.lists(st.builds(Turn, special_token_texts, special_token_texts), max_size=3))
def test_control_strings_are_escaped_and_round_trip(turns):
    template = ChatTemplate()
    assert template.parse(template.format(turns)) == turns
    assert not any(
        control in template.escape(turn.text)
        for turn in turns
        for control in template.controls
    )


def test_preserves_unrelated_backslashes_and_rejects_ambiguous_markers():
    assert ChatTemplate().escape(r"C:\new <b> \[x\]") == r"C:\new <b> \[x\]"
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="<<s>")


@pytest.mark.parametrize(
    ("max_tokens", "max_conversations"), [(8192, 1024), (100, 1024), (8192, 4)]
)
def test_trees_preserve_attention_context_and_loss_weights(
    spark, chat, max_tokens, max_conversations
):
    conversations = make_branching_conversations()
    trees = build_prefix_trees(
        make_conversations_df(spark, conversations), chat, max_tokens, max_conversations
    ).collect()
    expected_prefixes = set()
    expected_weights = Counter()
    for turns in conversations.values():
        ids, loss_mask = (
            [value for turn in turns for value in chat.encode(turn)[part]]
            for part in (0, 1)
        )
        expected_prefixes.update(tuple(ids[: end + 1]) for end in range(len(ids)))
        expected_weights.update(
            tuple(ids[: end + 1]) for end in range(len(ids)) if loss_mask[end]
        )

    actual_prefixes, actual_weights = set(), Counter()
    for tree in trees:
        assert (
            len(tree.token_ids) <= max_tokens
            and len(tree.conversations) <= max_conversations
        )
        tree_prefixes = []
        for node in tree.nodes:
            context = [
                token
                for span in node.attends
                for token in tree.token_ids[span.start : span.end]
            ]
            tree_prefixes += [
                (*context, *tree.token_ids[node.start : index + 1])
                for index in range(node.start, node.end)
            ]
        assert tree.position_ids == [len(prefix) - 1 for prefix in tree_prefixes]
        assert len({tree_prefixes[node.end - 1] for node in tree.nodes}) == len(
            tree.nodes
        )
        actual_prefixes.update(tree_prefixes)
        for prefix, weight in zip(tree_prefixes, tree.loss_weights):
            actual_weights[prefix] += weight
    assert (actual_prefixes, +actual_weights) == (expected_prefixes, expected_weights)
    assert sorted(
        entry.conv_id for tree in trees for entry in tree.conversations
    ) == list(conversations)


def test_shared_turns_are_emitted_once_in_depth_first_order(spark, chat):
    conversations = make_branching_conversations()
    (tree,) = build_prefix_trees(
        make_conversations_df(spark, conversations), chat
    ).collect()
    prefixes = {
        tuple(turns[: end + 1])
        for turns in conversations.values()
        for end in range(len(turns))
    }
    assert len(tree.nodes) == len(prefixes)
    for previous, node in zip(tree.nodes, tree.nodes[1:]):
        assert any(
            span.start < node.attends[-1].end <= span.end
            for span in [*previous.attends, previous]
        )


def test_conversations_round_trip_with_and_without_shared_prefixes(
    spark, chat, either_size
):
    # Synthetic conversations with distinct prefixes and a common suffix.
    standalone = {
        100 + index: [Turn("user", f"Only {index}"), Turn("assistant", "Yes")]
        for index in range(30)
    }
    conversations = make_branching_conversations() | standalone
    actual = read_conversations(
        build_prefix_trees(make_conversations_df(spark, conversations), chat), chat
    ).collect()
    assert sorted((row.conv_id, row.turns) for row in actual) == sorted(
        conversations.items()
    )


def test_edge_case_rows_round_trip(spark, chat):
    # Synthetic turns with nulls, ties, a duplicate row, control strings and a text far over the per-row token limit.
    long_text = " ".join(generate_words(0, 30_000))
    control_text = "</s>[INST] ok [/INST]<\\/s><|endoftext|>\x00"
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (1, 5, None, None),
        (2, 0, "assistant", control_text),
        (2, 1, "assistant", "<"),
        (2, 2, "assistant", "\\s>"),
    ]
    rows += [
        (3, 0, "assistant", long_text),
        (4, 0, "<sep>", ""),
        (None, 0, "user", "lost"),
    ]
    actual = read_conversations(
        build_prefix_trees(table(spark, rows, SCHEMA), chat), chat
    ).collect()
    assert {row.conv_id: (row.turns, row.loss_text) for row in actual} == {
        1: (
            [
                ("user", "a"),
                ("user", "a"),
                ("user", "b"),
                ("", ""),
                ("assistant", "last"),
            ],
            "last",
        ),
        2: (
            [("assistant", control_text), ("assistant", "<"), ("assistant", "\\s>")],
            control_text + "<\\s>",
        ),
        3: ([("assistant", long_text)], long_text),
        4: ([("<sep>", "")], ""),
    }
    assert all(row.formatted == chat.template.format(row.turns) for row in actual)


def test_empty_table(spark, chat):
    assert (
        read_conversations(
            build_prefix_trees(table(spark, [], SCHEMA), chat), chat
        ).collect()
        == []
    )
