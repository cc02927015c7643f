import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postsignal.llm.alignment import Spans, smith_waterman
from postsignal.llm.decontamination import (
    BENCHMARK_BLOCK_BYTES,
    ContaminationSettings,
    find_benchmark_matches,
    drop_contaminated,
)
from postsignal.llm.queries import benchmark_leaks
from postsignal.llm.tables import read_corpus_table
from postsignal.llm.tasks import lengths_to_offsets
from postsignal.session import session_defaults
from tests.llm.made_up import (
    replace_every_nth,
    documents,
    edited,
    generate_words,
    table,
    split_words,
)

sequences = st.lists(st.integers(0, 4), min_size=1, max_size=25)


def local_alignment_score(pattern, passage) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for token in pattern:
        row = [0]
        for column, other in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[column] + (2 if token == other else -1),
                    prev_row[column + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def as_spans(token_lists) -> Spans:
    lengths = np.array([len(tokens) for tokens in token_lists])
    return Spans(np.concatenate(token_lists), lengths_to_offsets(lengths)[:-1], lengths)


def make_benchmark_df(spark, rows):
    text_rows = [
        (item, " ".join(text) if isinstance(text, list) else text)
        for item, text in rows
    ]
    return table(spark, text_rows, "item_id bigint, text string")


def find_leaks_brute_force(texts, items) -> dict[tuple[int, int], int]:
    scores = {
        (doc, item): local_alignment_score(items[item], texts[doc])
        for doc in texts
        for item in items
    }
    return {
        pair: score
        for pair, score in scores.items()
        if score >= ContaminationSettings().least_score(len(items[pair[1]]))
    }


def find_leaks_with_spark(spark, texts, items) -> dict[tuple[int, int], int]:
    matches_df = find_benchmark_matches(
        documents(spark, texts.items()), make_benchmark_df(spark, items.items())
    )
    return {(row.doc_id, row.item_id): row.score for row in matches_df.collect()}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(sequences, sequences), min_size=1, max_size=5))
def test_batched_smith_waterman_matches_reference(pairs):
    patterns, passages = map(as_spans, zip(*pairs))
    for (pattern, passage), score, first, last in zip(
        pairs, *smith_waterman(patterns, passages)
    ):
        assert score == local_alignment_score(pattern, passage)
        assert not score or score == local_alignment_score(
            pattern, passages.values[first : last + 1]
        )


def test_benchmark_matches_agree_with_brute_force_alignment(spark):
    question = "which of the following is true".split()
    items = {
        item: question + generate_words(("item", item), 12 + 6 * item)
        for item in range(8)
    }
    texts = {
        doc: generate_words(doc, 20) + question + generate_words(-doc, 20)
        for doc in range(1, 30)
    }
    for doc in range(30, 70):
        texts[doc] = (
            generate_words(doc, 30)
            + edited(items[doc % 8], doc, (doc - 30) // 4)
            + generate_words(-doc, doc % 5)
        )
    texts |= {doc: items[0] + generate_words(doc, 5) for doc in range(70, 120)}
    texts[120] = items[3] + items[5][:10] + items[7][20:45]
    scores = {
        (doc, item): local_alignment_score(items[item], texts[doc])
        for doc in texts
        for item in items
    }
    expected = {
        pair: score
        for pair, score in scores.items()
        if score >= ContaminationSettings().least_score(len(items[pair[1]]))
    }
    assert {doc for doc, _ in expected} >= {*range(30, 60), *range(70, 121)} and min(
        expected
    )[0] == 30

    docs_df = documents(spark, texts.items())
    benchmark_df = make_benchmark_df(spark, items.items())
    for block_bytes in (BENCHMARK_BLOCK_BYTES.default, 500):
        with session_defaults(spark, {BENCHMARK_BLOCK_BYTES.setting: str(block_bytes)}):
            matches = find_benchmark_matches(docs_df, benchmark_df).collect()
        assert {(row.doc_id, row.item_id): row.score for row in matches} == expected


@pytest.mark.parametrize("n_copies", [1, 1000])
@pytest.mark.parametrize("with_verbatim", [False, True])
def test_detects_edited_and_partial_copies_regardless_of_count(
    spark, n_copies, with_verbatim
):
    items = {0: generate_words("edited", 40), 1: generate_words("quoted", 60)}
    copies = [replace_every_nth(5, items[0]), items[1][25:45]] * n_copies + list(
        items.values()
    ) * with_verbatim
    texts = {
        doc: generate_words(doc, 4) + copy + generate_words(-doc, 3)
        for doc, copy in enumerate(copies)
    }
    expected = find_leaks_brute_force(texts, items)
    assert len(expected) == len(texts)
    assert find_leaks_with_spark(spark, texts, items) == expected


def test_detects_copies_near_threshold_even_without_shared_bigrams(spark):
    items = {
        item: generate_words(("item", item), n_words)
        for item, n_words in enumerate([3, 9, 18, 30, 45, 90])
    }
    items[6] = generate_words("repetitive", 30, ["ka", "lo"])
    copies = []
    for words in items.values():
        copies += [
            replace_every_nth(2, words),
            replace_every_nth(3, words),
            " um ".join(words).split(),
            words[::2],
        ]
        copies += [
            words[:9] + ["um"] * (len(words) + extra_gap) + words[9:]
            for extra_gap in (0, 1)
        ]
        copies += [edited(words, seed, len(words) * seed // 30) for seed in range(30)]
    texts = {
        doc: generate_words(doc, doc % 40) + copy + generate_words(-doc, doc % 7)
        for doc, copy in enumerate(copies)
    }
    expected = find_leaks_brute_force(texts, items)
    assert {item for _, item in expected} == items.keys() and len(expected) < len(texts)
    assert find_leaks_with_spark(spark, texts, items) == expected


def test_detects_verbatim_items_in_corpus_with_correct_spans(spark, data_dir):
    texts = dict(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    items = dict(read_corpus_table(spark, data_dir, "benchmark").collect())
    exact_matches = [
        row for row in benchmark_leaks(spark, data_dir).collect() if row.similarity == 1
    ]
    normalized_texts = {
        doc: f" {' '.join(split_words(text))} " for doc, text in texts.items()
    }
    normalized_items = {
        item: f" {' '.join(split_words(text))} " for item, text in items.items()
    }
    expected = {
        (doc, item)
        for item in items
        for doc in texts
        if normalized_items[item] in normalized_texts[doc]
    }
    assert {(row.doc_id, row.item_id) for row in exact_matches} == expected != set()
    assert all(
        split_words(texts[row.doc_id][row.start : row.end])
        == split_words(items[row.item_id])
        for row in exact_matches
    )


def test_edge_case_rows(spark):
    item = generate_words("item", 30)
    benchmark_df = make_benchmark_df(
        spark, [(1, item), (1, item), (2, None), (3, ""), (4, "?"), (None, "just two")]
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "?"),
        (4, generate_words("long", 300_000) + item),
        (5, item * 3),
        (5, item * 3),
    ]
    rows += [
        (None, "😀 " + " ".join(item).upper()),
        (None, "clean"),
        (6, "Just two."),
        (7, "just two more"),
    ]
    docs_df = documents(spark, rows)
    matches = {
        row.doc_id: row
        for row in find_benchmark_matches(docs_df, benchmark_df).collect()
    }
    assert {doc: row.item_id for doc, row in matches.items()} == {
        4: 1,
        5: 1,
        None: 1,
        6: None,
    }
    assert (matches[None].start, matches[5].end) == (2, len(" ".join(item * 3)))
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert {row.text for row in clean_df.collect()} == {
        None,
        "",
        "?",
        "clean",
        "just two more",
    }


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b c")])
    benchmark_df = make_benchmark_df(spark, [(1, "a b c")])
    assert find_benchmark_matches(docs_df.limit(0), benchmark_df).collect() == []
    assert find_benchmark_matches(docs_df, benchmark_df.limit(0)).collect() == []
    assert (
        find_benchmark_matches(docs_df, make_benchmark_df(spark, [(1, "?")])).collect()
        == []
    )
