from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postsignal.llm.alignment import banded_distance, is_within_edit_distance
from postsignal.llm.near_duplicates import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from postsignal.llm.order_minhash import OrderMinHash
from postsignal.llm.queries import near_duplicate_documents
from postsignal.llm.tables import read_corpus_table
from postsignal.llm.words import Characters, Words
from postsignal.session import session_defaults
from tests.llm.made_up import (
    find_connected_components,
    documents,
    edit_distance,
    edited,
    generate_words,
    split_words,
)

sequences = st.lists(st.integers(0, 3), max_size=70).map(
    lambda values: np.array(values, np.uint64)
)


def extract_shingles(text):
    words = split_words(text)
    return (
        [" ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))]
        if words
        else [text or ""]
    )


def find_groups_brute_force(
    texts: dict[int, str | None], threshold: float = 0.8
) -> dict[int, int]:
    """Group near-duplicates by computing the full edit distance for every pair with enough shared shingles."""
    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(set)
    counts = {
        doc_id: Counter(doc_shingles) for doc_id, doc_shingles in shingles.items()
    }
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].add(doc_id)

    def are_similar(a, b):
        max_length = max(len(shingles[a]), len(shingles[b]))
        min_matches = threshold * max_length - 1e-9
        return (
            (counts[a] & counts[b]).total()
            >= min_matches
            <= max_length - edit_distance(shingles[a], shingles[b])
        )

    pairs = {
        pair
        for ids in set(map(frozenset, inverted_index.values()))
        for pair in combinations(sorted(ids), 2)
    }
    return find_connected_components(
        texts, (pair for pair in pairs if are_similar(*pair))
    )


def estimate_sketch_similarity(
    first: list[str], second: list[str], minhash: OrderMinHash
) -> float:
    words = Words.of(Characters.of(pa.array([" ".join(first), " ".join(second)])))
    return np.equal(
        *minhash.sketches(minhash.shingles(words.hashes, words.offsets))
    ).mean()


@settings(max_examples=300, deadline=None)
@given(sequences, sequences, st.integers(0, 6))
def test_threshold_check_is_exact_and_banded_distance_is_upper_bound(
    first, second, slack
):
    distance = edit_distance(first, second)
    assert is_within_edit_distance(first, second, distance)
    assert not is_within_edit_distance(first, second, distance - 1)
    shorter, longer = sorted((first, second), key=len)
    assert not len(shorter) or banded_distance(longer, shorter, slack) >= distance


def test_words_ignore_case_and_punctuation_and_split_han():
    characters = Characters.of(
        pa.array(["Élan, VITAL!", None, "élan\u00a0vital", "漢字ab किताब"])
    )
    words = Words.of(characters)
    assert words.offsets.tolist() == [0, 2, 2, 4, 8]
    assert words.hashes[:2].tolist() == words.hashes[2:4].tolist()
    assert (words.ends - words.starts)[4:].tolist() == [1, 1, 2, 5]


def test_sketch_similarity_reflects_overlap_order_and_repetition():
    minhash = OrderMinHash(n_sketches=3000)
    words = generate_words(1, 1004)
    assert estimate_sketch_similarity(words, words[:804], minhash) == pytest.approx(
        0.8**3, abs=0.03
    )
    assert estimate_sketch_similarity(
        words, words[502:] + words[:502], minhash
    ) == pytest.approx(0.25, abs=0.03)
    assert estimate_sketch_similarity(words, words + words, minhash) == pytest.approx(
        0.5**3, abs=0.03
    )


def make_near_duplicate_corpus() -> dict[int, str]:
    """Build copies above and below the similarity threshold, an edit chain, and unrelated texts sharing a passage."""
    base = generate_words("base", 120)
    passage = generate_words("passage", 70)
    edit_chain = [generate_words("drift", 150)]
    for step in range(12):
        edit_chain.append(edited(edit_chain[-1], step, 3))
    texts = (
        [edited(base, seed, 7 - seed % 7) for seed in range(60)]
        + edit_chain
        + [base] * 5
    )
    texts += [passage + generate_words(("own", i), 25) for i in range(60)] + [
        passage + generate_words(("own", 59), 24)
    ]
    texts += [
        generate_words("swap", 100),
        generate_words("swap", 100)[50:] + generate_words("swap", 100)[:50],
    ]
    texts += [["ha"] * 50, ["ha"] * 55, ["ha"] * 99]
    return {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}


@pytest.mark.parametrize("block", [250_000, 2000])
def test_groups_match_brute_force(spark, request, block):
    if block < BLOCK_SHINGLES.default:
        request.getfixturevalue("as_if_huge")
    texts = make_near_duplicate_corpus()
    with session_defaults(spark, {BLOCK_SHINGLES.setting: str(block)}):
        actual = find_near_duplicate_groups(documents(spark, texts.items())).collect()
    assert {row.doc_id: row.group_id for row in actual} == find_groups_brute_force(
        texts
    )
    assert len(actual) == len(texts) and all(
        row.kept == (row.doc_id == row.group_id) for row in actual
    )


def test_corpus_groups_match_brute_force(spark, data_dir):
    expected = find_groups_brute_force(
        dict(
            read_corpus_table(spark, data_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    assert len(set(expected.values())) < 0.95 * len(expected)
    assert {
        row.doc_id: row.group_id
        for row in near_duplicate_documents(spark, data_dir).collect()
    } == expected


def test_deduplicates_edge_case_rows(spark):
    long_doc = generate_words("long", 200_000)
    typical_doc = generate_words("usual", 50)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "?!"),
        (5, "..."),
        (6, "Two words"),
        (7, "two, WORDS"),
        (8, "two"),
    ]
    rows += [
        (9, long_doc),
        (10, edited(long_doc, 0, 200)),
        (11, typical_doc),
        (11, typical_doc),
        (None, typical_doc),
        (-5, "x"),
        (-5, "y"),
    ]
    docs = documents(spark, rows)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert Counter(row.doc_id for row in deduped.select("doc_id").collect()) == Counter(
        [1, 3, 5, 6, 8, 9, 11, None, -5]
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
