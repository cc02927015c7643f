import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postsignal.llm.packing import assemble_sequences, pack_documents
from postsignal.llm.queries import packed_pieces
from postsignal.llm.tables import read_corpus_table
from postsignal.llm.tokenizer import TextEncoder, TokenizerFile
from tests.llm.made_up import documents, generate_words

edge_case_fragments = st.sampled_from(
    [
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\u00a0",
        "\u0301",
        "'s",
        "Σ",
        "İ",
        "<|endoftext|>",
        "12",
    ]
)
edge_case_texts = st.lists(edge_case_fragments | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module")
def by_word() -> TokenizerFile:
    return TokenizerFile.read("word_bpe_49k.json", ignores_spacing=True)


def reference_token_ids(filename: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def assert_contiguous_packing(pieces, sequence_length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, sequence_length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


@settings(max_examples=300, deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=3))
def test_per_word_encoding_matches_full_text_encoding(by_word, texts):
    for actual, expected in zip(
        TextEncoder(by_word).encode(pa.array(texts)), by_word.encode_each(texts)
    ):
        assert actual.tolist() == expected.tolist()


def test_ignores_spacing_rejects_whitespace_sensitive_tokenizer():
    with pytest.raises(ValueError, match="spacing"):
        TokenizerFile.read("byte_bpe_50k.json", ignores_spacing=True)


def test_corpus_pieces_cover_every_token_exactly_once(spark, small_dir):
    texts = dict(
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    ids = dict(
        zip(texts, reference_token_ids("word_bpe_49k.json", list(texts.values())))
    )
    pieces = packed_pieces(spark, small_dir).orderBy("doc_id", "start").collect()
    covered = defaultdict(int)
    assert_contiguous_packing(pieces, 4096)
    for piece in pieces:
        assert (piece.start, piece.doc_tokens) == (
            covered[piece.doc_id],
            len(ids[piece.doc_id]),
        )
        covered[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start : covered[piece.doc_id]], "<u4")
        )
    assert covered == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}


@pytest.mark.parametrize(
    ("name", "ignores_spacing"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, name, ignores_spacing
):
    long_text = " ".join(generate_words(0, 40_000))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
        (5, " \n"),
    ]
    pieces = pack_documents(
        documents(spark, rows),
        TokenizerFile.read(name, ignores_spacing=ignores_spacing),
        2,
        100,
    )
    assert_contiguous_packing(pieces.collect(), 100)
    sequences = (
        assemble_sequences(pieces, pad_id=0, window=100)
        .orderBy("sequence_id")
        .collect()
    )
    token_stream = [
        token
        for row in sequences
        for token in np.frombuffer(row.token_ids, "<u4")[: row.n_tokens]
    ]
    assert token_stream == [
        token
        for ids in reference_token_ids(name, [text for _, text in rows])
        for token in ids
    ]
    packed_doc_ids = [
        piece.doc_id for row in sequences for piece in row.boundaries if not piece.start
    ]
    assert packed_doc_ids == [doc_id for doc_id, _ in rows]


@pytest.mark.parametrize(
    ("n_docs", "expected"),
    [(0, []), (4, [[2] * 4]), (8, [[2] * 8]), (3, [[2] * 3 + [9] * 5])],
)
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, by_word, n_docs, expected
):
    pieces = pack_documents(
        documents(spark, [(doc_id, "") for doc_id in range(n_docs)]), by_word, 2, 8
    )
    sequences = assemble_sequences(pieces, pad_id=9, window=8).collect()
    assert [
        np.frombuffer(row.token_ids, "<u4").tolist() for row in sequences
    ] == expected
