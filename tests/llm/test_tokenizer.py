import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postsignal.llm.tokenizer import TextEncoder, TokenizerFile

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "it",
    "'",
    "'s",
    "ll",
    "42",
    ".",
    "é",
    "ж",
    "語",
    "😀",
    "\x00",
    "<|endoftext|>",
]

whitespace_texts = st.lists(
    st.sampled_from(TEXT_FRAGMENTS)
    | st.sampled_from(WHITESPACE_CHARS)
    | st.text(max_size=2)
).map("".join)


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(TokenizerFile.read("byte_bpe_50k.json", plain_text=True))


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(whitespace_texts, max_size=4))
def test_cached_word_encoding_matches_full_text_encoding_and_round_trips(
    encoder, texts
):
    assert encoder.tokenizer.is_byte_level
    ids, offsets = encoder.encode(pa.array(["left out", *texts], pa.string())[1:])
    expected_ids, expected_offsets = encoder.tokenizer.encode_each(texts)
    assert (ids.tolist(), offsets.tolist()) == (
        expected_ids.tolist(),
        expected_offsets.tolist(),
    )
    assert encoder.tokenizer.decode_each(ids, offsets) == texts


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_decoding_matches_tokenizers_library_for_every_id(name):
    tokenizer = TokenizerFile.read(name)
    ids = np.arange(tokenizer.n_ids)
    expected = tokenizer.parsed.decode_batch(
        ids[:, None].tolist(), skip_special_tokens=False
    )
    assert tokenizer.decode_each(ids, np.arange(len(ids) + 1)) == expected


def test_falls_back_to_full_text_encoding_when_tokens_can_span_words(encoder):
    config = json.loads(encoder.tokenizer.content)
    config["added_tokens"][0]["rstrip"] = True
    tokenizer = TokenizerFile(json.dumps(config))
    texts = ["one<|endoftext|> two"]
    assert not tokenizer.is_byte_level
    assert (
        TextEncoder(tokenizer).encode(pa.array(texts))[0].tolist()
        == tokenizer.encode_each(texts)[0].tolist()
    )
