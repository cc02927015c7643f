"""Tests for sentence encoder windowing, batching and pooling, with a lookup table in place of a transformer."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
import tokenizers
from postsignal.models.encoder import EncoderUnavailableError, OnnxEncoder
from postsignal.models.linear import LinearModel
from postsignal.plans.model_input import encode, find_embeddings
from postsignal.queries.embeddings import encode_post_texts
from postsignal.queries.inputs_sql import CLEANED_POSTS
from tests.compare import assert_same_rows, run_sql

TOKENS = ["[UNK]", "kelp", "reef", "otter"]
VECTORS = np.array([[9.0, 9.0], [1.0, 0.0], [0.0, 2.0], [-4.0, 8.0]])


class FakeOnnxSession:
    def __init__(self, *_, **__):
        self.shapes = []

    def get_inputs(self):
        return [SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")]

    def run(self, _, inputs):
        self.shapes.append(inputs["attention_mask"].shape)
        return [VECTORS[inputs["input_ids"]]]


def test_pools_long_texts_without_truncation_and_ignores_padding(monkeypatch):
    session = FakeOnnxSession()
    monkeypatch.setattr(
        pytest.importorskip("onnxruntime"), "InferenceSession", lambda *_, **__: session
    )
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel(dict(zip(TOKENS, range(4))), "[UNK]")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    encoder = OnnxEncoder(b"", tokenizer.to_str().encode(), max_tokens=4, batch_size=3)
    actual = encoder.encode(["kelp " * 9 + "otter", "", "reef", "kelp reef"])
    assert actual == pytest.approx(np.array([[0.5, 0.8], [0, 0], [0, 2], [0.5, 1]]))
    assert np.max(session.shapes, axis=0).tolist() == [3, 4]


@pytest.mark.parametrize("normalise, kelp", [(False, [4.0, 0.0]), (True, [1.0, 0.0])])
def test_stores_embeddings_by_id_for_training(spark, workspace, normalise, kelp):
    class LengthEncoder:
        def encode(self, texts):
            return np.array([[len(text), 0.0] for text in texts])

    posts = spark.createDataFrame(
        [("a", "kelp"), ("b", None), ("c", "kelp")], "id string, body string"
    ).coalesce(1)
    encode(workspace, posts, LengthEncoder(), normalise)
    assert_same_rows(
        find_embeddings(workspace), [("a", kelp), ("b", [0.0, 0.0]), ("c", kelp)]
    )


def test_load_raises_on_missing_encoder(spark, tmp_path):
    with pytest.raises(EncoderUnavailableError):
        OnnxEncoder.load(spark, str(tmp_path))


def test_embeddings_match_normalised_pooled_token_vectors(spark, data_dir, either_size):
    actual = dict(encode_post_texts(spark, data_dir).collect())
    bodies = dict(
        zip(
            *run_sql(f"select id, body from {CLEANED_POSTS}", data_dir)
            .to_pydict()
            .values()
        )
    )
    vectors = dict(zip(*run_sql("from token_vectors", data_dir).to_pydict().values()))
    oov_fallback = [np.mean(list(vectors.values()), axis=0)]
    assert actual.keys() == bodies.keys()
    for post_id, body in bodies.items():
        total = np.sum(
            [vectors[word] for word in re.split(r"\W+", body) if word in vectors]
            or oov_fallback,
            axis=0,
        )
        assert np.allclose(actual[post_id], total / np.linalg.norm(total), atol=1e-4)
