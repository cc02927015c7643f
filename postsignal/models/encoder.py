"""Run a pretrained sentence encoder on the executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsignal.operators.batches import Batches, split_batches, map_batches
from postsignal.sources import files

try:
    import onnxruntime
    import tokenizers
except ImportError:
    onnxruntime = tokenizers = None

# Size limit for broadcasting an encoder.
MAX_MODEL_BYTES = 1 << 30


class EncoderUnavailableError(RuntimeError):
    """Raised when the encoder's files or dependencies are missing or unusable."""


class SentenceEncoder(Protocol):
    def encode(self, texts: Sequence[str]) -> np.ndarray:
        """Return a matrix with one embedding per text."""


@dataclass(frozen=True)
class OnnxEncoder:
    """A transformer exported to ONNX, with mean pooling over its token embeddings.

    Texts longer than ``max_tokens`` are encoded in windows, and the mean is taken over all their tokens.
    """

    model: bytes = field(repr=False)
    tokenizer: bytes = field(repr=False)
    max_tokens: int = 256
    batch_size: int = 32

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        max_tokens: int = 256,
        batch_size: int = 32,
    ) -> OnnxEncoder:
        """Read ``model.onnx`` and ``tokenizer.json`` from a folder."""
        if onnxruntime is None:
            raise EncoderUnavailableError(
                "Encoding needs the packages onnxruntime and tokenizers."
            )
        paths = [f"{model_dir}/model.onnx", f"{model_dir}/tokenizer.json"]
        for path in paths:
            if not files.is_file(spark, path):
                raise EncoderUnavailableError(f"No encoder file at {path}")
            if files.size(spark, path) >= MAX_MODEL_BYTES:
                raise EncoderUnavailableError(
                    f"{path} is too large to send to every executor."
                )
        encoder = cls(
            *(files.read_bytes(spark, path) for path in paths), max_tokens, batch_size
        )
        try:
            encoder.encode(["a trial"])
        except Exception as error:
            raise EncoderUnavailableError(
                f"The encoder in {model_dir} does not run: {error}"
            ) from error
        return encoder

    def __reduce__(self) -> tuple[Any, ...]:
        return type(self), (
            self.model,
            self.tokenizer,
            self.max_tokens,
            self.batch_size,
        )

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        encodings = map(self._tokenizer.encode, texts)
        windows = [
            (row, window.ids)
            for row, encoding in enumerate(encodings)
            for window in (encoding, *encoding.overflowing)
        ]
        # Batch windows of similar length together to minimize padding.
        rows, ids = zip(*sorted(windows, key=lambda window: len(window[1])))
        starts = range(0, len(ids), self.batch_size)
        window_sums = np.concatenate(
            [self._sum_tokens(ids[start : start + self.batch_size]) for start in starts]
        )
        sums = np.zeros((len(texts), window_sums.shape[1]))
        np.add.at(sums, list(rows), window_sums)
        n_tokens = np.bincount(rows, [len(window) for window in ids])
        return sums / np.maximum(n_tokens, 1)[:, None]

    def _sum_tokens(self, windows: Sequence[list[int]]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        ids = np.zeros(mask.shape, np.int64)
        ids[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": np.zeros_like(ids),
        }
        vectors = self._session.run(
            None, {spec.name: inputs[spec.name] for spec in self._session.get_inputs()}
        )[0]
        return vectors.sum(axis=1, dtype=np.float64, where=mask[..., None])

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self.tokenizer)
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.max_tokens)
        return tokenizer

    @cached_property
    def _session(self) -> onnxruntime.InferenceSession:
        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs a task on every core.
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        return onnxruntime.InferenceSession(
            self.model, options, providers=["CPUExecutionProvider"]
        )


@dataclass
class _PickledEncoder:
    """Unpickles as an encoder, even if its class was defined in a script that the workers cannot import."""

    pickled: bytes

    def __reduce__(self) -> tuple[Any, ...]:
        return cloudpickle.loads, (self.pickled,)


def encode_posts(
    posts: DataFrame, encoder: SentenceEncoder, normalise: bool = False
) -> DataFrame:
    """Return each cleaned post's ``id`` and ``embedding`` without a shuffle. Each worker loads the encoder once."""
    if len(pickled := cloudpickle.dumps(encoder)) >= MAX_MODEL_BYTES:
        raise EncoderUnavailableError(
            "The encoder is too large to send to every executor."
        )
    broadcast_encoder = posts.sparkSession.sparkContext.broadcast(
        _PickledEncoder(pickled)
    )

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = batch["body"].dictionary_encode()
            vectors = broadcast_encoder.value.encode(texts.dictionary.to_pylist())
            if normalise:
                norms = np.linalg.norm(vectors, axis=1, keepdims=True)
                vectors = vectors / np.where(norms == 0, 1.0, norms)
            unique_embeddings = pa.FixedSizeListArray.from_arrays(
                vectors.astype(np.float32).ravel(), vectors.shape[1]
            )
            embeddings = unique_embeddings.take(texts.indices).cast(
                pa.list_(pa.float32())
            )
            yield pa.record_batch({"id": batch["id"], "embedding": embeddings})

    texts_df = posts.select("id", F.coalesce("body", F.lit("")).alias("body"))
    return map_batches(texts_df, encode_batches, "id string, embedding array<float>")
