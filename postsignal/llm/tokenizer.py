"""Tokenizers in the Hugging Face ``tokenizers`` format, read once and broadcast to the executors."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders, pre_tokenizers

from postsignal.llm.tasks import runs_to_binary, binary_to_runs, lengths_to_offsets

# Limits the broadcast size.
MAX_TOKENIZER_BYTES = 64 << 20
# The library uses about 100 bytes of memory per token while encoding, so texts are encoded in small batches.
# Each text adds a fixed overhead, measured in characters, to the batch size.
CHARACTERS_PER_CALL = 1 << 16
CHARACTERS_PER_TEXT = 100
WORD_CACHE_BYTES = 64 << 20

SPACING_PROBE = " It's 42\tcafés,\n\n(so)  far… "

# Byte-level vocabularies map the space and non-printable Latin-1 bytes to code points starting at 256.
NON_PRINTABLE_BYTES = dict(
    enumerate(
        (byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()), 256
    )
)
# Lookup table by UTF-8 leading byte: true if the character is guaranteed not to be whitespace.
STARTS_WORD = (np.arange(256) > 32) & ~np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class TokenizerFile:
    """The content of a ``tokenizer.json``. It is parsed where it is used, once per process.

    ``ignores_spacing`` says that a text's ids are those of its whitespace-separated words in a row. Each distinct
    word is then encoded once, which is several times faster. With ``plain_text``, the strings of special tokens are
    encoded like any other text.
    """

    content: str
    ignores_spacing: bool = False
    plain_text: bool = False

    @classmethod
    def read(
        cls, name: str, directory: str | None = None, **options: bool
    ) -> TokenizerFile:
        """Read a local file from ``directory`` (default: ``$TOKENIZER_DIR``). Only the driver needs the file."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
        tokenizer = cls(path.read_text(encoding="utf-8"), **options)
        text_ids, per_word_ids = (
            tokenizer.encode_each(texts)[0]
            for texts in ([SPACING_PROBE], SPACING_PROBE.split())
        )
        if tokenizer.ignores_spacing and not np.array_equal(text_ids, per_word_ids):
            raise ValueError(f"{path} does not ignore spacing")
        return tokenizer

    def __reduce__(self) -> tuple:
        return type(self), (self.content, self.ignores_spacing, self.plain_text)

    @cached_property
    def parsed(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.plain_text
        return tokenizer

    @cached_property
    def n_ids(self) -> int:
        return max(self.parsed.get_vocab().values()) + 1

    @cached_property
    def is_byte_level(self) -> bool:
        """Whether each token id maps to a fixed byte sequence and the space before a word always starts a token."""
        tokenizer = self.parsed
        pre_tokenizer = self.parsed.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and isinstance(tokenizer.decoder, decoders.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                re.fullmatch("[!-~]+", token.content)
                and not (token.lstrip or token.rstrip)
                for token in added
            )
        )

    @cached_property
    def _bytes_of_ids(self) -> pa.Array:
        tokens = (
            self.parsed.id_to_token(token_id) or "" for token_id in range(self.n_ids)
        )
        return pa.array(
            [
                token.translate(NON_PRINTABLE_BYTES).encode("latin-1")
                for token in tokens
            ],
            pa.large_binary(),
        )

    def encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` without adding special tokens. Return the flattened token ids and per-text offsets."""
        batch_ids = (
            np.cumsum(np.fromiter(map(len, texts), np.int64) + CHARACTERS_PER_TEXT)
            // CHARACTERS_PER_CALL
        )
        batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
        ids, lengths = [np.zeros(0, "<u4")], []
        for start, end in zip(batch_starts, [*batch_starts[1:], len(texts)]):
            encoded = [
                enc.ids
                for enc in self.parsed.encode_batch_fast(
                    texts[start:end], add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
            lengths.extend(map(len, encoded))
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def decode_each(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each run of ``ids`` to a string."""
        if not self.is_byte_level:
            sequences = [ids[start:end].tolist() for start, end in pairwise(offsets)]
            return self.parsed.decode_batch(sequences, skip_special_tokens=False)
        data, byte_offsets = binary_to_runs(self._bytes_of_ids.take(ids), np.uint8)
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise(byte_offsets[offsets].tolist())
        ]


def _split_keeping_spaces(texts: pa.Array) -> pa.ListArray:
    """Split each text before every space that precedes a word. The split is lossless and zero-copy."""
    data, offsets = binary_to_runs(texts, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces] = STARTS_WORD[data[spaces + 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, offsets), runs_to_binary(data, boundaries)
    )


class TextEncoder:
    """Encodes batches of texts, reusing a size-bounded cache of per-word token ids across batches."""

    def __init__(self, tokenizer: TokenizerFile):
        self.tokenizer = tokenizer
        self.known = pa.record_batch(
            {
                "word": pa.array([], pa.large_string()),
                "ids": pa.array([], pa.large_binary()),
            }
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets like ``encode_each``, treating null texts as empty."""
        texts = texts.fill_null("")
        if self.tokenizer.ignores_spacing:
            word_lists = pc.ascii_split_whitespace(texts)
        elif self.tokenizer.is_byte_level:
            word_lists = _split_keeping_spaces(texts)
        else:
            return self.tokenizer.encode_each(texts.to_pylist())
        words = word_lists.flatten().cast(pa.large_string()).dictionary_encode()
        ids, word_offsets = binary_to_runs(
            self._ids_of(words.dictionary).take(words.indices), "<u4"
        )
        return ids, word_offsets[word_lists.offsets]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # When the cache is full, evict the newer half: the words seen first tend to be the most frequent.
        cache = (
            self.known
            if self.known.nbytes < WORD_CACHE_BYTES
            else self.known[: len(self.known) // 2]
        )
        # Build the hash table on the batch's few words rather than on the whole cache.
        word_indices = pc.index_in(cache["word"], words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices[word_indices[hits]] = hits
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cache) + np.arange(len(uncached_words))
        ids = runs_to_binary(*self.tokenizer.encode_each(uncached_words.to_pylist()))
        self.known = pa.concat_batches(
            [cache, pa.record_batch([uncached_words, ids], cache.schema)]
        )
        return self.known["ids"].take(cache_indices)
