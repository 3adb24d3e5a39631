"""Tokenizer loading and per-task encoders."""

import hashlib
import json
import os
import string
from dataclasses import dataclass
from importlib.metadata import version
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from txrisk.llm.corpus import to_binary_array, get_bytes_and_offsets
from txrisk.session import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 6 * 2**20

_MEMO_WORDS = 1_000_000
_WORDS_PER_CALL = 2048
_SPACE, _LINE_FEED = b" \n"
# UTF-8 lead bytes that never start whitespace. C2 and E1-E3 are excluded because they can start Unicode spaces.
_VISIBLE_LEADS = [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]


def _to_list_array(rows: list[list[int]]) -> pa.ListArray:
    return pa.array(rows, pa.list_(pa.uint32()))


class _SentencePieceEncoder:
    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.vocabulary_size = self._model.vocab_size()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _to_list_array(self._model.encode(texts.to_pylist(), num_threads=1))


class _FullTextEncoder:
    def __init__(self, content: bytes):
        # Disable the library's parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self.vocabulary_size = self._model.get_vocab_size()

    def _ids(self, text: str) -> list[int]:
        return self._model.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _to_list_array([self._ids(text) for text in texts.to_pylist()])


class _WordCachingEncoder(_FullTextEncoder):
    """Encoder that caches token ids per word and produces the same output as full-text encoding.

    Byte-level BPE always starts a new token at a space or line feed that precedes a visible character,
    and at punctuation that follows a letter. The two sides of such a boundary are tokenized independently,
    so texts are split there into words, whose token ids are kept in a bounded cache.
    """

    def __init__(self, content: bytes):
        super().__init__(content)
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._model.get_added_tokens_decoder().items()
        }
        id_to_token = {
            token_id: token for token, token_id in self._model.get_vocab().items()
        } | added_tokens
        self._token_bytes = np.zeros(max(id_to_token) + 1, np.int64)
        self._token_bytes[list(id_to_token)] = [
            len(token) for token in id_to_token.values()
        ]
        self._opens_word = np.isin(np.arange(256), _VISIBLE_LEADS)
        # An added token terminates the preceding whitespace run, which changes how that run is split.
        self._opens_word[[token[0] for token in added_tokens.values()]] = False
        self._is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        # Exclude punctuation that occurs in added tokens, since those tokens must not be split.
        self._closes_word = np.isin(
            np.arange(256),
            list(set(string.punctuation.encode()).difference(*added_tokens.values())),
        )
        self._forget()

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.binary()), _to_list_array([])

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces and line feeds that precede a visible character in the same text."""
        starts = np.zeros(len(data) + 1, bool)
        is_separator = (data == _SPACE) | (data == _LINE_FEED)
        starts[: len(data) - 1][: len(data)] = (
            is_separator[:-1] & self._opens_word[data[1:]]
        )
        starts[offsets - 1] = False
        return starts

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches, then map the token ids back to words using each token's byte length."""
        data, offsets = get_bytes_and_offsets(words)
        is_batch_boundary = ~self._word_starts(data, offsets)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        encoded_batches = (
            self._ids(data[start:end].tobytes().decode())
            for start, end in pairwise(offsets[is_batch_boundary])
        )
        ids = np.fromiter(chain.from_iterable(encoded_batches), np.uint32)
        return pa.ListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right"), ids
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self._words) > _MEMO_WORDS:
            self._forget()
        data, offsets = get_bytes_and_offsets(texts)
        starts = self._word_starts(data, offsets)
        punctuation_idx = np.flatnonzero(self._closes_word[data])
        starts[punctuation_idx[self._is_letter[data[punctuation_idx - 1]]]] = True
        starts[offsets] = True
        word_offsets = np.flatnonzero(starts)
        n_cached = len(self._words)
        # Dictionary indices follow first appearance, so cached words keep their indices and new words are appended.
        dict_encoded = pa.concat_arrays(
            [self._words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(self._words[n_cached:])]
        )
        ids = self._word_ids.take(dict_encoded.indices[n_cached:])
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
        )


def _supports_per_word_encoding(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and set(tokenizers.pre_tokenizers.ByteLevel.alphabet()) <= set(model["vocab"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            set(" \n") & set(token["content"])
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config.get("added_tokens", ())
        )
    )


@dataclass(frozen=True)
class Tokenizer:
    """A ``tokenizers`` (.json) or ``sentencepiece`` (.model) vocabulary file, broadcast to the executors.

    Texts are encoded without truncation and without BOS, EOS or padding tokens. ``digest`` depends on
    both the file contents and the version of the library that reads it.
    """

    digest: str
    content: Broadcast
    kind: type

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "Tokenizer":
        """Load the file ``name`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        content = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
        if name.endswith(".model"):
            library = "sentencepiece"
            encoder_cls = _SentencePieceEncoder
        else:
            library = "tokenizers"
            encoder_cls = (
                _WordCachingEncoder
                if _supports_per_word_encoding(json.loads(content))
                else _FullTextEncoder
            )
        digest = hashlib.sha256(
            f"{library} {version(library)}\n".encode() + content
        ).hexdigest()
        return cls(digest, spark.sparkContext.broadcast(content), encoder_cls)

    def encoder(self):
        """Create a per-task encoder whose ``encode`` method maps non-null texts to lists of token ids."""
        return self.kind(self.content.value)


def flatten_with_eos(ids: pa.ListArray, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate token ids, appending ``eos_id`` to each text, and return the flat array and the text offsets."""
    offsets = ids.offsets.to_numpy().astype(np.int64)
    return np.insert(ids.values.to_numpy(), offsets[1:], eos_id), offsets + np.arange(
        len(offsets)
    )
