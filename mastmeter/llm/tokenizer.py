"""Encode text as token ids using a vocabulary file: `.json` for the tokenizers library, `.model` for sentencepiece."""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib.metadata import version
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from mastmeter.llm.arrays import Ragged, lengths_to_offsets

# Returns the token ids of each text, without BOS/EOS tokens, truncation or padding. A null text yields no ids.
Encoder = Callable[[pa.Array], Ragged]

TOKEN_ID_DTYPE = np.dtype("<u4")

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}

# Number of words whose token ids are cached per task (about 70 MB).
_WORD_CACHE_SIZE = 1_500_000
_WORDS_PER_CALL = 200

# A byte-level tokenizer splits at a space or newline after non-whitespace, and at a period or comma after a letter.
_BLANKS, _STOPS = b" \n", b".,"
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = b"\xc2\x9a\xa0\x80\x81"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the local TOKENIZER_DIR."""
    if directory is None and "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("set TOKENIZER_DIR to the folder with the vocabulary files")
    return (
        f"{directory or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


@dataclass(frozen=True)
class Tokenizer:
    """The contents of a vocabulary file, serialized with each task so executors need no access to the file."""

    library: str
    definition: bytes

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Tokenizer":
        extension = os.path.splitext(path)[1]
        if extension not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"a vocabulary file ends in one of {', '.join(_LIBRARY_BY_EXTENSION)}, unlike {path}"
            )
        return cls(
            _LIBRARY_BY_EXTENSION[extension],
            bytes(spark.read.format("binaryFile").load(path).first()["content"]),
        )

    @property
    def digest(self) -> str:
        """A SHA-256 digest of the vocabulary and the tokenizer library's name and version."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.definition
        ).hexdigest()

    def encoder(self) -> Encoder:
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_proto=self.definition, num_threads=1)
            return lambda texts: _to_ragged(model.encode(_to_strings(texts)))

        from tokenizers import Tokenizer as Pipeline

        pipeline = Pipeline.from_buffer(self.definition)
        pipeline.no_truncation()
        pipeline.no_padding()
        # Spark allocates one core per task, but the library would start a thread for every core on the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"

        def encode(texts: list[str]) -> Ragged:
            return _to_ragged(
                [
                    pipeline.encode_batch_fast([text], add_special_tokens=False)[0].ids
                    for text in texts
                ]
            )

        token_lengths = _get_token_byte_lengths(json.loads(self.definition))
        return (
            (lambda texts: encode(_to_strings(texts)))
            if token_lengths is None
            else _CachingWordEncoder(encode, token_lengths)
        )


def _to_strings(texts: pa.Array) -> list[str]:
    return texts.fill_null("").to_pylist()


def _to_ragged(id_lists: list[list[int]]) -> Ragged:
    offsets = lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))
    return Ragged(
        np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE, offsets[-1]), offsets
    )


def _get_token_byte_lengths(definition: dict) -> np.ndarray | None:
    """Return each token's byte length for plain byte-level BPE, which can encode word by word, or None otherwise."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            byte in _BLANKS + _STOPS
            for token in added_tokens
            for byte in token["content"].encode()
        )
    )
    if not is_plain_bpe:
        return None
    length_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    length_by_id |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [length_by_id.get(token_id, 0) for token_id in range(max(length_by_id) + 1)]
    )


class _CachingWordEncoder:
    """Produces the same token ids as `encode`, but caches them so each distinct word is encoded only once.

    A word starts at its leading whitespace, or at a period or comma. No token spans such a boundary.
    """

    def __init__(
        self, encode: Callable[[list[str]], Ragged], token_lengths: np.ndarray
    ):
        self._encode = encode
        self._widths = token_lengths
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array([], pa.binary())

    def __call__(self, column: pa.Array) -> Ragged:
        texts = Ragged.of(column)
        boundaries = _find_word_boundaries(texts)
        words = Ragged(texts.values, boundaries).as_binary().dictionary_encode()
        ids_by_word = Ragged.of(
            self._look_up(words.dictionary).take(words.indices), TOKEN_ID_DTYPE
        )
        return Ragged(
            ids_by_word.values,
            ids_by_word.offsets[np.searchsorted(boundaries, texts.offsets)],
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word as bytes, encoding and caching any cache misses."""
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        # Hashing the few requested words and probing with the many cached ones is faster than the reverse.
        positions = (
            pc.index_in(self._words, distinct_words)
            .fill_null(len(distinct_words))
            .to_numpy()
        )
        cache_indices = np.full(len(distinct_words) + 1, -1)
        cache_indices[positions] = np.arange(len(positions))
        if len(misses := np.flatnonzero(cache_indices[:-1] < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        return self._ids.take(cache_indices[:-1])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating most of them to halve the cost, then split the ids per word by byte offset."""
        word_bytes = Ragged.of(words)
        is_joinable = _isin(
            word_bytes.values[word_bytes.starts], _BLANKS
        ) & ~_may_follow_space(word_bytes.values, word_bytes.offsets[1:])
        order = np.argsort(~is_joinable, kind="stable")
        num_joinable = is_joinable.sum()
        reordered = Ragged.of(words.take(order))
        chunks = Ragged(
            reordered.values,
            np.append(
                reordered.offsets[:num_joinable:_WORDS_PER_CALL],
                reordered.offsets[num_joinable:],
            ),
        )
        ids = self._encode(_to_strings(chunks.as_binary().cast(pa.string()))).values
        ids_by_word = Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._widths[ids]), reordered.offsets),
        )
        return ids_by_word.as_binary().take(order.argsort())


def _isin(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == byte for byte in byte_values])


def _may_follow_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    last_byte = data.take(positions - 1, mode="clip")
    second_last_byte = data.take(positions - 2, mode="clip")
    return (last_byte <= ord(" ")) | (
        (last_byte >= 128) & _isin(second_last_byte, _UNICODE_SPACE_BYTES)
    )


def _find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return the byte offsets of the text boundaries and of positions where a token is guaranteed to start."""
    data = texts.values
    space_positions = np.flatnonzero(_isin(data, _BLANKS))
    punct_positions = np.flatnonzero(_isin(data, _STOPS))
    before_punct = data.take(punct_positions - 1, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.offsets] = True
    is_boundary[space_positions[~_may_follow_space(data, space_positions)]] = True
    is_boundary[
        punct_positions[(before_punct >= ord("a")) & (before_punct <= ord("z"))]
    ] = True
    return np.flatnonzero(is_boundary)
