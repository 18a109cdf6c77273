"""Vectorized word splitting and hashing for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mastmeter.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    run_start_mask,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

# Word separators: either ASCII whitespace or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Approximate amount of text a task processes at a time. Its arrays use about 40 times as much memory.
SLICE_BYTES = 2 << 20

_LOWERCASE_TABLE = bytes(range(256)).lower()


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of a batch that cover about `SLICE_BYTES` each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, length in zip(
        *find_runs(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES), strict=True
    ):
        yield slice(start, start + length)


def iter_sliced_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by `text` size using `iter_text_slices`, then release unused memory since Spark reuses workers."""
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            yield batch[text_slice]
    pa.default_memory_pool().release_unused()


@dataclass(frozen=True)
class Words:
    """The ASCII-lowercased words of a batch of texts. Text i has the words from `offsets[i]` to `offsets[i + 1]`."""

    spellings: Ragged
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray, separators: bytes) -> "Words":
        texts = Ragged.of(column)
        raw = texts.values.tobytes()
        is_word_byte = np.frombuffer(
            raw.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        ends = np.flatnonzero(is_word_byte > continues_word[1:])
        word_bytes = np.frombuffer(
            raw.translate(_LOWERCASE_TABLE, separators), np.uint8
        )
        return cls(
            Ragged(word_bytes, lengths_to_offsets(ends + 1 - starts)),
            np.searchsorted(starts, texts.offsets),
        )

    def hashed(self) -> Ragged:
        """Return the 64-bit word hashes of each text."""
        return Ragged(hash_rows(self.spellings), self.offsets)

    def numbered(self) -> tuple[Ragged, Ragged]:
        """Dictionary-encode the words, returning the vocabulary and each text as indices into it."""
        encoded = self.spellings.as_binary().dictionary_encode()
        return Ragged.of(encoded.dictionary), Ragged(
            encoded.indices.to_numpy(), self.offsets
        )


def hash_rows(rows: Ragged) -> np.ndarray:
    """Return a 64-bit hash of each row of bytes. Rows must not be empty."""
    block_counts = (rows.lengths + 7) >> 3
    block_offsets = concat_ranges(0, block_counts) << 3
    remaining_bytes = (np.repeat(rows.lengths, block_counts) - block_offsets).view(
        np.uint64
    )
    blocks = sliding_uint64(rows.values)[
        np.repeat(rows.starts, block_counts) + block_offsets
    ] << (64 - 8 * np.minimum(remaining_bytes, 8))
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(mix64(blocks + remaining_bytes * GOLDEN_GAMMA)),
        ]
    )
    return np.diff(prefix_sums[lengths_to_offsets(block_counts)])


def build_shingle_sets(texts: Ragged, size: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's `size`-word shingles. A shorter text is a single shingle.

    `texts` holds the word hashes of each text.
    """
    remaining_words = texts.spread(texts.offsets[1:]) - np.arange(len(texts.values))
    hashes = texts.values.copy()
    for step in range(1, size):
        np.add(
            hashes[:-step] * GOLDEN_GAMMA,
            texts.values[step:],
            out=hashes[:-step],
            where=remaining_words[:-step] > step,
        )
    shingles = Ragged(mix64(hashes), texts.offsets).where(
        remaining_words >= texts.spread(np.minimum(texts.lengths, size))
    )
    for row in shingles:
        row.sort()
    return shingles.where(
        run_start_mask(shingles.values, shingles.spread(np.arange(len(shingles))))
    )
