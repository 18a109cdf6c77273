import os.path
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastmeter.llm.arrays import Ragged, stable_argsort
from mastmeter.llm.suffixes import build_lcp_array, build_suffix_array
from mastmeter.llm.tally import BlockKeys, KeyAggregation
from mastmeter.llm.words import (
    NON_ALPHANUMERIC,
    WHITE_SPACE,
    Words,
    build_shingle_sets,
    iter_text_slices,
)

TEXTS = st.lists(st.none() | st.text("aAbÉ0 \t\n.\x00\xa0", max_size=40), max_size=6)
property_test_settings = settings(max_examples=150, deadline=None, database=None)


@property_test_settings
@given(TEXTS)
def test_tokenization_matches_regex(texts):
    for separators, pattern in (
        (WHITE_SPACE, rb"[^ \t-\r]+"),
        (NON_ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+"),
    ):
        vocabulary, token_ids = Words.of(
            pa.array(["x", *texts], pa.string())[1:], separators
        ).numbered()
        actual = [
            [vocabulary[token_id].tobytes() for token_id in row] for row in token_ids
        ]
        assert actual == [
            re.findall(pattern, (text or "").encode().lower()) for text in texts
        ]


@property_test_settings
@given(TEXTS)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    words = [(text or "").encode().lower().split() for text in texts]
    sets = [
        {tuple(row[i : i + 3]) for i in range(max(len(row) - 2, 1))} - {()}
        for row in words
    ]
    hashed = list(
        build_shingle_sets(
            Words.of(pa.array(texts, pa.string()), WHITE_SPACE).hashed(), 3
        )
    )
    assert [len(row) for row in hashed] == [len(row) for row in sets]
    assert [len(set(a) & set(b)) for a in hashed for b in hashed] == [
        len(a & b) for a in sets for b in sets
    ]


@property_test_settings
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 3)))
def test_argsort_is_stable(keys):
    assert stable_argsort(np.array(keys, np.uint64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@property_test_settings
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=9), max_size=3),
    st.integers(1, 30),
    st.integers(1, 70),
)
def test_suffix_and_lcp_arrays_are_exact_up_to_limit(patterns, repeats, limit):
    text = [symbol for pattern in patterns for symbol in pattern * repeats] + [0]
    symbols = np.array(text, np.uint16)
    suffix_array = build_suffix_array(symbols, limit)
    prefixes = [text[start : start + limit] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected = [0] + [
        len(os.path.commonprefix(prefixes[rank - 1 : rank + 1]))
        for rank in range(1, len(text))
    ]
    assert build_lcp_array(symbols[suffix_array - 1], limit).tolist() == expected


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["a" * 3_000_000, None, "b", "c" * 2_000_000, ""])
    assert [
        (text_slice.start, text_slice.stop) for text_slice in iter_text_slices(texts)
    ] == [(0, 1), (1, 4), (4, 5)]
    assert not list(iter_text_slices(texts[:0]))


@pytest.mark.parametrize(
    ("corpus_bytes", "block_bytes"), [(1 << 30, 2 << 20), (100 << 40, 64 << 20)]
)
def test_block_size_scales_to_keep_shuffled_keys_batched(corpus_bytes, block_bytes):
    aggregation = KeyAggregation(None, {})
    num_blocks, num_buckets = aggregation.layout(corpus_bytes)
    assert num_blocks * block_bytes == corpus_bytes
    word_keys = np.random.default_rng(1).integers(0, 2**64, block_bytes // 6, np.uint64)
    assert (
        len(word_keys)
        / aggregation.ask(BlockKeys(word_keys, {}), 0, num_buckets).num_rows
        >= 20
    )


def test_explicit_block_size_overrides_automatic_sizing():
    assert KeyAggregation(None, {}, block_bytes=1 << 20).layout(3 << 40) == (
        3 << 20,
        1 << 20,
    )


def test_ragged_array_round_trips_through_binary_column():
    ragged = Ragged(np.array([7, -1, 2**40]), np.array([0, 0, 2, 3]))
    assert [row.tolist() for row in Ragged.of(ragged.as_binary(), np.int64)] == [
        [],
        [7, -1],
        [2**40],
    ]
