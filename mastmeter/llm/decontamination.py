"""Detect benchmark contamination by searching for each benchmark suffix in suffix arrays of the training documents.

Each task builds word-level suffix arrays of its documents one shard at a time, so no text is shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_sort,
    array_union,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from mastmeter.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from mastmeter.llm.documents import (
    DOC_KEY_TYPE,
    select_keyed_texts,
    limit_arrow_batch_size,
    join_document_results,
)
from mastmeter.llm.spans import SPANS_TYPE, build_span_array, total_span_length, merged
from mastmeter.llm.suffixes import build_suffix_array
from mastmeter.llm.words import NON_ALPHANUMERIC, Words, iter_sliced_batches
from mastmeter.schemas import LONG, STRING, columns
from mastmeter.sources.scratch import materialize

WINDOW_WORDS = 13

# A document is contaminated if matches cover at least 1/N of its words.
CONTAMINATION_RATIO_DENOMINATOR = 20

# The benchmark is broadcast in chunks of about this size. Each chunk requires one pass over the documents.
BENCHMARK_CHUNK_BYTES = 8 << 20

_MATCHES_SCHEMA = columns(
    doc_id=LONG,
    key=DOC_KEY_TYPE,
    n_words=LONG,
    matches=SPANS_TYPE,
    item_ids=ArrayType(STRING),
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    ratio_denominator: int = CONTAMINATION_RATIO_DENOMINATOR,
    chunk_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Return each document's verbatim overlap with the benchmark items (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match is at least `window`
    consecutive words of an item, or all words of a shorter item. The output columns are doc_id, n_words, `matches`
    (word spans of the maximal matches), longest_match, n_hit (number of words covered by any match), item_ids (sorted,
    as strings) and `contaminated`.

    Null or empty texts have no words and match nothing, and long texts are not truncated. Each input row produces one
    output row, even with a null or duplicate id. Duplicate items count once. Items with a null id still match but are
    omitted from item_ids. If the benchmark is empty, no document is contaminated.
    """
    return _flag_contaminated(
        docs, benchmark, window, ratio_denominator, chunk_bytes
    ).drop("key")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    ratio_denominator: int = CONTAMINATION_RATIO_DENOMINATOR,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags as contaminated, preserving all columns."""
    contaminated = (
        _flag_contaminated(
            docs, benchmark, window, ratio_denominator, BENCHMARK_CHUNK_BYTES
        )
        .where("contaminated")
        .select("key")
    )
    with limit_arrow_batch_size(docs.sparkSession):
        keys = materialize(contaminated.distinct(), "contaminated")
    return join_document_results(docs, keys, "left_anti").select("row.*")


def _flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    ratio_denominator: int,
    chunk_bytes: int,
) -> DataFrame:
    texts = select_keyed_texts(docs)
    all_matches = None
    for chunk in _iter_benchmark_chunks(benchmark, chunk_bytes):
        matches = _find_matches(texts, _Benchmark.of(chunk, window))
        all_matches = (
            matches
            if all_matches is None
            else materialize(_merge_matches(all_matches, matches), "matches")
        )
    longest = array_max(transform("matches", lambda span: span["end"] - span["start"]))
    stats = all_matches.withColumns(
        {
            "longest_match": zeroifnull(longest),
            "n_hit": total_span_length(merged(col("matches"))),
        }
    )
    return stats.withColumn(
        "contaminated",
        (stats.n_hit > 0) & (ratio_denominator * stats.n_hit >= stats.n_words),
    )


def _iter_benchmark_chunks(
    benchmark: DataFrame, chunk_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(
        col("item_id").cast(STRING).alias("item_id"), "text"
    ).distinct()
    num_chunks = math.ceil(
        (items.agg(F.sum(octet_length(concat_ws(" ", "*")))).first()[0] or 1)
        / chunk_bytes
    )
    for chunk_index in range(num_chunks):
        yield items.where(pmod(xxhash64("*"), lit(num_chunks)) == chunk_index).toArrow()


def _merge_matches(matches: DataFrame, chunk_matches: DataFrame) -> DataFrame:
    """Merge the matches from another benchmark chunk into the accumulated matches."""
    new_matches = (
        chunk_matches.where(size("matches") > 0)
        .select("key", struct("matches", "item_ids").alias("more"))
        .distinct()
    )

    def union_arrays(name: str) -> Column:
        return array_sort(array_union(name, coalesce(f"more.{name}", name))).alias(name)

    return matches.join(new_matches, "key", "left").select(
        "doc_id", "key", "n_words", union_arrays("matches"), union_arrays("item_ids")
    )


@dataclass(frozen=True)
class _Benchmark:
    """Benchmark items encoded as 1-based word ids, along with the suffixes that are long enough to match."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray

    @classmethod
    def of(cls, chunk: pa.Table, window: int) -> "_Benchmark":
        vocabulary, texts = Words.of(chunk["text"], NON_ALPHANUMERIC).numbered()
        min_lengths = np.clip(texts.lengths, 1, window)
        suffix_counts = texts.lengths - min_lengths + 1
        starts = concat_ranges(texts.starts, suffix_counts)
        items = np.repeat(np.arange(len(texts)), suffix_counts)
        item_ids = chunk["item_id"].combine_chunks()
        max_lengths = texts.offsets[items + 1] - starts
        return cls(
            item_ids,
            vocabulary.as_binary(),
            texts.values + 1,
            starts,
            items,
            min_lengths[items],
            max_lengths,
        )


def _find_matches(texts: DataFrame, benchmark: _Benchmark) -> DataFrame:
    benchmark_broadcast = texts.sparkSession.sparkContext.broadcast(vars(benchmark))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_sliced_batches(batches):
            yield _find_shard_matches(shard, _Benchmark(**benchmark_broadcast.value))

    return texts.mapInArrow(search_partition, _MATCHES_SCHEMA)


def _find_shard_matches(shard: pa.RecordBatch, benchmark: _Benchmark) -> pa.RecordBatch:
    words = Words.of(shard["text"], NON_ALPHANUMERIC)
    word_ids = (
        pc.index_in(words.spellings.as_binary(), benchmark.vocabulary)
        .fill_null(-1)
        .to_numpy()
        + 1
    )
    # Id 0 never matches. It represents out-of-vocabulary words and terminates each document.
    docs = Ragged(
        np.insert(word_ids, words.offsets[1:], 0),
        words.offsets + np.arange(len(words.offsets)),
    )
    suffix_array = build_suffix_array(docs.values, benchmark.longest.max(initial=1))
    match_lengths, lows, highs = _find_longest_matches(
        docs.values, suffix_array, benchmark
    )

    starts = np.flatnonzero(match_lengths)
    ends = starts + match_lengths[starts]
    is_maximal = np.diff(np.maximum.accumulate(ends), prepend=0) > 0
    starts = starts[is_maximal]
    ends = ends[is_maximal]
    doc_starts = docs.offsets[docs.row_of(starts)]
    matches = build_span_array(
        starts - doc_starts, ends - doc_starts, np.searchsorted(starts, docs.offsets)
    )
    item_ids = _items_by_document(docs, suffix_array, lows, highs, benchmark)
    return pa.record_batch(
        [shard["doc_id"], shard["key"], docs.lengths - 1, matches, item_ids],
        _MATCHES_SCHEMA.names,
    )


def _find_longest_matches(
    words: np.ndarray, suffix_array: np.ndarray, benchmark: _Benchmark
) -> tuple[np.ndarray, ...]:
    """Narrow each benchmark suffix's interval of the suffix array word by word, until no match can be extended.

    Returns the longest match length at each position in the shard and, for each benchmark suffix, the bounds of
    the interval that contains its minimum-length matches.
    """
    match_lengths = np.zeros(len(words), np.int64)
    match_lows, match_highs = np.zeros((2, len(benchmark.starts)), np.int64)
    suffixes = np.arange(len(match_lows))
    lows = match_lows.copy()
    highs = match_highs + len(words)
    depth = 0
    while len(suffixes):
        targets = benchmark.words[benchmark.starts[suffixes] + depth]
        lows = _bisect_left(words[depth:], suffix_array, targets, lows, highs)
        highs = _bisect_left(words[depth:], suffix_array, targets + 1, lows, highs)
        depth += 1
        is_shortest = benchmark.shortest[suffixes] == depth
        match_lows[suffixes[is_shortest]], match_highs[suffixes[is_shortest]] = (
            lows[is_shortest],
            highs[is_shortest],
        )
        is_match = (lows < highs) & (benchmark.shortest[suffixes] <= depth)
        unique_lows, first_indices = np.unique(lows[is_match], return_index=True)
        match_lengths[
            suffix_array[
                concat_ranges(unique_lows, highs[is_match][first_indices] - unique_lows)
            ]
        ] = depth
        can_extend = (lows < highs) & (depth < benchmark.longest[suffixes])
        suffixes = suffixes[can_extend]
        lows = lows[can_extend]
        highs = highs[can_extend]
    return match_lengths, match_lows, match_highs


def _bisect_left(
    words: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
) -> np.ndarray:
    """Binary search each suffix array interval for the first index whose word id is at least the target."""
    lows, highs = lows.copy(), highs.copy()
    while len(active := np.flatnonzero(lows < highs)):
        mids = (lows[active] + highs[active]) >> 1
        is_below = words[suffix_array[mids]] < targets[active]
        lows[active[is_below]], highs[active[~is_below]] = (
            mids[is_below] + 1,
            mids[~is_below],
        )
    return lows


def _items_by_document(
    docs: Ragged,
    suffix_array: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    benchmark: _Benchmark,
) -> pa.Array:
    """Return the sorted, distinct ids of the items matching each document, given their suffix array intervals."""
    items, lows, highs = np.unique(
        np.stack([benchmark.items, lows, highs])[:, lows < highs], axis=1
    )
    doc_indices = docs.row_of(suffix_array[concat_ranges(lows, highs - lows)])
    items = np.repeat(items, highs - lows)
    pairs = pa.table(
        {"doc": doc_indices, "item_id": benchmark.item_ids.take(items)}
    ).drop_null()
    pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
    pairs = pairs.sort_by([(name, "ascending") for name in ("doc", "item_id")])
    offsets = lengths_to_offsets(
        np.bincount(pairs["doc"].to_numpy(), minlength=len(docs))
    )
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pairs["item_id"].combine_chunks()
    )
