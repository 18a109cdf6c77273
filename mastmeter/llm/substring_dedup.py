"""Exact substring deduplication: remove every passage that also occurs in an earlier document.

An index of the whole corpus would not fit in one task, so the text is first sharded to co-locate identical passages.
Every sliding window of the minimum length has an anchor (its minimizer, the smallest hash of its shorter substrings),
and identical windows have the same anchor. A window with a unique anchor can't be a duplicate. The rest are merged into
passages and sharded by their anchor's `home`, the id of one of the text segments that contain it. Within each shard,
an LCP array built from the Burrows-Wheeler transform identifies identical windows. Hashes are used only for routing,
never to decide a match.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from mastmeter.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    run_start_mask,
    mix64,
    sliding_uint64,
    find_runs,
)
from mastmeter.llm.documents import (
    DOC_KEY_TYPE,
    select_keyed_texts,
    text_or_empty,
    join_document_results,
)
from mastmeter.llm.expressions import let
from mastmeter.llm.spans import SPANS_TYPE, merged, span
from mastmeter.llm.suffixes import build_lcp_array, build_suffix_array
from mastmeter.llm.tally import BlockKeys, KeyAggregation, KeyTotals, map_with_totals
from mastmeter.operators.joins import lookup
from mastmeter.schemas import BINARY, LONG, STRING, columns
from mastmeter.sources.scratch import Steps, materialize

MIN_DUPLICATE_BYTES = 50

# Small enough for a shard's index to fit in the CPU cache.
SHARD_BYTES = 256 << 10

# Segment length in windows. Passages never cross segments, so a long document is spread over many shards.
_STRETCH = 4096

_ANCHOR_BYTES = 32
_WINDOWS_PER_BATCH = 1 << 15

_PASSAGES_SCHEMA = columns(
    key=DOC_KEY_TYPE, start=LONG, size=LONG, home=LONG, content=BINARY
)
_MATCHES_SCHEMA = columns(key=DOC_KEY_TYPE, start=LONG, end=LONG, undecided=BINARY)


def find_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = MIN_DUPLICATE_BYTES,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int | None = None,
) -> DataFrame:
    """Return (doc_id, n_bytes, spans, kept) per row, with the maximal byte spans to remove and the remaining bytes.

    A byte is removed if it lies within `min_bytes` consecutive UTF-8 bytes that also occur in a document with a smaller
    id. Duplicates within a single document are kept. `shard_bytes` and `block_bytes` only affect partitioning.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id are not deduplicated against
    each other, and null ids sort last. Returns one row per input row, so empty input produces empty output.
    """
    joined = join_document_results(
        docs,
        _compute_duplicate_spans(docs, min_bytes, shard_bytes, block_bytes),
        "left",
    )
    content = text_or_empty("row.text").cast(BINARY)
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    return joined.select(
        "row.doc_id",
        length(content).cast(LONG).alias("n_bytes"),
        spans.alias("spans"),
        let(content, lambda data: _remove_spans(data, spans))
        .cast(BINARY)
        .alias("kept"),
    )


def remove_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = MIN_DUPLICATE_BYTES,
    block_bytes: int | None = None,
) -> DataFrame:
    """Return all rows and columns of `docs`, with the spans found by `find_duplicate_spans` removed from `text`.

    A character is removed entirely if any of its bytes is in a span, so texts stay valid UTF-8. Null text stays null.
    """
    joined = join_document_results(
        docs,
        _compute_duplicate_spans(docs, min_bytes, SHARD_BYTES, block_bytes),
        "left",
    )

    def deduplicate_text(data: Column) -> Column:
        return _remove_spans(
            data,
            transform(
                "spans", lambda byte_span: _expand_to_char_boundaries(data, byte_span)
            ),
        )

    text = when(isnull("spans"), col("row.text")).otherwise(
        let(col("row.text").cast(BINARY), deduplicate_text)
    )
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove sorted `spans` from `data` and return the remaining bytes as a string, which may not be valid UTF-8."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data).cast(LONG))
    pieces = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast(STRING),
    )
    return array_join(pieces, "")


def _expand_to_char_boundaries(data: Column, byte_span: Column) -> Column:
    def align_to_boundary(position: Column, step: int) -> Column:
        """Skip UTF-8 continuation bytes (at most three per character)."""

        def advance(offset: Column, _: Column) -> Column:
            return when(
                substring(data, offset + 1, 1).between(b"\x80", b"\xbf"), offset + step
            ).otherwise(offset)

        return aggregate(array_repeat(lit(0), 3), position, advance)

    return span(
        align_to_boundary(byte_span["start"], -1),
        align_to_boundary(byte_span["end"], 1),
    )


def _compute_duplicate_spans(
    docs: DataFrame, min_bytes: int, shard_bytes: int, block_bytes: int | None
) -> DataFrame:
    """Return (key, spans) for documents with at least one duplicate span."""
    if min_bytes < 8:
        raise ValueError("a repeat must have at least 8 bytes")

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_duplicates_in_shard(shard, min_bytes)

    aggregation = KeyAggregation(
        lambda block: _Anchors.of(block, min_bytes),
        {"count": np.add, "home": np.minimum},
        block_bytes,
    )
    with Steps(docs.sparkSession, "repeats") as steps:
        passages = steps.save(
            map_with_totals(
                select_keyed_texts(docs),
                aggregation,
                _extract_candidate_passages,
                _PASSAGES_SCHEMA,
            )
        )
        matches = steps.save(
            _assign_passage_shards(passages, shard_bytes, steps)
            .groupBy("shard")
            .applyInArrow(search_shard, _MATCHES_SCHEMA)
        )
        duplicates = matches.where(isnull("undecided")).drop("undecided")
        undecided = matches.where(isnotnull("undecided"))
        if not undecided.isEmpty():
            duplicates = duplicates.unionByName(
                _find_duplicates_across_shards(undecided, min_bytes, steps)
            )
        spans = merged(collect_list(span(col("start"), col("end"))))
        return materialize(
            steps.save(duplicates.groupBy("key").agg(spans.alias("spans"))), "repeats"
        )


@dataclass(frozen=True)
class _Anchors(BlockKeys):
    """Runs of consecutive windows in a block that share an anchor and lie in the same segment of the same text."""

    texts: Ragged
    window: int
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, window_size: int) -> "_Anchors":
        texts = Ragged.of(block["text"])
        size = len(texts.values)
        anchors = np.zeros(size, np.uint64)
        for start in range(0, size - window_size + 1, _WINDOWS_PER_BATCH):
            minimizers = _compute_minimizers(
                texts.values[start : start + _WINDOWS_PER_BATCH + window_size - 1],
                window_size,
            )
            anchors[start : start + len(minimizers)] = minimizers

        limits = np.maximum(texts.offsets[1:] - window_size + 1, texts.starts)
        is_run_start = np.append(run_start_mask(anchors), True)
        is_run_start[limits] = True
        for start, limit in zip(texts.starts.tolist(), limits.tolist(), strict=True):
            is_run_start[start:limit:_STRETCH] = True
        bounds = np.flatnonzero(is_run_start)
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(bounds, texts.offsets))
        )
        is_full_window = bounds[:-1] < limits[rows]
        rows = rows[is_full_window]
        starts = bounds[:-1][is_full_window]
        lengths = np.diff(bounds)[is_full_window]

        content_hashes = pc.struct_field(block["key"], "content").to_numpy()
        segment_ids = mix64(
            content_hashes[rows] + (starts - texts.starts[rows]) // _STRETCH
        ).view(np.int64)
        measures = {"count": np.ones(len(rows), np.int64), "home": segment_ids}
        return cls(
            mix64(anchors[starts]), measures, texts, window_size, rows, starts, lengths
        )


def _compute_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum hash of the 32-byte substrings in each window of `data` (16 or 8 bytes for short windows)."""
    hashes = sliding_uint64(data)[: len(data) - 7] * GOLDEN_GAMMA
    hashed_bytes = 8
    while 2 * hashed_bytes <= min(_ANCHOR_BYTES, 2 * window_size // 3):
        hashes ^= hashes >> 29
        hashes = (
            hashes[:-hashed_bytes] * GOLDEN_GAMMA + hashes[hashed_bytes:]
        ) * GOLDEN_GAMMA
        hashed_bytes *= 2
    covered_bytes = hashed_bytes
    while covered_bytes < window_size:
        step = min(covered_bytes - hashed_bytes + 1, window_size - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes += step
    return hashes


def _extract_candidate_passages(
    block: pa.Table, anchors: _Anchors, totals: KeyTotals
) -> pa.Table:
    """Merge adjacent runs into candidate passages when their anchors occur more than once and share a `home`."""
    is_shared = totals["count"] > 1
    first_runs, counts = find_runs(
        is_shared, totals["home"], anchors.measures["home"], anchors.rows
    )
    first_runs, last_runs = (
        first_runs[is_shared[first_runs]],
        (first_runs + counts - 1)[is_shared[first_runs]],
    )
    rows = anchors.rows[first_runs]
    starts = anchors.starts[first_runs]
    sizes = (
        anchors.starts[last_runs]
        + anchors.lengths[last_runs]
        + anchors.window
        - 1
        - starts
    )
    content = Ragged.cut(anchors.texts.values, starts, sizes).as_binary()
    arrays = [
        block["key"].take(rows),
        starts - anchors.texts.starts[rows],
        sizes,
        totals["home"][first_runs],
        content,
    ]
    return pa.table(arrays, _PASSAGES_SCHEMA.names)


def _assign_passage_shards(
    passages: DataFrame, shard_bytes: int, steps: Steps
) -> DataFrame:
    """Add `shard` by hashing `home`. Skewed `home` keys are salted across shards and flagged with `is_split`."""
    home_sizes = steps.save(passages.groupBy("home").agg(F.sum("size").alias("size")))
    num_shards = math.ceil(
        (home_sizes.agg(F.sum("size")).first()[0] or 1) / shard_bytes
    )
    num_salts = ceil(col("size") / shard_bytes).alias("parts")
    skewed_keys = home_sizes.where(col("size") > 2 * shard_bytes).select(
        "home", num_salts
    )
    salt = pmod(xxhash64("key", "start"), "parts")
    return lookup(passages, skewed_keys, "home", "left").select(
        "key",
        "start",
        "content",
        isnotnull("parts").alias("is_split"),
        pmod(xxhash64("home", salt), lit(num_shards)).alias("shard"),
    )


def _find_duplicates_in_shard(shard: pa.Table, window_size: int) -> pa.Table:
    """Find runs of windows that also occur in an earlier document in the same shard.

    Other windows with a salted `home` may have an earlier copy in another shard; their bytes are returned in `undecided`.
    """
    passages = Ragged.of(shard["content"])
    size = len(passages.values)
    symbols = np.append(
        np.cumsum(np.bincount(passages.values) > 0)[passages.values], 0
    ).astype(np.uint16)
    suffix_array = build_suffix_array(symbols, window_size)
    group_starts = np.flatnonzero(
        build_lcp_array(symbols[suffix_array - 1], window_size) < window_size
    )

    doc_ids = passages.spread(pc.struct_field(shard["key"], "id").to_numpy())
    is_full_window = (
        passages.spread(passages.offsets[1:]) - np.arange(size) >= window_size
    )
    sentinel_id = np.iinfo(np.int64).max
    window_doc_ids = np.append(
        np.where(is_full_window, doc_ids, sentinel_id), sentinel_id
    )
    min_doc_ids = np.empty_like(window_doc_ids)
    min_doc_ids[suffix_array] = np.repeat(
        np.minimum.reduceat(window_doc_ids[suffix_array], group_starts),
        np.diff(group_starts, append=size + 1),
    )
    is_duplicate = is_full_window & (min_doc_ids[:size] < doc_ids)
    is_undecided = (
        is_full_window & ~is_duplicate & passages.spread(shard["is_split"].to_numpy())
    )

    starts, counts = find_runs(is_duplicate, is_undecided)
    should_emit = is_duplicate[starts] | is_undecided[starts]
    starts = starts[should_emit]
    sizes = counts[should_emit] + window_size - 1
    rows = passages.row_of(starts)
    span_starts = shard["start"].to_numpy()[rows] + starts - passages.starts[rows]
    content = Ragged.cut(
        passages.values, starts, sizes * is_undecided[starts]
    ).as_binary()
    undecided = pc.if_else(is_undecided[starts], content, None)
    return pa.table(
        [shard["key"].take(rows), span_starts, span_starts + sizes, undecided],
        _MATCHES_SCHEMA.names,
    )


def _find_duplicates_across_shards(
    undecided: DataFrame, window_size: int, steps: Steps
) -> DataFrame:
    """Compare the undecided windows of salted keys across shards. Each shard emits one document id per window."""
    shift = explode(sequence(lit(0), length("undecided") - window_size))
    windows = undecided.withColumn("shift", shift).select(
        "key",
        (col("start") + col("shift")).alias("start"),
        substring("undecided", col("shift") + 1, window_size).alias("content"),
    )
    doc_id_ranges = windows.groupBy("content").agg(
        F.min("key.id").alias("earliest"), F.max("key.id").alias("latest")
    )
    shared_windows = steps.save(doc_id_ranges.where("earliest < latest").drop("latest"))
    duplicates = lookup(windows, shared_windows, "content").where(
        col("key.id") > col("earliest")
    )
    return duplicates.select("key", "start", (col("start") + window_size).alias("end"))
