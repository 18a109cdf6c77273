"""Corpus-wide aggregation of high-cardinality keys (roughly one key per word in the corpus).

Aggregating one Spark row per key and joining the totals back would shuffle many times the corpus size. Instead,
documents are partitioned into blocks. Each block pre-aggregates its keys and sends them as packed arrays to the buckets
that own them. A bucket returns totals only for keys found in multiple blocks. A block sends even a hot key only once.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from mastmeter.llm.arrays import Ragged, find_runs, stable_argsort
from mastmeter.llm.words import SLICE_BYTES
from mastmeter.schemas import BINARY, INT, columns
from mastmeter.session import get_shuffle_partitions

_BLOCKS_PER_BUCKET = 3
_BLOCKS_PER_TASK = 16
_BYTES_PER_ROW = 64

# At this corpus size, a block of `SLICE_BYTES` has about twenty keys per bucket.
_SMALL_CORPUS_BYTES = 100 << 30


@dataclass(frozen=True)
class BlockKeys:
    """A block's uniformly hashed 64-bit `keys` and their named 64-bit integer `measures`. Subclasses may add fields."""

    keys: np.ndarray
    measures: Mapping[str, np.ndarray]


KeyTotals = dict[str, np.ndarray]


@dataclass(frozen=True)
class KeyAggregation:
    """A two-phase aggregation: `find` extracts the keys from a block of documents, and `reducers` combine each measure.

    Keys are shuffled as their bucket plus 32 bits, so about one in 4,000 collides and shares another key's totals.
    Collisions are consistent wherever the key occurs, which is enough to keep an ordering or filter on the totals exact.

    A block uses forty times its size in memory. The block size scales with the corpus unless `block_bytes` is set.
    """

    find: Callable[[pa.Table], BlockKeys]
    reducers: Mapping[str, np.ufunc]
    block_bytes: int | None = None

    def layout(self, corpus_bytes: int) -> tuple[int, int]:
        """Return the number of blocks and the number of buckets for a corpus.

        The arrays a block sends grow with the square of the block size and shrink as the corpus grows. To avoid one row
        per key, the block size scales with the square root of a large corpus's size: 2 MB at 100 GB, 64 MB at 100 TB.
        """
        scaled_block_bytes = SLICE_BYTES * math.sqrt(
            max(corpus_bytes / _SMALL_CORPUS_BYTES, 1)
        )
        num_blocks = math.ceil(corpus_bytes / (self.block_bytes or scaled_block_bytes))
        return num_blocks, math.ceil(num_blocks / _BLOCKS_PER_BUCKET)

    def _add_up(
        self, keys: np.ndarray, measures: Mapping[str, np.ndarray]
    ) -> tuple[np.ndarray, KeyTotals, np.ndarray]:
        """Reduce by key, returning the sorted distinct keys, their totals, and each input key's index among them."""
        order = stable_argsort(keys)
        sorted_keys = keys[order]
        starts, lengths = find_runs(sorted_keys)
        inverse = np.empty_like(order)
        inverse[order] = np.repeat(np.arange(len(starts)), lengths)
        totals = {
            name: reducer.reduceat(measures[name][order], starts)
            for name, reducer in self.reducers.items()
        }
        return sorted_keys[starts], totals, inverse

    def ask(self, block_keys: BlockKeys, block_id: int, num_buckets: int) -> pa.Table:
        keys, totals, _ = self._add_up(
            _pack_bucketed_keys(block_keys.keys, num_buckets), block_keys.measures
        )
        bucket_ids = (keys >> 32).astype(np.int32)
        starts, _ = find_runs(bucket_ids)
        offsets = np.append(starts, len(keys))
        arrays = {"cells": keys.astype(np.uint32), **totals}
        packed = {
            name: Ragged(values, offsets).as_binary() for name, values in arrays.items()
        }
        return pa.table(
            {
                "block": np.full(len(starts), block_id, np.int32),
                "bucket": bucket_ids[starts],
                **packed,
            }
        )

    def answer(self, partials: pa.Table) -> pa.Table:
        keys = Ragged.of(partials["cells"], np.uint32)
        measures = {
            name: Ragged.of(partials[name], np.int64).values for name in self.reducers
        }
        _, totals, inverse = self._add_up(keys.values, measures)
        is_shared = (np.bincount(inverse) > 1)[inverse]
        shared_keys, inverse = keys.where(is_shared), inverse[is_shared]
        packed = {
            name: Ragged(values[inverse], shared_keys.offsets).as_binary()
            for name, values in totals.items()
        }
        shared_totals = {
            "block": partials["block"],
            "bucket": partials["bucket"],
            "cells": shared_keys.as_binary(),
            **packed,
        }
        return pa.table(shared_totals).filter(shared_keys.lengths > 0)

    def totals(
        self, block_keys: BlockKeys, shared_totals: pa.Table, num_buckets: int
    ) -> KeyTotals:
        keys, totals, inverse = self._add_up(
            _pack_bucketed_keys(block_keys.keys, num_buckets), block_keys.measures
        )
        if shared_totals.num_rows:
            shared_keys = Ragged.of(shared_totals["cells"], np.uint32)
            bucket_ids = shared_keys.spread(
                shared_totals["bucket"].to_numpy().astype(np.uint64)
            )
            positions = np.searchsorted(keys, bucket_ids << 32 | shared_keys.values)
            for name, values in totals.items():
                values[positions] = Ragged.of(shared_totals[name], np.int64).values
        return {name: values[inverse] for name, values in totals.items()}


def map_with_totals(
    texts: DataFrame,
    aggregation: KeyAggregation,
    map_fn: Callable[[pa.Table, BlockKeys, KeyTotals], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Call `map_fn` with each block of `texts` (key, text, ...), the block's keys and their corpus-wide totals.

    The texts are shuffled only once, because both passes over the blocks reuse the same exchange.
    """
    corpus_bytes = (
        texts.agg(F.sum(zeroifnull(octet_length("text")) + _BYTES_PER_ROW)).first()[0]
        or 1
    )
    num_blocks, num_buckets = aggregation.layout(corpus_bytes)
    num_partitions = max(
        get_shuffle_partitions(texts.sparkSession), num_blocks // _BLOCKS_PER_TASK
    )
    shuffle_schema = columns(
        block=INT,
        bucket=INT,
        cells=BINARY,
        **dict.fromkeys(aggregation.reducers, BINARY)
    )

    def pre_aggregate(block: pa.Table) -> pa.Table:
        return aggregation.ask(
            aggregation.find(block), block["block"][0].as_py(), num_buckets
        )

    def merge_partials(partials: pa.Table) -> pa.Table:
        return aggregation.answer(partials)

    def map_block(block: pa.Table, shared_totals: pa.Table) -> pa.Table:
        block_keys = aggregation.find(block)
        return map_fn(
            block,
            block_keys,
            aggregation.totals(block_keys, shared_totals, num_buckets),
        )

    def group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
        """Assign groups to partitions round-robin by id. Hash partitioning would give some task twice its share."""
        return df.repartitionById(num_partitions, id_col).groupBy(id_col)

    blocks = group_round_robin(
        texts.withColumn("block", pmod(xxhash64("key"), lit(num_blocks)).cast(INT)),
        "block",
    )
    shared_totals = group_round_robin(
        blocks.applyInArrow(pre_aggregate, shuffle_schema), "bucket"
    ).applyInArrow(merge_partials, shuffle_schema)
    return blocks.cogroup(group_round_robin(shared_totals, "block")).applyInArrow(
        map_block, schema
    )


def _pack_bucketed_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Replace each key's upper 32 bits with the bucket id derived from them, keeping the lower 32 bits."""
    return ((keys >> 32) * num_buckets >> 32) << 32 | keys & 0xFFFFFFFF
