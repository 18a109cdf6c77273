"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed capacity."""

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from mastmeter.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from mastmeter.llm.documents import limit_arrow_batch_size
from mastmeter.llm.packing_plan import PackingPattern, plan_sequences
from mastmeter.llm.tokenizer import Tokenizer
from mastmeter.llm.words import iter_sliced_batches
from mastmeter.schemas import INT, LONG, columns
from mastmeter.session import get_shuffle_partitions
from mastmeter.sources.scratch import materialize

_CHUNK_FIELDS = {
    "doc_id": LONG,
    "piece": INT,
    "start": LONG,
    "length": LONG,
    "ids_crc32": LONG,
}

# Chunks of `length` ranked `first` through `last` are assigned, `each` per sequence, starting at `sequence`.
_SLOTS_SCHEMA = columns(
    length=LONG, first=LONG, last=LONG, each=LONG, sequence=LONG, offset=LONG
)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    eos_id: int,
    keep_ids: bool = True,
) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most `capacity` tokens.

    A document is encoded as its token ids followed by `eos_id`. Oversized documents are split into chunks of `capacity`
    tokens, of which only the first may be shorter. The output columns are doc_id, piece (0-based chunk index), start
    (token offset in the document), length, ids_crc32 (checksum of the ids as little-endian 32-bit integers),
    sequence_id and offset, plus `ids` if `keep_ids` is set.

    A null or empty text encodes to just `eos_id`. Rows with null or duplicate ids are packed like any other. Chunks of
    equal length are assigned in hash order, and empty input produces empty output.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        chunks = materialize(
            _tokenize_and_chunk(docs, tokenizer, capacity, eos_id, keep_ids), "pieces"
        )
    # Safe to collect and broadcast: there are at most `capacity` distinct lengths, with a few slots for each.
    plan = plan_sequences(dict(chunks.groupBy("length").count().collect()), capacity)
    slots = docs.sparkSession.createDataFrame(list(_iter_slots(plan)), _SLOTS_SCHEMA)
    slots = slots.groupBy("length").agg(
        collect_list(struct(*_SLOTS_SCHEMA.names)).alias("seats")
    )

    matching_slot = F.filter(
        "seats", lambda slot: col("rank").between(slot["first"], slot["last"])
    )[0]
    assigned_chunks = (
        _with_rank_per_length(chunks)
        .join(broadcast(slots), "length")
        .withColumn("seat", matching_slot)
    )
    index_in_slot = col("rank") - col("seat.first")
    return assigned_chunks.select(
        *_CHUNK_FIELDS,
        (
            col("seat.sequence") + call_function("div", index_in_slot, col("seat.each"))
        ).alias("sequence_id"),
        (col("seat.offset") + index_in_slot % col("seat.each") * col("length")).alias(
            "offset"
        ),
        *(["ids"] if keep_ids else []),
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Assemble packed chunks into rows of (sequence_id, ids, doc_ids, offsets), the last two for attention masks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", flatten("parts.ids"), "parts.doc_id", "parts.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )


def _tokenize_and_chunk(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, eos_id: int, keep_ids: bool
) -> DataFrame:
    def split_into_chunks(doc_ids: pa.Array, ids: Ragged) -> pa.RecordBatch:
        doc_lengths = ids.lengths + 1
        chunk_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(ids)), chunk_counts)
        chunk_indices = concat_ranges(0, chunk_counts)
        ends = (
            doc_lengths[doc_indices]
            - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        chunks = Ragged(
            np.insert(ids.values, ids.offsets[1:], eos_id),
            lengths_to_offsets(ends - starts),
        )
        checksums = np.fromiter(map(zlib.crc32, chunks), np.int64)
        values = [
            doc_ids.take(doc_indices),
            chunk_indices.astype(np.int32),
            starts,
            chunks.lengths,
            checksums,
        ]
        optional_cols = (
            {"ids": Ragged(chunks.values.astype(np.int32), chunks.offsets).as_lists()}
            if keep_ids
            else {}
        )
        return pa.record_batch(
            dict(zip(_CHUNK_FIELDS, values, strict=True)) | optional_cols
        )

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in iter_sliced_batches(batches):
            encode = encode or tokenizer.encoder()
            yield split_into_chunks(batch["doc_id"], encode(batch["text"]))

    texts = docs.select(
        col("doc_id").cast(LONG).alias("doc_id"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        encode_and_split,
        columns(**_CHUNK_FIELDS, **({"ids": ArrayType(INT)} if keep_ids else {})),
    )


def _iter_slots(plan: Counter[PackingPattern]) -> Iterator[tuple]:
    next_rank, sequence_id = Counter(), 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(pattern):
            per_sequence = len(list(run))
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * num_sequences - 1, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * num_sequences
            offset += per_sequence * length
        sequence_id += num_sequences


def _with_rank_per_length(chunks: DataFrame) -> DataFrame:
    """Add a 0-based rank within each chunk length. Lengths may be heavily skewed, so ranking uses hash buckets."""
    chunk_hash = xxhash64("doc_id", "piece", "ids_crc32")
    bucketed = chunks.withColumn(
        "block", pmod(chunk_hash, lit(get_shuffle_partitions(chunks.sparkSession)))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("block")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "block")
        .count()
        .select("length", "block", preceding_count.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "block").orderBy(chunk_hash)
    )
    return bucketed.join(bucket_offsets, ["length", "block"]).withColumn(
        "rank", col("before") + row_number - 1
    )
