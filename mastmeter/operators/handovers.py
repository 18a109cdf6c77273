"""Detect handovers: a user's transitions from one antenna to another."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    arrays_zip,
    col,
    collect_set,
    explode,
    inline,
    lag,
    size,
    sort_array,
    struct,
    try_add,
    when,
    xxhash64,
)

from mastmeter.operators.metering import find_hot_sender_keys, filter_complete_messages

# Maximum gap between two observations for them to count as a handover.
MAX_GAP_SECONDS = 600

# Period length multiplier for senders that are not hot keys. Must be a power of two.
_QUIET_STRETCH = 32


def handovers(
    messages: DataFrame, max_gap: int = MAX_GAP_SECONDS, busy: set[int] | None = None
) -> DataFrame:
    """Return (id, timestamp, from_antenna, to_antenna, gap) for consecutive observations at different antennas.

    Observations are a user's distinct (timestamp, antenna_id) pairs, ordered by both fields. They are grouped into
    blocks, each shuffled as one row and sorted independently. Only a block's first and last observations are used to
    link it to other blocks. A block spans one second for hot senders, otherwise a whole period (about 36 hours by
    default). Pass `busy` to skip `find_hot_sender_keys`. Hot keys only affect partitioning, never the result.

    Periods are computed by bit-masking the timestamp to avoid 64-bit overflow.
    """
    timestamp = col("timestamp")
    path = col("path")
    base_period = 2 ** (6 * max_gap).bit_length()
    observations = filter_complete_messages(messages, "id", "antenna_id")
    is_hot_sender = xxhash64("id").isin(
        sorted(find_hot_sender_keys(observations) if busy is None else busy)
    )
    period = when(is_hot_sender, base_period).otherwise(base_period * _QUIET_STRETCH)
    block_start = when(is_hot_sender, timestamp).otherwise(
        timestamp.bitwiseAND(-period)
    )
    blocks = (
        observations.withColumn("block_start", block_start)
        .groupBy("id", "block_start")
        .agg(sort_array(collect_set(struct(timestamp, "antenna_id"))).alias("path"))
    )
    consecutive_pairs = arrays_zip(
        F.slice(path, 1, size(path) - 1), F.slice(path, 2, size(path))
    )
    intra_block_transitions = blocks.select(
        "id", inline(consecutive_pairs).alias("earlier", "later")
    )
    return (
        _find_cross_block_transitions(blocks, period, max_gap)
        .unionByName(intra_block_transitions)
        .select(
            "id",
            "later.timestamp",
            col("earlier.antenna_id").alias("from_antenna"),
            col("later.antenna_id").alias("to_antenna"),
            (col("later.timestamp") - col("earlier.timestamp")).alias("gap"),
        )
        .where((col("gap") <= max_gap) & (col("from_antenna") != col("to_antenna")))
    )


def _find_cross_block_transitions(
    blocks: DataFrame, period: Column, max_gap: int
) -> DataFrame:
    """Return the transitions (id, earlier, later) between consecutive blocks that may be within `max_gap`.

    Each pairs a block's last observation with the next block's first. Blocks are partitioned by user and period, and
    those near the end of a period are replicated into the next, so each window partition is self-contained.
    """
    period_start = col("block_start").bitwiseAND(-period)
    starts_near_boundary = col("later.timestamp") - col("block_start") < max_gap
    ends_near_boundary = col("last.timestamp") - period_start >= period - max_gap
    periods = array_compact(
        array(
            when(starts_near_boundary, period_start),
            when(ends_near_boundary, try_add(period_start, period)),
        )
    )
    block_window = Window.partitionBy("id", "block_period").orderBy("block_start")
    return (
        blocks.select(
            "id",
            "block_start",
            array_min("path").alias("later"),
            array_max("path").alias("last"),
        )
        .withColumn("block_period", explode(periods))
        .withColumn("earlier", lag("last").over(block_window))
        .where(period_start == col("block_period"))
        .select("id", "earlier", "later")
    )
