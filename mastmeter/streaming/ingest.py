"""Capture raw records from a live topic and report offset gaps and rewinds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from mastmeter.functions.clock import MINUTE, floor_to_window
from mastmeter.functions.numbers import sum_or_zero
from mastmeter.operators.joins import find_hot_keys, lookup, sample_for_skew
from mastmeter.operators.sequences import with_previous
from mastmeter.schemas import RECORD_SCHEMA, RECORD_KEY, TableSpec
from mastmeter.sources.tables import Table
from mastmeter.sources.topic import KafkaTopic, Topic
from mastmeter.sources.versions import VersionedOutput
from mastmeter.streaming.runner import StreamRunConfig

# The broker reuses offsets after a rewind, so the arrival time is part of the key.
CAPTURED_RECORDS = TableSpec(
    RECORD_SCHEMA,
    key=(*RECORD_KEY, "arrived_at"),
    time_column="arrived_at",
    gather=False,
)

_ARRIVAL_ORDER = ("arrived_at", "record_offset")


def read_stream_from_latest(
    spark: SparkSession, topic: Topic, run: StreamRunConfig
) -> DataFrame:
    """Stream only the records that arrive after the query first starts.

    Kafka handles this through its starting offsets. For a recorded topic, each partition's latest position is saved in
    the checkpoint. Positions are compared by arrival time first, so a rewound offset isn't mistaken for an old record.
    """
    if isinstance(topic, KafkaTopic):
        return topic.stream(spark)
    position = struct(*_ARRIVAL_ORDER)
    start_positions = VersionedOutput(spark, f"{run.checkpoint}/starting_positions")
    if start_positions.current() is None:
        start_positions.publish(
            topic.records(spark)
            .groupBy("partition_id")
            .agg(F.max(position).alias("newest"))
        )

    def find_hot_partitions() -> set[int]:
        return find_hot_keys(sample_for_skew(topic.recent(spark)), "partition_id")

    records = lookup(
        topic.stream(spark),
        start_positions.read(),
        "partition_id",
        "left",
        find_hot=find_hot_partitions,
    )
    return records.where(col("newest").isNull() | (position > col("newest"))).drop(
        "newest"
    )


def start_capture(
    spark: SparkSession, topic: Topic, table: Table, run: StreamRunConfig
) -> StreamingQuery:
    """Append each new record exactly once to a `CAPTURED_RECORDS` table, regardless of its offset."""
    return run.append_once(read_stream_from_latest(spark, topic, run), table)


def summarize_offset_continuity(records: DataFrame) -> DataFrame:
    """Return each partition's record count, first and last offsets, missing offsets and rewinds, by arrival order."""
    minute = floor_to_window(unix_seconds("arrived_at"), MINUTE)
    positions = records.select("partition_id", *_ARRIVAL_ORDER)
    offset_delta = col("record_offset") - col("previous.record_offset")
    return (
        with_previous(
            positions, ["partition_id"], _ARRIVAL_ORDER, [minute], ["record_offset"]
        )
        .groupBy("partition_id")
        .agg(
            count("*").alias("records"),
            F.min(struct(*_ARRIVAL_ORDER))["record_offset"].alias("first_offset"),
            F.max(struct(*_ARRIVAL_ORDER))["record_offset"].alias("last_offset"),
            sum_or_zero(when(offset_delta > 1, offset_delta - 1)).alias(
                "missing_offsets"
            ),
            count_if(offset_delta <= 0).alias("rewinds"),
        )
    )
