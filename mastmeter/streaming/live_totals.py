"""Streams that maintain `RunningTotals` tables, counting messages no matter how late they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, hll_union_agg, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from mastmeter.functions.clock import HOUR, utc_day, window_start
from mastmeter.functions.sketches import distinct_estimate, distinct_sketch
from mastmeter.operators.decode import decode
from mastmeter.operators.metering import filter_valid_timestamps
from mastmeter.schemas import BINARY, DATE, TIMESTAMP, LONG, STRING, TableSpec, columns
from mastmeter.sources.tables import Table
from mastmeter.streaming.intake import StreamSource
from mastmeter.streaming.runner import StreamRunConfig
from mastmeter.streaming.running_totals import RunningTotals

DAILY_TOTALS = TableSpec(
    columns(
        id=STRING,
        day=DATE,
        messages=LONG,
        bytes=LONG,
        last_seen=TIMESTAMP,
        batch_id=LONG,
    ),
    key=("id", "day"),
    time_column="last_seen",
)
ANTENNA_USERS = TableSpec(
    columns(
        antenna_id=STRING,
        timestamp=TIMESTAMP,
        messages=LONG,
        users=BINARY,
        batch_id=LONG,
    ),
    key=("antenna_id", "timestamp"),
    time_column="timestamp",
)

_DAILY_MERGE_AGGS = {"messages": F.sum, "bytes": F.sum, "last_seen": F.max}
_ANTENNA_MERGE_AGGS = {"messages": F.sum, "users": hll_union_agg}


def start_daily_totals(
    intake: StreamSource, table: Table, run: StreamRunConfig
) -> StreamingQuery:
    """Start a stream that maintains the table read by `daily_totals`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.groupBy("id", utc_day().alias("day")).agg(
            count("*").alias("messages"),
            F.sum("bytes").alias("bytes"),
            timestamp_seconds(F.max("timestamp")).alias("last_seen"),
        )
        RunningTotals(table, _DAILY_MERGE_AGGS).add(increments, batch_id)

    return run.each_batch(
        intake.known_messages().select("id", "timestamp", "bytes"), process_batch
    )


def daily_totals(table: Table) -> DataFrame:
    """Return the running message count, total bytes and latest message time per known user and UTC day."""
    return RunningTotals(table, _DAILY_MERGE_AGGS).read()


def start_antenna_users(
    records: DataFrame, table: Table, run: StreamRunConfig
) -> StreamingQuery:
    """Start a stream that maintains the bounded-size HyperLogLog sketches read by `estimate_antenna_users`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_antenna_hour = batch_df.groupBy(
            "antenna_id", window_start("timestamp", HOUR).alias("timestamp")
        )
        increments = by_antenna_hour.agg(
            count("*").alias("messages"), distinct_sketch("id").alias("users")
        )
        RunningTotals(table, _ANTENNA_MERGE_AGGS).add(increments, batch_id)

    return run.each_batch(
        filter_valid_timestamps(decode(records), "id", "antenna_id").select(
            "antenna_id", "timestamp", "id"
        ),
        process_batch,
    )


def estimate_antenna_users(table: Table) -> DataFrame:
    """Return the message count and approximate distinct user count per antenna and hour."""
    return (
        RunningTotals(table, _ANTENNA_MERGE_AGGS)
        .read()
        .withColumn("users", distinct_estimate("users"))
    )
