"""Detect traffic from recently closed accounts with a stream-stream join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from mastmeter.operators.decode import decode
from mastmeter.operators.metering import filter_valid_timestamps, drop_null_ids
from mastmeter.operators.users import is_delete_edit
from mastmeter.schemas import TIMESTAMP, LONG, RECORD_KEY, STRING, TableSpec, columns
from mastmeter.sources.tables import Table
from mastmeter.streaming.runner import StreamRunConfig

USAGE_AFTER_CLOSURE = TableSpec(
    columns(
        partition_id=LONG,
        record_offset=LONG,
        edit_id=LONG,
        id=STRING,
        closed_at=TIMESTAMP,
        used_at=TIMESTAMP,
        bytes=LONG,
    ),
    key=(*RECORD_KEY, "edit_id"),
    time_column="used_at",
)


def start_usage_after_closure(
    records: DataFrame,
    edits: DataFrame,
    table: Table,
    run: StreamRunConfig,
    watch_hours: int = 24,
    lateness_days: int = 4,
) -> StreamingQuery:
    """Join each account deletion to the messages its user sent in the next `watch_hours`, and append the matches.

    Either side may arrive first. State is evicted once both streams have advanced so far that a match would be more
    than `lateness_days` late; later rows are counted in the progress reports. Join state is partitioned by key, so to
    avoid skew, messages are salted with as many values as there are state partitions. Deletions are rare, so each is
    replicated across all salts.
    """
    spark = records.sparkSession
    watermark_delay = f"{lateness_days} days"
    num_salts = run.fixed(spark, "salts", run.width(spark))
    messages = filter_valid_timestamps(decode(records), "id").select(
        *RECORD_KEY,
        "id",
        "bytes",
        timestamp_seconds("timestamp").alias("used_at"),
        pmod(F.hash(*RECORD_KEY), lit(num_salts)).alias("salt"),
    )
    closures = drop_null_ids(edits.where(is_delete_edit())).select(
        "edit_id",
        col("id").alias("closed_id"),
        col("edited_at").alias("closed_at"),
        explode(sequence(lit(0), lit(num_salts - 1))).alias("closed_salt"),
    )
    matches = messages.withWatermark("used_at", watermark_delay).join(
        closures.withWatermark("closed_at", watermark_delay),
        expr(
            "id = closed_id AND salt = closed_salt"
            f" AND used_at >= closed_at AND used_at < closed_at + INTERVAL {watch_hours:d} HOURS"
        ),
    )
    return run.append_once(matches.select(USAGE_AFTER_CLOSURE.schema.names), table)
