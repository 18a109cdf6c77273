"""Streams that append a row once its window or session has closed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    session_window,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from mastmeter.functions.clock import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    floor_to_window,
    window_start,
)
from mastmeter.operators.merge import append_missing
from mastmeter.operators.metering import aggregate_byte_totals
from mastmeter.operators.sequences import top_per_group
from mastmeter.reports.users import SESSION_PAUSE
from mastmeter.schemas import (
    APP_TOTAL,
    TIMESTAMP,
    INT,
    LONG,
    MESSAGE_SCHEMA,
    STRING,
    TableSpec,
    columns,
)
from mastmeter.sources.tables import Table
from mastmeter.streaming.intake import StreamSource, event_window, with_watermark
from mastmeter.streaming.runner import StreamRunConfig

# `with_watermark` clamps pre-1970 timestamps to the epoch, which would merge distinct sliding windows and sessions.
# Their event time is therefore measured from year 1 instead.
_YEAR_ONE_TO_1970 = 719_162 * DAY

HOURLY_ANTENNA_LOAD = TableSpec(
    columns(
        timestamp=TIMESTAMP, antenna_id=STRING, windows=LONG, bytes=LONG, peak_5m=LONG
    ),
    key=("timestamp", "antenna_id"),
    time_column="timestamp",
)
SLIDING_ANTENNA_LOAD = TableSpec(
    columns(
        timestamp=TIMESTAMP, antenna_id=STRING, messages=LONG, bytes=LONG, users=LONG
    ),
    key=("timestamp", "antenna_id"),
    time_column="timestamp",
)
TOP_APPS = TableSpec(
    columns(timestamp=TIMESTAMP, place=INT, app=STRING, value=LONG),
    key=("timestamp", "place"),
    time_column="timestamp",
)
SESSIONS = TableSpec(
    columns(
        id=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP, messages=LONG, bytes=LONG
    ),
    key=("id", "started_at"),
    time_column="started_at",
)


def _watermarked_from_year_one(messages: DataFrame) -> DataFrame:
    return with_watermark(
        messages.withColumn("clock", col("timestamp") + _YEAR_ONE_TO_1970), "clock"
    )


def start_deduplicated_metrics(
    intake: StreamSource, table: Table, run: StreamRunConfig
) -> StreamingQuery:
    """Append 5-minute metrics, counting duplicate messages and duplicate user rows only once.

    The state holds one row per distinct message until its window closes. Unlike `dropDuplicates`, grouping
    deduplicates before the shuffle, so a heavily duplicated message doesn't overload one task.
    """
    deduplicated_df = (
        with_watermark(intake.known_messages())
        .groupBy(event_window(FIVE_MINUTES), *MESSAGE_SCHEMA.names)
        .count()
    )
    return run.each_batch(
        deduplicated_df,
        lambda batch_df, _: append_missing(
            table, aggregate_byte_totals(batch_df, FIVE_MINUTES)
        ),
    )


def start_hourly_antenna_load(
    intake: StreamSource, table: Table, run: StreamRunConfig
) -> StreamingQuery:
    """Append each antenna's hourly bytes and 5-minute peak, rolled up from its closed 5-minute totals."""
    totals_5m = (
        with_watermark(intake.metered_messages())
        .groupBy(
            event_window(FIVE_MINUTES),
            floor_to_window("timestamp", FIVE_MINUTES).alias("start"),
            "antenna_id",
        )
        .agg(F.sum("bytes").alias("load"))
    )
    grouped_by_hour = totals_5m.groupBy(
        window("window", "1 hour"),
        window_start("start", HOUR).alias("timestamp"),
        "antenna_id",
    )
    loads = grouped_by_hour.agg(
        count("*").alias("windows"),
        F.sum("load").alias("bytes"),
        F.max("load").alias("peak_5m"),
    )
    return run.append_once(loads.drop("window"), table)


def start_sliding_antenna_load(
    intake: StreamSource,
    table: Table,
    run: StreamRunConfig,
    width: int = 900,
    step: int = FIVE_MINUTES,
) -> StreamingQuery:
    """Append each antenna's message, byte and exact user counts over `width` seconds, sliding every `step` seconds.

    The state holds one row per window, antenna and user rather than a set of users per antenna, so a hot antenna's
    state is spread across all tasks. All rows of a window close in the same micro-batch, which only has to count them.
    """
    user_totals = (
        _watermarked_from_year_one(intake.known_messages())
        .groupBy(event_window(width, step), "antenna_id", "id")
        .agg(count("*").alias("messages"), F.sum("bytes").alias("bytes"))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        window_start_col = timestamp_seconds(
            unix_seconds("window.start") - _YEAR_ONE_TO_1970
        )
        loads = batch_df.groupBy(window_start_col.alias("timestamp"), "antenna_id").agg(
            F.sum("messages").alias("messages"),
            F.sum("bytes").alias("bytes"),
            count("*").alias("users"),
        )
        append_missing(table, loads)

    return run.each_batch(user_totals, write_batch)


def start_top_apps(
    intake: StreamSource, table: Table, run: StreamRunConfig, places: int = 3
) -> StreamingQuery:
    """Append the top `places` apps by bytes for each 5-minute window, ranked in the micro-batch that closes it."""
    messages = with_watermark(intake.metered_messages())
    totals = aggregate_byte_totals(
        messages, FIVE_MINUTES, [APP_TOTAL], closing=event_window(FIVE_MINUTES)
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        # Drop nulls only at this point, so messages with a null app or bytes still advance the watermark.
        app_totals = batch_df.select(
            "timestamp", col("id").alias("app"), "value"
        ).dropna()
        append_missing(
            table,
            top_per_group(
                app_totals, ["timestamp"], [desc("value"), asc("app")], places
            ),
        )

    return run.each_batch(totals, write_batch)


def start_sessions(
    intake: StreamSource, table: Table, run: StreamRunConfig, pause: int = SESSION_PAUSE
) -> StreamingQuery:
    """Append a usage record for each session once its user has been inactive for more than `pause` seconds."""
    sessions = (
        _watermarked_from_year_one(intake.known_messages())
        .groupBy("id", session_window("event_time", f"{pause} seconds"))
        .agg(
            timestamp_seconds(F.min("timestamp")).alias("started_at"),
            timestamp_seconds(F.max("timestamp")).alias("ended_at"),
            count("*").alias("messages"),
            F.sum("bytes").alias("bytes"),
        )
    )
    return run.append_once(sessions.drop("session_window"), table)
