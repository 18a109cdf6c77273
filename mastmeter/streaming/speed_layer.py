"""The speed layer: archive every record, and append 5-minute totals as their windows close."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from mastmeter.config import Settings
from mastmeter.functions.clock import (
    FIVE_MINUTES,
    is_valid_epoch,
    hour_partition_columns,
    window_start,
)
from mastmeter.operators.decode import decode
from mastmeter.operators.joins import lookup
from mastmeter.operators.merge import append_missing
from mastmeter.operators.metering import (
    aggregate_byte_totals,
    filter_valid_timestamps,
    count_user_rows,
    scale_bytes_by_copies,
)
from mastmeter.schemas import HOUR_PARTITION_SCHEMA, MESSAGE_SCHEMA, METRICS
from mastmeter.session import session_settings
from mastmeter.sources.files import ROWS_PER_FILE, rebalance_for_write
from mastmeter.sources.scratch import cached
from mastmeter.streaming.intake import StreamSource, event_window, with_watermark
from mastmeter.streaming.runner import StreamListener
from mastmeter.streaming.side_outputs import LATE_MESSAGES, RECORD_POSITION
from mastmeter.streaming.user_table import prepare_stream_with_user_refresh, run_streams

log = logging.getLogger(__name__)

_INTAKE = "intake"
_LATE = "late"

# Drop late messages using the same watermark that closes their window, instead of the previous micro-batch's.
_SINGLE_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def _totals_and_messages(intake: StreamSource) -> DataFrame:
    """Union the closed 5-minute totals with a row per metered message, which has its position and a null `type`.

    Counts of unmetered records are published as observed metrics in the progress reports.
    """
    decoded_df = intake.messages("readable", *RECORD_POSITION.names)
    joined_df = lookup(
        decoded_df,
        count_user_rows(intake.users),
        "id",
        "left",
        find_hot=intake.hot_senders,
    )
    observed_df = joined_df.observe(
        _INTAKE,
        count("*").alias("records"),
        count_if(~col("readable")).alias("unreadable"),
        count_if(col("readable") & col("copies").isNull()).alias("unknown_user"),
        count_if(col("copies").isNotNull() & ~is_valid_epoch()).alias(
            "impossible_time"
        ),
    )
    metered_df = with_watermark(
        scale_bytes_by_copies(filter_valid_timestamps(observed_df, "copies"))
    )
    totals = aggregate_byte_totals(
        metered_df, FIVE_MINUTES, closing=event_window(FIVE_MINUTES)
    )
    window_start_col = window_start("timestamp", FIVE_MINUTES).alias("timestamp")
    messages = filter_valid_timestamps(joined_df, "copies").select(
        window_start_col, "id", col("bytes").alias("value"), *RECORD_POSITION.names
    )
    return totals.unionByName(messages, allowMissingColumns=True)


def start_metrics(
    spark: SparkSession,
    settings: Settings,
    on_late: Callable[[int, int], None] | None = None,
) -> StreamingQuery:
    """Start the stream that appends each closed window once to the 5-minute table. New users need no restart.

    A metered message is aggregated into its window or, if that has closed, written to the late messages table. Both
    paths use the same micro-batch and watermark. `on_late` receives each micro-batch's id and late message count.
    """
    intake, run = prepare_stream_with_user_refresh(spark, settings, "metrics")
    metrics_table = settings.tables(spark).metrics_5m
    late_table = settings.table(spark, settings.names.late_messages, LATE_MESSAGES)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        watermark = run.watermark(spark, batch_id)
        is_total = isnotnull("type")
        # As in `with_watermark`, pre-1970 windows close together with the first window of 1970.
        is_closed = (
            greatest(unix_seconds("timestamp"), lit(0)) + FIVE_MINUTES <= watermark
        )
        with cached(batch_df.where(is_total | is_closed)) as output_df:
            num_totals, num_late = output_df.agg(
                count_if(is_total), count_if(~is_total)
            ).first()
            totals_df = output_df.where(is_total).select(METRICS.schema.names)
            late_df = output_df.where(~is_total).withColumnsRenamed(
                {"timestamp": "window_start", "value": "bytes"}
            )
            late_df = late_df.withColumn("watermark", timestamp_seconds(lit(watermark)))
            if num_totals:
                append_missing(metrics_table, totals_df)
            if num_late:
                append_missing(late_table, late_df)
        if on_late:
            on_late(batch_id, num_late)

    with session_settings(spark, _SINGLE_WATERMARK_CONF):
        return run.each_batch(_totals_and_messages(intake), write_batch)


def start_archive(spark: SparkSession, settings: Settings) -> StreamingQuery:
    """Start the stream that archives every record, including malformed ones, partitioned by UTC event hour.

    The file sink's commit log makes this exactly-once across restarts and hides uncommitted files from readers. Late
    messages leave every task with a few rows for many hours, so rows are rebalanced by hour to avoid small files.
    """
    messages = (
        decode(settings.record_stream(spark))
        .select(MESSAGE_SCHEMA.names)
        .withColumns(hour_partition_columns())
    )
    writer = (
        rebalance_for_write(messages, HOUR_PARTITION_SCHEMA.names)
        .writeStream.format("parquet")
        .partitionBy(HOUR_PARTITION_SCHEMA.names)
    )
    writer = writer.options(path=settings.archive, maxRecordsPerFile=ROWS_PER_FILE)
    return settings.stream_run("archive").start(spark, writer)


def batch_counts(progress: StreamingQueryProgress) -> dict[str, int]:
    """Return the counters available in a micro-batch's progress report.

    The metric stream counts `records`, and the `unreadable`, `unknown_user`, `impossible_time` and `late` among them.
    For other stateful streams, `late` is the number of rows dropped by the watermark, which may be partial aggregates.
    """
    counts = {}
    if progress.stateOperators:
        counts[_LATE] = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
    for metrics_row in progress.observedMetrics.values():
        counts |= metrics_row.asDict()
    return counts


class BatchCountListener:
    """Logs and accumulates micro-batch counts. Register it first: it adds the late count that other listeners read."""

    def __init__(self):
        self.counts = Counter()
        self._late: dict[int, int] = {}

    def on_late(self, batch_id: int, num_late: int) -> None:
        self._late[batch_id] = num_late

    def on_batch(self, stream_name: str, progress: StreamingQueryProgress) -> None:
        if progress.stateOperators and progress.batchId in self._late:
            progress.observedMetrics[_LATE] = Row(late=self._late.pop(progress.batchId))
        counts = batch_counts(progress)
        self.counts.update(counts)
        log.info(
            "%s batch %d counted %s",
            stream_name,
            progress.batchId,
            {"records": progress.numInputRows} | counts,
        )
        if counts.get(_LATE):
            log.warning(
                "%s batch %d had %d late rows",
                stream_name,
                progress.batchId,
                counts[_LATE],
            )

    def on_failure(self, stream_name: str, error: Exception) -> None:
        log.error("the %s stream failed, so the others are stopped", stream_name)


def run_speed_layer(
    spark: SparkSession, settings: Settings, listeners: Sequence[StreamListener] = ()
) -> Counter:
    """Run the metric and archive streams until they terminate or one fails, and return their summed `batch_counts`."""
    count_listener = BatchCountListener()
    query_factories = {
        "archive": lambda: start_archive(spark, settings),
        "metrics": lambda: start_metrics(spark, settings, count_listener.on_late),
    }
    run_streams(spark, settings, query_factories, [count_listener, *listeners])
    log.info("the speed layer ended with these counts: %s", dict(count_listener.counts))
    return count_listener.counts
