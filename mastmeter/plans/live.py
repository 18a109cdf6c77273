"""Plans for streaming jobs alongside the speed layer. Each consumes the whole topic and returns its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mastmeter.plans import sql
from mastmeter.plans.staging import (
    TWO_DELIVERY_CUTOFFS,
    create_stream_run,
    create_scratch_table,
    create_replay,
)
from mastmeter.schemas import METRICS, TableSpec
from mastmeter.sources.export import Export
from mastmeter.sources.tables import Table
from mastmeter.streaming import closures, live_totals, quota_alerts, silence, windows
from mastmeter.streaming.intake import StreamSource
from mastmeter.streaming.runner import StreamRunConfig

_Job = Callable[[StreamSource, Table, StreamRunConfig], StreamingQuery]


def _run_to_completion(
    spark: SparkSession,
    start: Callable[[Table, StreamRunConfig], StreamingQuery],
    spec: TableSpec,
) -> Table:
    table = create_scratch_table(spark, "output", spec)
    start(table, create_stream_run(spark)).awaitTermination()
    return table


def _run_single_backlog(export: Export, start: _Job, spec: TableSpec) -> DataFrame:
    return _run_to_completion(
        export.spark, partial(start, StreamSource(export.topic, export.users)), spec
    ).read()


def _run_with_restart_at_noon(export: Export, start: _Job, spec: TableSpec) -> Table:
    replay = create_replay(export, TWO_DELIVERY_CUTOFFS)
    table = create_scratch_table(export.spark, "output", spec)
    run_config = create_stream_run(export.spark)
    for _ in replay.deliveries():
        start(
            StreamSource(replay.topic, export.users), table, run_config
        ).awaitTermination()
    return table


def stream_quota_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per email, quota and hour, with the arrival time at which usage first exceeded the quota."""
    table = _run_with_restart_at_noon(
        Export(spark, data_dir),
        quota_alerts.start_quota_alerts,
        quota_alerts.QUOTA_ALERTS,
    )
    return table.read()


QUOTA_ALERTS_SQL = f"""
WITH arrivals AS (
    SELECT email, quota, {sql.window_sql(3600)} AS timestamp, arrived_at, sum(bytes) AS bytes
    FROM {sql.METERED_TOPIC_SQL} WHERE bytes IS NOT NULL GROUP BY ALL),
running AS (SELECT *, sum(bytes) OVER (PARTITION BY email, quota, timestamp ORDER BY arrived_at) AS total FROM arrivals)
SELECT email, quota, timestamp, min(arrived_at) AS alerted_at, arg_min(total, arrived_at)::BIGINT AS usage
FROM running WHERE total > quota GROUP BY ALL"""


def stream_live_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each known user's daily usage totals in a stored table across a restart."""
    table = _run_with_restart_at_noon(
        Export(spark, data_dir),
        live_totals.start_daily_totals,
        live_totals.DAILY_TOTALS,
    )
    return live_totals.daily_totals(table)


DAILY_USER_TOTALS_SQL = f"""
SELECT id, {sql.DAY_SQL} AS day, count(*) AS messages, sum(bytes)::BIGINT AS bytes,
       {sql.to_timestamp_sql("max(timestamp)")} AS last_seen
FROM {sql.KNOWN_USER_MESSAGES_SQL} GROUP BY ALL"""


def stream_dedup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for closed 5-minute windows after deduplicating messages and user rows."""
    return _run_single_backlog(
        Export(spark, data_dir), windows.start_deduplicated_metrics, METRICS
    )


DEDUPLICATED_TOTALS_SQL = sql.totals_sql(
    sql.closed_window_messages_sql(
        f"(SELECT DISTINCT timestamp, app, id, antenna_id, bytes FROM {sql.KNOWN_USER_MESSAGES_SQL})",
        300,
    ),
    300,
)


def stream_hourly_from_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each antenna's closed 5-minute windows into closed hourly windows within the stream."""
    return _run_single_backlog(
        Export(spark, data_dir),
        windows.start_hourly_antenna_load,
        windows.HOURLY_ANTENNA_LOAD,
    )


HOURLY_ANTENNA_LOAD_SQL = f"""
SELECT {sql.window_sql(3600, "start")} AS timestamp, antenna_id, count(*) AS windows,
       sum(total)::BIGINT AS bytes, max(total)::BIGINT AS peak_5m
FROM (SELECT {sql.floor_sql("timestamp", 300)} AS start, antenna_id, sum(bytes) AS total
      FROM {sql.closed_window_messages_sql(sql.METERED_TOPIC_SQL, 3600)} GROUP BY ALL)
GROUP BY ALL"""


def stream_sliding_antenna_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messages, bytes and users per antenna over 15-minute windows that slide every 5 minutes."""
    return _run_single_backlog(
        Export(spark, data_dir),
        windows.start_sliding_antenna_load,
        windows.SLIDING_ANTENNA_LOAD,
    )


SLIDING_ANTENNA_LOAD_SQL = f"""
SELECT {sql.to_timestamp_sql("start")} AS timestamp, antenna_id, count(*) AS messages, sum(bytes)::BIGINT AS bytes,
       count(DISTINCT id) AS users
FROM (SELECT *, {sql.floor_sql("timestamp", 300)} - unnest([0, 300, 600]) AS start FROM {sql.KNOWN_USER_MESSAGES_SQL})
WHERE start + 900 <= {sql.WATERMARK_SQL} GROUP BY ALL"""


def stream_top_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three apps by bytes in each closed 5-minute window."""
    return _run_single_backlog(
        Export(spark, data_dir), windows.start_top_apps, windows.TOP_APPS
    )


TOP_APPS_SQL = f"""
SELECT timestamp, (row_number() OVER (PARTITION BY timestamp ORDER BY value DESC, app))::INT AS place, app, value
FROM (SELECT {sql.window_sql(300)} AS timestamp, app, sum(bytes)::BIGINT AS value
      FROM {sql.closed_window_messages_sql(sql.METERED_TOPIC_SQL, 300)} WHERE app IS NOT NULL AND bytes IS NOT NULL GROUP BY ALL)
QUALIFY place <= 3"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a usage record for each closed session."""
    return _run_single_backlog(
        Export(spark, data_dir), windows.start_sessions, windows.SESSIONS
    )


CLOSED_SESSIONS_SQL = f"""
SELECT id, {sql.to_timestamp_sql("min(timestamp)")} AS started_at, {sql.to_timestamp_sql("max(timestamp)")} AS ended_at,
       count(*) AS messages, sum(bytes)::BIGINT AS bytes
FROM {sql.sessions_sql(sql.KNOWN_USER_MESSAGES_SQL)} GROUP BY id, session HAVING max(timestamp) + 1800 <= {sql.WATERMARK_SQL}"""


def stream_antenna_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect antenna silence periods longer than an hour, with a null `resumed_at` for ongoing ones."""
    start = partial(silence.start_silence_alarms, is_complete=True)
    alarms = _run_single_backlog(Export(spark, data_dir), start, silence.SILENCE_ALARMS)
    return silence.get_silence_periods(alarms)


SILENCES_SQL = f"""
SELECT antenna_id, {sql.to_timestamp_sql("timestamp")} AS silent_since, {sql.to_timestamp_sql("next_time")} AS resumed_at
FROM (SELECT *, lead(timestamp) OVER (PARTITION BY antenna_id ORDER BY timestamp) AS next_time
      FROM (SELECT DISTINCT antenna_id, timestamp FROM {sql.KNOWN_USER_MESSAGES_SQL} WHERE antenna_id IS NOT NULL))
WHERE coalesce(next_time, {sql.WATERMARK_SQL}) - timestamp > 3600"""


def stream_usage_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages sent within 24 hours after their user was deleted, with one row per matching delete."""
    export = Export(spark, data_dir)
    start = partial(
        closures.start_usage_after_closure, export.record_stream, export.edit_stream
    )
    return _run_to_completion(spark, start, closures.USAGE_AFTER_CLOSURE).read()


USAGE_AFTER_CLOSURE_SQL = f"""
SELECT partition_id, record_offset, edit_id, id, edited_at AS closed_at,
       {sql.to_timestamp_sql("timestamp")} AS used_at, bytes
FROM {sql.DECODED_SQL} JOIN {sql.EDITS_SQL} USING (id)
WHERE op = 'delete' AND used_at >= edited_at AND used_at < edited_at + INTERVAL 24 HOURS"""


def approx_antenna_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact message counts and approximate distinct users per antenna and hour, including open windows."""
    start = partial(
        live_totals.start_antenna_users, Export(spark, data_dir).record_stream
    )
    return live_totals.estimate_antenna_users(
        _run_to_completion(spark, start, live_totals.ANTENNA_USERS)
    )
