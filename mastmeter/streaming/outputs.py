"""Optional live outputs that run alongside the speed layer. Each writes to the table of the same name."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from mastmeter.config import Settings
from mastmeter.schemas import METRICS, TableSpec
from mastmeter.sources.tables import Table
from mastmeter.streaming import (
    closures,
    ingest,
    live_totals,
    quota_alerts,
    side_outputs,
    silence,
    windows,
)
from mastmeter.streaming.intake import StreamSource
from mastmeter.streaming.runner import StreamRunConfig, StreamListener
from mastmeter.streaming.speed_layer import BatchCountListener
from mastmeter.streaming.user_table import prepare_stream_with_user_refresh, run_streams

OutputStarter = Callable[[SparkSession, Settings, str], StreamingQuery]


def _make_known_users_output(
    start_query: Callable[[StreamSource, Table, StreamRunConfig], StreamingQuery],
    spec: TableSpec,
) -> OutputStarter:
    def start_output(
        spark: SparkSession, settings: Settings, name: str
    ) -> StreamingQuery:
        source, run = prepare_stream_with_user_refresh(spark, settings, name)
        return start_query(source, settings.table(spark, name, spec), run)

    return start_output


def _start_enriched_messages(
    spark: SparkSession, settings: Settings, name: str
) -> StreamingQuery:
    users = settings.tables(spark).users
    table = settings.table(spark, name, side_outputs.ENRICHED)
    return side_outputs.start_enrichment(
        settings.record_stream(spark), users, table, settings.stream_run(name)
    )


def _start_quarantine(
    spark: SparkSession, settings: Settings, name: str
) -> StreamingQuery:
    quarantine_table = settings.table(spark, name, side_outputs.QUARANTINE)
    accepted_table = settings.table(spark, "accepted_messages", side_outputs.ACCEPTED)
    records = settings.record_stream(spark)
    users = settings.tables(spark).users
    return side_outputs.start_quarantine(
        records, users, quarantine_table, accepted_table, settings.stream_run(name)
    )


def _start_antenna_users(
    spark: SparkSession, settings: Settings, name: str
) -> StreamingQuery:
    table = settings.table(spark, name, live_totals.ANTENNA_USERS)
    return live_totals.start_antenna_users(
        settings.record_stream(spark), table, settings.stream_run(name)
    )


def _start_usage_after_closure(
    spark: SparkSession, settings: Settings, name: str
) -> StreamingQuery:
    records = settings.record_stream(spark)
    edits = settings.edit_stream(spark)
    table = settings.table(spark, name, closures.USAGE_AFTER_CLOSURE)
    run = settings.stream_run(name)
    lateness_days = settings.closure_lateness_days
    return closures.start_usage_after_closure(
        records, edits, table, run, lateness_days=lateness_days
    )


def _start_record_capture(
    spark: SparkSession, settings: Settings, name: str
) -> StreamingQuery:
    table = settings.table(spark, name, ingest.CAPTURED_RECORDS)
    return ingest.start_capture(
        spark, settings.required("topic"), table, settings.stream_run(name)
    )


LIVE_OUTPUTS: dict[str, OutputStarter] = {
    "quota_alerts": _make_known_users_output(
        quota_alerts.start_quota_alerts, quota_alerts.QUOTA_ALERTS
    ),
    "daily_totals": _make_known_users_output(
        live_totals.start_daily_totals, live_totals.DAILY_TOTALS
    ),
    "deduplicated_bytes": _make_known_users_output(
        windows.start_deduplicated_metrics, METRICS
    ),
    "hourly_antenna_load": _make_known_users_output(
        windows.start_hourly_antenna_load, windows.HOURLY_ANTENNA_LOAD
    ),
    "sliding_antenna_load": _make_known_users_output(
        windows.start_sliding_antenna_load, windows.SLIDING_ANTENNA_LOAD
    ),
    "top_apps": _make_known_users_output(windows.start_top_apps, windows.TOP_APPS),
    "sessions": _make_known_users_output(windows.start_sessions, windows.SESSIONS),
    "silence_alarms": _make_known_users_output(
        silence.start_silence_alarms, silence.SILENCE_ALARMS
    ),
    "enriched_messages": _start_enriched_messages,
    "quarantine": _start_quarantine,
    "antenna_users": _start_antenna_users,
    "usage_after_closure": _start_usage_after_closure,
    "captured_records": _start_record_capture,
}


def run_live_outputs(
    spark: SparkSession,
    settings: Settings,
    names: Sequence[str],
    listeners: Sequence[StreamListener] = (),
) -> None:
    """Run the named outputs until all finish or one fails. Each has its own checkpoint, so any subset can be run."""
    starters = {
        name: partial(LIVE_OUTPUTS[name], spark, settings, name) for name in names
    }
    run_streams(spark, settings, starters, [BatchCountListener(), *listeners])
