"""The batch layer for one archived hour: hourly totals, quota breaches and the historical copy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mastmeter.config import Settings
from mastmeter.functions.clock import HOUR, epoch_seconds, window_start
from mastmeter.jobs.fragments import IncrementalMetricWriter
from mastmeter.operators.joins import lookup
from mastmeter.operators.merge import append_missing, upsert_by_key
from mastmeter.operators.metering import aggregate_hourly_totals, totals_and_breaches
from mastmeter.session import run_concurrently
from mastmeter.sources.archive import overwrite_hour_partitions, read_hour
from mastmeter.sources.tables import Table


def run_hourly_metrics(
    spark: SparkSession, hour: datetime, archive_path: str, users: Table, target: Table
) -> None:
    """Append the totals for one hour partition to `target`, without writing any other output."""
    IncrementalMetricWriter(target).add(
        hour,
        aggregate_hourly_totals(
            read_hour(spark, archive_path, hour), users.read_required()
        ),
    )


def run_batch_layer(
    spark: SparkSession,
    settings: Settings,
    hour: datetime,
    replace_history: bool = False,
) -> None:
    """Process one hour partition. A rerun adds only the messages that have arrived in the partition since.

    Overwrites the hour's historical partition, or the entire historical archive if `replace_history` is set. Totals
    and breaches for hours that were already backfilled are deferred to the next backfill.
    """
    tables = settings.tables(spark)
    backfill_progress = settings.finished_hours(spark)
    messages = read_hour(spark, settings.archive, hour)
    with totals_and_breaches(messages, tables.users.read_required()) as (
        totals,
        breaches,
    ):
        if backfill_progress.exists():
            backfilled_hours = backfill_progress.read().select(
                col("hour").alias("timestamp")
            )
            totals, breaches = (
                lookup(df, backfilled_hours, "timestamp", "left_anti")
                for df in (totals, breaches)
            )
        run_concurrently(
            spark,
            lambda: IncrementalMetricWriter(tables.metrics_hourly).add(hour, totals),
            lambda: _write_breaches(tables.quota_breaches, breaches, hour),
            lambda: overwrite_hour_partitions(
                messages, settings.historical, replace_history
            ),
        )


def _write_breaches(table: Table, breaches: DataFrame, hour: datetime) -> None:
    """Upsert breaches for the partition's own hour, and insert those for other hours only if missing.

    The partition has only partial data for other hours, which must not overwrite a stored breach.
    """
    if not table.exists():
        table.append(breaches)
        return
    is_partition_hour = col("timestamp") == window_start(lit(epoch_seconds(hour)), HOUR)
    upsert_by_key(table, breaches.where(is_partition_hour))
    append_missing(table, breaches.where(~is_partition_hour))
