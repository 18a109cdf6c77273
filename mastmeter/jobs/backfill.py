"""Backfill the batch layer over many hours, recording progress after each batch so an interrupted run can resume."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_xor,
    col,
    collect_set,
    explode,
    max_by,
    timestamp_seconds,
    unix_seconds,
    xxhash64,
    zeroifnull,
)

from mastmeter.config import Settings
from mastmeter.functions.clock import (
    HOUR,
    epoch_seconds,
    partition_start_seconds,
    hour_partition_columns,
)
from mastmeter.operators.merge import overwrite_period
from mastmeter.operators.metering import totals_and_breaches
from mastmeter.session import run_concurrently
from mastmeter.sources.archive import (
    in_candidate_partitions,
    overwrite_hour_partitions,
    read_archive,
)
from mastmeter.sources.archive_index import ArchiveIndex
from mastmeter.sources.scratch import cached
from mastmeter.sources.tables import Period

log = logging.getLogger(__name__)


def run_backfill(
    spark: SparkSession,
    settings: Settings,
    start: datetime | None = None,
    end: datetime | None = None,
    hours_per_step: int = 168,
    max_steps: int | None = None,
    archive_path: str | None = None,
) -> int:
    """Process the pending archived hours in [`start`, `end`) and return how many were processed.

    A completed hour becomes pending again when the files containing its messages change, so late data triggers
    reprocessing. Totals are computed by event time, regardless of partition, and overwrite everything stored for
    their hours. When a range is given, new files more than a day outside it are not read.

    Each batch processes its hours together before marking them complete, so an interrupted batch is simply rerun.
    `max_steps` limits the number of batches to fit a maintenance window. `archive_path` overrides the deployment's
    archive, for example with a compacted one.
    """
    users = settings.tables(spark).users.read_required()
    index = settings.archive_index(spark, archive_path)
    progress_table = settings.finished_hours(spark)

    hours = _list_archived_hours(index.entries(in_candidate_partitions(start, end)))
    if start:
        hours = hours.where(col("start") >= epoch_seconds(start))
    if end:
        hours = hours.where(col("start") < epoch_seconds(end))
    processed_count = 0
    with cached(hours):
        for batch in islice(
            _steps(_find_pending_hours(hours, progress_table.read()), hours_per_step),
            max_steps,
        ):
            _process_batch(settings, index, users, batch)
            progress_table.append(batch.record)
            processed_count += len(batch.hours)
            log.info("backfill has finished %d hours", processed_count)
    return processed_count


@dataclass(frozen=True)
class _BackfillBatch:
    """A sorted batch of hours, the partitions containing their messages, and the rows that mark them complete."""

    hours: list[int]
    folders: list[int]
    record: DataFrame


def _list_archived_hours(entries: DataFrame) -> DataFrame:
    """List each hour with a message or partition: its `start`, source partitions (`folders`) and `files` checksum."""
    hour_starts = array_distinct(array_compact(array("sent", "folder")))
    return (
        entries.withColumn("start", explode(hour_starts))
        .groupBy("start")
        .agg(
            collect_set("folder").alias("folders"),
            bit_xor(xxhash64(*entries.columns)).alias("files"),
        )
    )


def _find_pending_hours(hours: DataFrame, completed_hours: DataFrame) -> DataFrame:
    """Return the hours that are new or whose files changed since they were processed, with their next `revision`."""
    latest = completed_hours.groupBy(unix_seconds("hour").alias("start")).agg(
        F.max("revision").alias("revision"),
        max_by("files", "revision").alias("covered"),
    )
    changed = hours.join(latest, "start", "left").where(
        ~col("files").eqNullSafe(col("covered"))
    )
    return changed.select(
        "start", "folders", "files", (zeroifnull("revision") + 1).alias("revision")
    )


def _steps(pending: DataFrame, batch_size: int) -> Iterator[_BackfillBatch]:
    """Yield the pending hours in chronological order, in batches of up to `batch_size`."""
    remaining = pending
    while (
        arrow_table := remaining.orderBy("start").limit(batch_size).toArrow()
    ).num_rows:
        hours = arrow_table["start"].to_pylist()
        partitions = (
            arrow_table["folders"].combine_chunks().flatten().unique().to_pylist()
        )
        progress_rows = pending.sparkSession.createDataFrame(
            arrow_table.drop_columns("folders")
        ).coalesce(1)
        yield _BackfillBatch(
            hours,
            partitions,
            progress_rows.withColumn("hour", timestamp_seconds("start")),
        )
        if len(hours) < batch_size:
            return
        remaining = pending.where(col("start") > hours[-1])


def _process_batch(
    settings: Settings, index: ArchiveIndex, users: DataFrame, batch: _BackfillBatch
) -> None:
    spark = index.spark
    period = Period.of_windows(batch.hours, HOUR)
    tables = settings.tables(spark)
    # The historical archive mirrors the source partitions, as in the single-hour job. Rows without a valid hour
    # partition are partitioned by event time.
    partitioned = read_archive(spark, index.archive_path).where(
        partition_start_seconds().isin(batch.hours)
    )
    unpartitioned = index.sent_from(period, []).withColumns(hour_partition_columns())
    with totals_and_breaches(index.sent_from(period, batch.folders), users) as (
        totals,
        breaches,
    ):
        run_concurrently(
            spark,
            lambda: overwrite_period(tables.metrics_hourly, totals, period),
            lambda: overwrite_period(tables.quota_breaches, breaches, period),
            lambda: overwrite_hour_partitions(
                partitioned.unionByName(unpartitioned), settings.historical
            ),
        )
