"""Metric table maintenance: rebuilding, merging, restating and consolidating."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from mastmeter.functions.clock import (
    FIVE_MINUTES,
    HOUR,
    epoch_seconds,
    floor_to_window,
    window_start,
)
from mastmeter.operators.decode import decode
from mastmeter.operators.merge import overwrite_timestamps, upsert_by_key
from mastmeter.operators.metering import (
    aggregate_byte_totals,
    aggregate_combined_totals,
    get_metered_messages,
    filter_valid_timestamps,
)
from mastmeter.schemas import (
    TIMESTAMP,
    LONG,
    MESSAGE_SCHEMA,
    METRICS,
    STRING,
    TableSpec,
    columns,
)
from mastmeter.sources.archive_index import ArchiveIndex
from mastmeter.sources.scratch import cached
from mastmeter.sources.tables import ParquetTable, Period, Table
from mastmeter.sources.versions import VersionedOutput

CORRECTIONS = TableSpec(
    columns(
        timestamp=TIMESTAMP,
        id=STRING,
        type=STRING,
        old_value=LONG,
        late_value=LONG,
        value=LONG,
    ),
    key=METRICS.key,
    time_column="timestamp",
)

# A metric table whose `action` column records how the latest merge for that day affected each row.
MERGED_METRICS = replace(
    METRICS, schema=StructType([*METRICS.schema, *columns(action=STRING)])
)


def rebuild_five_minute_metrics(
    messages: DataFrame, users: DataFrame, table: Table
) -> None:
    """Recompute the 5-minute totals from archived messages, fully overwriting each window that has new totals."""
    overwrite_timestamps(
        table,
        aggregate_byte_totals(get_metered_messages(messages, users), FIVE_MINUTES),
    )


def restate_late_hours(
    records: DataFrame,
    archive: ArchiveIndex,
    users: DataFrame,
    cutoff: datetime,
    table: Table,
) -> None:
    """Upsert into a `CORRECTIONS` table the hourly totals affected by unarchived messages sent before `cutoff`.

    Only the partitions containing messages from those hours are read. Each correction stores the full restated total
    and replaces any earlier correction for its key, so late-arriving bytes are never double-counted.
    """
    late_messages = filter_valid_timestamps(
        decode(records).select(MESSAGE_SCHEMA.names), "id"
    ).where(col("timestamp") < epoch_seconds(cutoff))
    with cached(late_messages):
        affected_hours = [
            start
            for (start,) in late_messages.select(floor_to_window("timestamp", HOUR))
            .distinct()
            .collect()
        ]
        archived_messages = archive.sent_in(Period.of_windows(affected_hours, HOUR))
        totals = aggregate_combined_totals(
            archived_messages, late_messages, users, window_start("timestamp", HOUR)
        )
        column_mapping = {
            "period": "timestamp",
            "archived": "old_value",
            "recent": "late_value",
        }
        upsert_by_key(
            table, totals.where("has_recent").withColumnsRenamed(column_mapping)
        )


def deduplicate_and_sum_metrics(metrics: DataFrame) -> DataFrame:
    """Drop exact duplicates and sum values per key. `replays` counts the dropped rows and `fragments` the summed rows."""
    return (
        metrics.groupBy(METRICS.schema.names)
        .count()
        .groupBy(*METRICS.key)
        .agg(
            F.sum("value").alias("value"),
            count("*").alias("fragments"),
            F.sum(col("count") - 1).alias("replays"),
        )
        .select(*METRICS.schema.names, "fragments", "replays")
    )


def consolidate_metrics(metrics: DataFrame, output: VersionedOutput) -> DataFrame:
    """Publish the consolidated metric table and return its rows with their `fragments` and `replays` counts."""
    consolidated = deduplicate_and_sum_metrics(metrics)
    with output.publishing() as version_path:
        ParquetTable(output.spark, version_path, METRICS).append(consolidated)
    return consolidated
