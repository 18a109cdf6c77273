"""Archive maintenance: compaction, partition repair and retention.

An archive written by a stream can't be modified in place because its commit log lists every file. Each job therefore
publishes a new version to a separate location and leaves the source archive unchanged, even on failure.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, xxhash64

from mastmeter.functions.clock import (
    epoch_seconds,
    hour_partition_columns,
    valid_epoch_or_null,
    utc_day,
)
from mastmeter.functions.numbers import sum_or_zero
from mastmeter.operators.joins import (
    SkewThreshold,
    find_hot_keys,
    null_safe_join,
    sample_for_skew,
)
from mastmeter.schemas import (
    ARCHIVE_SCHEMA,
    DATE,
    HOUR_PARTITION_SCHEMA,
    LONG,
    MESSAGE_SCHEMA,
    STRING,
    columns,
)
from mastmeter.sources.archive import (
    align_with_archive_partitions,
    repartition_by_hour,
    read_archive,
    write_arranged,
)
from mastmeter.sources.files import ROWS_PER_FILE
from mastmeter.sources.versions import VersionedOutput

_PARTITION_COLUMNS = HOUR_PARTITION_SCHEMA.names
_DUPLICATE_SKEW_THRESHOLD = SkewThreshold(tasks=0.5, rows=20)
_SUMMARY_SCHEMA = columns(day=DATE, id=STRING, app=STRING, messages=LONG, bytes=LONG)


def _publish_archive(
    rows: DataFrame, output: VersionedOutput, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    with output.publishing() as version_dir:
        write_arranged(rows, version_dir, rows_per_file)
    return read_archive(rows.sparkSession, version_dir)


def compact_archive(
    archive: DataFrame, output: VersionedOutput, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Publish a compacted, deduplicated archive and return per-partition statistics from the written files.

    Rows with a null timestamp are all kept: they look identical, but each represents a different malformed message.
    """
    stats_after = (
        _publish_archive(
            _deduplicate_messages(archive.select(ARCHIVE_SCHEMA.names)),
            output,
            rows_per_file,
        )
        .groupBy(*_PARTITION_COLUMNS, "_metadata.file_name")
        .agg(count("*").alias("rows"), F.sum("bytes").alias("bytes"))
        .groupBy(_PARTITION_COLUMNS)
        .agg(
            F.sum("rows").alias("rows_after"),
            F.sum("bytes").alias("bytes"),
            count("*").alias("files"),
        )
    )
    stats_before = archive.groupBy(_PARTITION_COLUMNS).agg(
        count("*").alias("rows_before")
    )
    return null_safe_join(stats_before, stats_after, _PARTITION_COLUMNS, "left")


def _deduplicate_messages(archive: DataFrame) -> DataFrame:
    """Deduplicate messages with one range shuffle that both clusters rows by hour and co-locates duplicates.

    Heavily duplicated messages (hot keys) are deduplicated first, since all their copies would land in one task.
    """
    timestamped = archive.where(col("timestamp").isNotNull()).withColumn(
        "content", xxhash64(*MESSAGE_SCHEMA.names)
    )
    is_hot_key = xxhash64("content").isin(
        sorted(
            find_hot_keys(
                sample_for_skew(timestamped), "content", _DUPLICATE_SKEW_THRESHOLD
            )
        )
    )
    regular_rows = (
        timestamped.where(~is_hot_key)
        .repartitionByRange(*_PARTITION_COLUMNS, "content")
        .distinct()
        .drop("content")
    )
    hot_or_null_rows = (
        timestamped.where(is_hot_key)
        .drop("content")
        .distinct()
        .union(archive.where(col("timestamp").isNull()))
    )
    return regular_rows.union(repartition_by_hour(hot_or_null_rows))


def repair_partitions(archive: DataFrame, output: VersionedOutput) -> DataFrame:
    """Publish the archive repartitioned by UTC event hour, and report the rows moved in and out of each partition."""
    expected_partition = struct(
        *(value.alias(name) for name, value in hour_partition_columns().items())
    )
    is_correct = struct(*_PARTITION_COLUMNS) == expected_partition
    repaired = align_with_archive_partitions(archive.where(is_correct), archive).union(
        repartition_by_hour(
            archive.where(~is_correct).withColumns(hour_partition_columns())
        )
    )
    counts_after = (
        _publish_archive(repaired, output).groupBy(_PARTITION_COLUMNS).count()
    )

    source_target_counts = archive.groupBy(
        struct(*_PARTITION_COLUMNS).alias("filed"), expected_partition.alias("proper")
    ).count()
    moved_count = when(col("filed") != col("proper"), col("count"))
    return (
        source_target_counts.select(
            "filed.*", col("count").alias("rows_before"), moved_count.alias("moved_out")
        )
        .unionByName(
            source_target_counts.select("proper.*", moved_count.alias("moved_in")),
            allowMissingColumns=True,
        )
        .unionByName(
            counts_after.withColumnRenamed("count", "rows_after"),
            allowMissingColumns=True,
        )
        .groupBy(_PARTITION_COLUMNS)
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("rows_before", "moved_out", "moved_in", "rows_after")
            )
        )
    )


@dataclass(frozen=True)
class ArchiveTiers:
    """An archive's `raw` rows and the `summary` (day, id, app, messages, bytes) of its expired rows."""

    raw: DataFrame
    summary: DataFrame | None = None


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SUMMARY_SCHEMA).parquet(path)


def expire_messages(
    tiers: ArchiveTiers, cutoff: datetime, output: VersionedOutput
) -> ArchiveTiers:
    """Roll up raw rows older than the cutoff into the summary, publish both tiers, and return the published data.

    The tiers are published atomically, so usage is never double-counted or lost. If no rows have expired, as on a
    rerun, nothing is written.
    """
    is_expired = coalesce(valid_epoch_or_null() < epoch_seconds(cutoff), lit(False))
    expired = tiers.raw.where(is_expired)
    if expired.isEmpty():
        return tiers
    summary_rows = expired.select(
        utc_day().alias("day"), "id", "app", lit(1).alias("messages"), "bytes"
    )
    if tiers.summary is not None:
        summary_rows = summary_rows.unionByName(tiers.summary)
    totals = summary_rows.groupBy("day", "id", "app").agg(
        F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes")
    )
    with output.publishing() as version_dir:
        totals.write.parquet(f"{version_dir}/summary")
        write_arranged(
            align_with_archive_partitions(tiers.raw.where(~is_expired), tiers.raw),
            f"{version_dir}/raw",
        )
    return ArchiveTiers(
        read_archive(output.spark, f"{version_dir}/raw"),
        read_summary(output.spark, f"{version_dir}/summary"),
    )


def summarize_tiers(tiers: ArchiveTiers) -> DataFrame:
    """Return the stored row count, message count and total bytes per tier and UTC day."""
    raw_day = utc_day(valid_epoch_or_null()).alias("day")
    rows = tiers.raw.select(
        lit("raw").alias("tier"), raw_day, lit(1).alias("messages"), "bytes"
    )
    if tiers.summary is not None:
        rows = rows.unionByName(
            tiers.summary.select(
                lit("summary").alias("tier"), "day", "messages", "bytes"
            )
        )
    return rows.groupBy("tier", "day").agg(
        count("*").alias("stored_rows"),
        F.sum("messages").alias("messages"),
        F.sum("bytes").alias("bytes"),
    )
