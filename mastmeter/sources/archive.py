"""The usage message archive, stored as Parquet partitioned by year/month/day/hour."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, input_file_name, lit

from mastmeter.functions.clock import (
    DAY,
    MAX_EPOCH_SECONDS,
    epoch_seconds,
    partition_start_seconds,
)
from mastmeter.schemas import ARCHIVE_SCHEMA, HOUR_PARTITION_SCHEMA
from mastmeter.sources import files


def _get_partition_values(hour: datetime) -> dict[str, int]:
    utc = datetime.fromtimestamp(epoch_seconds(hour), UTC)
    return {"year": utc.year, "month": utc.month, "day": utc.day, "hour": utc.hour}


def in_hour_partition(
    hour: datetime, partition_cols: Sequence[str] = tuple(HOUR_PARTITION_SCHEMA.names)
) -> Column:
    """Build a filter for the UTC hour partition containing `hour`. Pass fewer `partition_cols` to match a parent."""
    return reduce(
        and_,
        (col(name) == _get_partition_values(hour)[name] for name in partition_cols),
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the entire archive. If it is written by a streaming query, Spark reads only the committed files."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def read_hour(spark: SparkSession, path: str, hour: datetime) -> DataFrame:
    """Read a single hour partition without listing the other partitions."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no archive at {path}")
    entries = files.list_directory(spark, path)
    if "_spark_metadata" in entries or not any(
        name.startswith("year=") for name in entries
    ):
        # A streaming sink's commit log must be read from the root path, where it replaces file listing.
        return read_archive(spark, path).where(in_hour_partition(hour))
    partition_path = "/".join(
        [
            path,
            *(f"{name}={value}" for name, value in _get_partition_values(hour).items()),
        ]
    )
    if not files.exists(spark, partition_path):
        return files.create_empty_df(spark, ARCHIVE_SCHEMA)
    return (
        spark.read.schema(ARCHIVE_SCHEMA)
        .option("basePath", path)
        .parquet(partition_path)
    )


def in_candidate_partitions(start: datetime | None, end: datetime | None) -> Column:
    """Build a filter for partitions that may contain messages in [`start`, `end`), where None means unbounded.

    The range is padded by a day, since a writer in another time zone shifts partition values by less than that.
    """
    lower_bound = epoch_seconds(start) - DAY if start else -MAX_EPOCH_SECONDS
    upper_bound = epoch_seconds(end) + DAY if end else MAX_EPOCH_SECONDS
    return coalesce(
        partition_start_seconds().between(lower_bound, upper_bound), lit(True)
    )


def sent_between(archive: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return messages with an event time in [`start`, `end`), pruning partitions with `in_candidate_partitions`."""
    is_in_range = col("timestamp").between(epoch_seconds(start), epoch_seconds(end) - 1)
    return archive.where(in_candidate_partitions(start, end) & is_in_range)


def filed_between(archive: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return rows whose partition hour starts in [`start`, `end`)."""
    return archive.where(
        partition_start_seconds().between(epoch_seconds(start), epoch_seconds(end) - 1)
    )


def repartition_by_hour(df: DataFrame) -> DataFrame:
    """Repartition rows so that a write produces few files per hour partition."""
    return files.rebalance_for_write(
        df.select(ARCHIVE_SCHEMA.names), HOUR_PARTITION_SCHEMA.names
    )


def align_with_archive_partitions(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Prepare rows for writing, assuming that they keep their partition values from `archive`.

    The shuffle is skipped if the archive is already physically partitioned by hour.
    """
    first_file = archive.select(input_file_name()).first()
    return (
        df.select(ARCHIVE_SCHEMA.names)
        if first_file and "/hour=" in first_file[0]
        else repartition_by_hour(df)
    )


def write_arranged(
    df: DataFrame, path: str, rows_per_file: int = files.ROWS_PER_FILE
) -> None:
    """Write a new archive to a path that must not exist. Each task writes a file to every partition it has rows for."""
    files.create_partitioned_writer(
        df.select(ARCHIVE_SCHEMA.names), HOUR_PARTITION_SCHEMA.names, rows_per_file
    ).parquet(path)


def write_archive(df: DataFrame, path: str) -> None:
    """Repartition rows by hour and write them as a new archive with few files per partition."""
    write_arranged(repartition_by_hour(df), path)


def overwrite_hour_partitions(
    df: DataFrame, path: str, overwrite_all: bool = False
) -> None:
    """Overwrite the hour partitions present in `df`. With `overwrite_all`, also delete all other partitions.

    Rows with a null partition column are dropped.
    """
    writer = files.create_partitioned_writer(
        repartition_by_hour(df.dropna(subset=HOUR_PARTITION_SCHEMA.names)),
        HOUR_PARTITION_SCHEMA.names,
    ).mode("overwrite")
    writer.option(
        "partitionOverwriteMode", "static" if overwrite_all else "dynamic"
    ).parquet(path)
