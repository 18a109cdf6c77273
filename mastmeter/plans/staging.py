"""Scratch storage helpers for running plans, and the cutoff times used to split an export."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from mastmeter.config import Settings, TableNames
from mastmeter.schemas import TableSpec
from mastmeter.sources.export import Export
from mastmeter.sources.scratch import new_scratch_path
from mastmeter.sources.tables import ParquetTable
from mastmeter.sources.topic import TopicReplay, Topic
from mastmeter.sources.versions import VersionedOutput
from mastmeter.streaming.runner import StreamRunConfig

# An export's archive covers [ARCHIVE_START, TOPIC_DAY). Its topic was recorded on TOPIC_DAY.
ARCHIVE_START = datetime(2021, 2, 7, tzinfo=UTC)
TOPIC_DAY = datetime(2021, 2, 21, tzinfo=UTC)

TWO_DELIVERY_CUTOFFS = (TOPIC_DAY.replace(hour=12),)
FOUR_DELIVERY_CUTOFFS = tuple(TOPIC_DAY.replace(hour=hour) for hour in (6, 12, 18))


def create_scratch_table(
    spark: SparkSession, name: str, spec: TableSpec
) -> ParquetTable:
    return ParquetTable(spark, f"{new_scratch_path(spark, 'table')}/{name}", spec)


def create_versioned_output(spark: SparkSession, name: str) -> VersionedOutput:
    return VersionedOutput(spark, new_scratch_path(spark, name))


def create_stream_run(
    spark: SparkSession, trigger_seconds: float | None = None
) -> StreamRunConfig:
    return StreamRunConfig(new_scratch_path(spark, "stream"), trigger_seconds)


def create_deployment(export: Export, topic: Topic | None = None) -> Settings:
    """Return settings for an empty deployment that uses the export's user table."""
    table_names = TableNames(users=export.user_table.path)
    return Settings(
        new_scratch_path(export.spark, "deployment"), topic, names=table_names
    )


def create_replay(export: Export, cutoffs: Sequence[datetime]) -> TopicReplay:
    return TopicReplay(export.records, new_scratch_path(export.spark, "topic"), cutoffs)
