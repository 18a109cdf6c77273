"""Usage message sources: a live Kafka topic or a Parquet recording. Both produce rows matching `RECORD_SCHEMA`."""

import json
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, desc, lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.streaming.listener import SourceProgress

from mastmeter.schemas import RECORD_SCHEMA
from mastmeter.sources import files

# How much of a topic's latest data to read as a sample of its current traffic.
_RECENT_SECONDS = 60
_RECENT_FILES = 16


@dataclass(frozen=True)
class KafkaTopic:
    """A live Kafka topic. By default, a new stream starts at the latest offsets and tolerates lost or reset offsets.

    `max_records_per_batch` keeps a long backlog from becoming one huge micro-batch. `min_tasks` lets several tasks
    share a hot topic partition. `options` are passed through to Spark's Kafka source and may contain credentials.
    """

    bootstrap_servers: str
    name: str
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = False
    max_records_per_batch: int | None = None
    min_tasks: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        merged_options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            "maxOffsetsPerTrigger": self.max_records_per_batch,
            "minPartitions": self.min_tasks,
            **self.options,
        }
        return {
            name: str(value)
            for name, value in merged_options.items()
            if value is not None
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.readStream)

    def records(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch."""
        return self._load(spark, spark.read, startingOffsets="earliest")

    def recent(self, spark: SparkSession) -> DataFrame:
        """Read the records from the last minute."""
        return self.unread(spark, int(time.time() - _RECENT_SECONDS))

    def unread(self, spark: SparkSession, since: int | None) -> DataFrame:
        """Read records from `since` (epoch seconds) onward. If None, approximate what a new stream would read."""
        if since is None:
            return (
                self.recent(spark)
                if self.starting_offsets == "latest"
                else self.records(spark)
            )
        start = {
            "startingTimestamp": since * 1000,
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return self._load(spark, spark.read, **start)

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        **start: str | int
    ) -> DataFrame:
        options = {
            "minPartitions": spark.sparkContext.defaultParallelism,
            **self.source_options(),
        }
        if start:
            options = {
                name: value
                for name, value in options.items()
                if not name.startswith("starting")
            } | start
        return from_kafka_rows(reader.format("kafka").options(**options).load())

    def backlog(
        self, spark: SparkSession, progress: SourceProgress, consumed: int
    ) -> int:
        """Return a stream's consumer lag in records, based on the offsets in its progress report."""
        latest_offsets = json.loads(progress.latestOffset).get(self.name, {})
        end_offsets = json.loads(progress.endOffset).get(self.name, {})
        return sum(
            max(offset - end_offsets.get(partition, 0), 0)
            for partition, offset in latest_offsets.items()
        )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to `RECORD_SCHEMA`."""
    return kafka_df.select(
        col("offset").alias("record_offset"),
        col("partition").cast("long").alias("partition_id"),
        col("timestamp").alias("arrived_at"),
        "value",
    )


@dataclass(frozen=True)
class RecordedTopic:
    """A topic backed by a Parquet file or directory. Files may be added to the directory while a stream reads it."""

    path: str
    max_files_per_batch: int | None = None

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(RECORD_SCHEMA).option(
            "recursiveFileLookup", True
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(self.path)

    def records(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch."""
        return (
            spark.read.schema(RECORD_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def recent(self, spark: SparkSession) -> DataFrame:
        """Read the records from the most recently modified files."""
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(self.path)
        )
        latest_files = (
            files_df.select("modificationTime", "path")
            .orderBy(desc("modificationTime"))
            .take(_RECENT_FILES)
        )
        paths = [file.path for file in latest_files]
        return (
            spark.read.schema(RECORD_SCHEMA).parquet(*paths)
            if paths
            else files.create_empty_df(spark, RECORD_SCHEMA)
        )

    def unread(self, spark: SparkSession, since: int | None) -> DataFrame:
        """Read records from files modified at or after `since` (epoch seconds). If None, read all records."""
        if since is None:
            return self.records(spark)
        return self.records(spark).where(
            col("_metadata.file_modification_time") >= timestamp_seconds(lit(since))
        )

    def backlog(
        self, spark: SparkSession, progress: SourceProgress, consumed: int
    ) -> int:
        """Return the number of unread records, given the total a stream has consumed across all its runs."""
        return max(self.records(spark).count() - consumed, 0)


Topic = KafkaTopic | RecordedTopic


class TopicReplay:
    """Replays records into a new recorded topic in arrival order, split into batches at the `cuts` timestamps."""

    def __init__(self, records: DataFrame, folder: str, cuts: Sequence[datetime]):
        files.make_directory(records.sparkSession, folder)
        self.topic = RecordedTopic(folder)
        self._records = records
        self._cuts = sorted(cuts)

    def deliveries(self) -> Iterator[int]:
        """Append one batch to the topic per iteration and yield its index."""
        for batch_index, (start, end) in enumerate(pairwise([None, *self._cuts, None])):
            batch_df = self._records
            if start:
                batch_df = batch_df.where(col("arrived_at") >= start)
            if end:
                batch_df = batch_df.where(col("arrived_at") < end)
            batch_df.write.mode("append").parquet(self.topic.path)
            yield batch_index
