"""Start checkpointed streaming queries and run several of them as one job."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from mastmeter.operators.merge import append_missing
from mastmeter.session import is_local, session_settings, get_shuffle_partitions
from mastmeter.sources import files
from mastmeter.sources.tables import Table

_POLL_SECONDS = 1
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Default streaming configuration. Values set on the session take precedence.
_STREAM_DEFAULTS = {
    # State grows with the number of users, so keep it off-heap and upload only the changelog on commit.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions before the shuffle by user, which would otherwise send all of a hot user's rows to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Defaults for checkpoints on a mounted disk, where renames are atomic and Hadoop already writes checksums.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamRunConfig:
    """Run configuration for a single streaming query.

    Without `trigger_seconds`, the query processes all available data and stops; the next run resumes from `checkpoint`.
    `state_partitions` is fixed on the first start. It defaults to the session's shuffle partitions, or to the core
    count for a local session that doesn't set them. `after_batch` runs after every micro-batch handled by `each_batch`.
    """

    checkpoint: str
    trigger_seconds: float | None = None
    state_partitions: int | None = None
    after_batch: Callable[[], None] | None = None

    def width(self, spark: SparkSession) -> int:
        """Return the number of state partitions to use on the first start."""
        if self.state_partitions:
            return self.state_partitions
        use_default_parallelism = is_local(spark) and not spark.conf.get(
            _SHUFFLE_PARTITIONS_KEY, None
        )
        return (
            spark.sparkContext.defaultParallelism
            if use_default_parallelism
            else get_shuffle_partitions(spark)
        )

    def fixed(self, spark: SparkSession, name: str, value: int) -> int:
        """Pin a setting that the state depends on: persist `value` on the first start and reuse it on every restart."""
        path = f"{self.checkpoint}/fixed/{name}"
        if not files.exists(spark, path):
            files.write_text(spark, path, str(value))
        return int(files.read_text(spark, path))

    def last_commit(self, spark: SparkSession) -> int | None:
        """Return the time of the last micro-batch commit in epoch seconds, or None if there is none."""
        return files.get_last_modified(spark, f"{self.checkpoint}/commits")

    def watermark(self, spark: SparkSession, batch_id: int) -> int:
        """Return a micro-batch's watermark in epoch seconds. Spark logs it up front, so replays see the same value."""
        _, metadata, *_ = files.read_text(
            spark, f"{self.checkpoint}/offsets/{batch_id}"
        ).splitlines()
        return json.loads(metadata)["batchWatermarkMs"] // 1000

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        defaults = _STREAM_DEFAULTS | (
            _MOUNTED_DISK_DEFAULTS
            if files.is_local_filesystem(spark, self.checkpoint)
            else {}
        )
        settings = {
            name: spark.conf.get(name, None) or value
            for name, value in defaults.items()
        }
        settings[_SHUFFLE_PARTITIONS_KEY] = str(self.width(spark))
        if self.trigger_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds} seconds")
        with session_settings(spark, settings):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` with each micro-batch and its id. It must be idempotent, as the last batch may be replayed."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, batch_id)
            if self.after_batch:
                self.after_batch()

        return self.start(
            df.sparkSession, df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def append_once(self, df: DataFrame, table: Table) -> StreamingQuery:
        """Append a stream's finalized rows to a table. Replays and partial writes produce no duplicates."""
        return self.each_batch(df, lambda batch_df, _: append_missing(table, batch_df))


class StreamListener(Protocol):
    """Receives micro-batch progress and failure events from the streams run by `supervise`."""

    def on_batch(self, stream_name: str, progress: StreamingQueryProgress) -> None: ...

    def on_failure(self, stream_name: str, error: Exception) -> None: ...


def supervise(
    query_factories: Mapping[str, Callable[[], StreamingQuery]],
    listeners: Sequence[StreamListener] = (),
) -> None:
    """Start the named streams and wait for all to terminate. If one fails, stop the others and raise its error."""
    queries: dict[str, StreamingQuery] = {}
    last_reported_ids = dict.fromkeys(query_factories, -1)
    try:
        for name, start_query in query_factories.items():
            queries[name] = start_query()
        while True:
            active_queries = [query for query in queries.values() if query.isActive]
            for name, query in queries.items():
                for progress in _batches_after(query, last_reported_ids[name]):
                    last_reported_ids[name] = progress.batchId
                    for listener in listeners:
                        listener.on_batch(name, progress)
                if error := query.exception():
                    for listener in listeners:
                        listener.on_failure(name, error)
                    raise error
            if not active_queries:
                return
            _await_briefly(active_queries[0])
    finally:
        for query in queries.values():
            query.stop()


def _await_briefly(query: StreamingQuery) -> None:
    """Wait up to one poll interval for termination. The caller must check `query.exception()` for failures."""
    try:
        query.awaitTermination(_POLL_SECONDS)
    except Exception:
        if query.exception() is None:
            raise


def _batches_after(
    query: StreamingQuery, batch_id: int
) -> list[StreamingQueryProgress]:
    last_progress = query.lastProgress
    if last_progress is None or last_progress.batchId <= batch_id:
        return []
    # An idle stream also reports progress, using the id of a batch that it hasn't run.
    return [
        progress
        for progress in query.recentProgress
        if progress.batchId > batch_id and "addBatch" in progress.durationMs
    ]


def await_caught_up(query: StreamingQuery) -> None:
    """Block until a running stream has processed all data currently available in its source."""
    # The first call can return after a source poll that began before the latest data arrived.
    query.processAllAvailable()
    query.processAllAvailable()
