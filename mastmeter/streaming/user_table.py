"""Support for stream-static joins against a user table that changes at runtime."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from mastmeter.config import Settings
from mastmeter.operators.decode import hot_senders
from mastmeter.operators.joins import (
    SALTING_THRESHOLD,
    SkewThreshold,
    get_broadcast_limit,
    measure_size_bytes,
)
from mastmeter.sources.tables import Table
from mastmeter.sources.topic import Topic
from mastmeter.streaming.intake import StreamSource
from mastmeter.streaming.runner import StreamRunConfig, StreamListener, supervise

log = logging.getLogger(__name__)

RECHECK_SECONDS = 600

# Set well above the salting threshold, so sampling noise on a low-volume topic doesn't trigger a restart.
_RESTART_SKEW_THRESHOLD = SkewThreshold(tasks=2, rows=20)


def prepare_stream_with_user_refresh(
    spark: SparkSession, settings: Settings, stream_name: str
) -> tuple[StreamSource, StreamRunConfig]:
    """Return the deployment's stream source and a run config that picks up new users without a restart."""
    run = settings.stream_run(stream_name)
    intake = StreamSource(
        settings.required("topic"),
        settings.tables(spark).users.read_required(),
        run.last_commit(spark),
    )
    return intake, replace(
        run, after_batch=partial(_refresh_file_listing, intake.users)
    )


def _refresh_file_listing(users: DataFrame) -> None:
    """Make new files visible to the next micro-batch. Spark rereads a static table but caches its file listing."""
    view_name = f"users_{uuid4().hex}"
    users.createTempView(view_name)
    users.sparkSession.catalog.refreshTable(view_name)
    users.sparkSession.catalog.dropTempView(view_name)


class _StaleJoinStrategyError(Exception):
    pass


class _JoinStrategyMonitor:
    """Periodically checks user table size and sender skew, and interrupts the streams if the join strategy is stale."""

    def __init__(self, topic: Topic, users: Table):
        self._topic, self._users = topic, users
        self._size, self._hot = self._look(SALTING_THRESHOLD)

    def _look(self, threshold: SkewThreshold) -> tuple[int, set[int]]:
        """Return the user table's size in bytes, and the hot senders if it is too large to broadcast."""
        self._looked_at = time.monotonic()
        spark = self._users.spark
        size_bytes = measure_size_bytes(self._users.read())
        return size_bytes, (
            hot_senders(self._topic.recent(spark), threshold)
            if size_bytes > get_broadcast_limit(spark)
            else set()
        )

    def on_batch(self, stream_name: str, progress: StreamingQueryProgress) -> None:
        if time.monotonic() - self._looked_at < RECHECK_SECONDS:
            return
        size_bytes, hot_keys = self._look(_RESTART_SKEW_THRESHOLD)
        if size_bytes > 2 * self._size:
            raise _StaleJoinStrategyError("the user table has doubled")
        if hot_keys - self._hot:
            raise _StaleJoinStrategyError("another sender has turned hot")

    def on_failure(self, stream_name: str, error: Exception) -> None:
        pass


def run_streams(
    spark: SparkSession,
    settings: Settings,
    query_factories: Mapping[str, Callable[[], StreamingQuery]],
    listeners: Sequence[StreamListener] = (),
) -> None:
    """`supervise` a deployment's streams, restarting them when the user table doubles or a new hot sender appears.

    A stream decides at startup whether to broadcast the users or which senders to salt, and can't change its plan
    while running. The join is stateless, so the stream can resume from the same checkpoint with a different strategy.
    """
    if settings.trigger_seconds is None:
        return supervise(query_factories, listeners)
    while True:
        join_monitor = _JoinStrategyMonitor(
            settings.required("topic"), settings.tables(spark).users
        )
        try:
            return supervise(query_factories, [*listeners, join_monitor])
        except _StaleJoinStrategyError as error:
            log.info("%s, so the streams restart and choose their joins again", error)
