"""Shared input steps for every stream: decode records, filter to valid messages, and apply the watermark."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit, timestamp_seconds, window

from mastmeter.operators.decode import decode, hot_senders
from mastmeter.operators.metering import get_metered_messages, filter_known_users
from mastmeter.schemas import MESSAGE_SCHEMA
from mastmeter.sources.topic import Topic

# A window closes once a valid message's event time is this many seconds past the window's end.
WATERMARK_DELAY_SECONDS = 60


@dataclass(frozen=True)
class StreamSource:
    """A topic to stream, together with the known users that its messages are filtered against.

    `read_until` is the approximate time (epoch seconds) that previous runs have read up to, or None on the first run.
    """

    topic: Topic
    users: DataFrame
    read_until: int | None = None

    def messages(self, *extra_cols: str) -> DataFrame:
        """Return every record's decoded message, plus `extra_cols` from the output of `decode`."""
        return decode(self.topic.stream(self.users.sparkSession)).select(
            *MESSAGE_SCHEMA.names, *extra_cols
        )

    def known_messages(self) -> DataFrame:
        """Return known users' messages that have valid timestamps, one row per record."""
        return filter_known_users(self.messages(), self.users, self.hot_senders)

    def metered_messages(self) -> DataFrame:
        """Return known users' messages that have valid timestamps, with `bytes` counted once per matching user row."""
        return get_metered_messages(self.messages(), self.users, self.hot_senders)

    def hot_senders(self) -> set[int]:
        """Return the union of the `hot_senders` in the unread backlog and in the topic's recent traffic."""
        spark = self.users.sparkSession
        return hot_senders(self.topic.unread(spark, self.read_until)) | hot_senders(
            self.topic.recent(spark)
        )


def with_watermark(
    messages: DataFrame, epoch_seconds_col: str = "timestamp"
) -> DataFrame:
    """Add an `event_time` column and set the watermark on it.

    Apply this after the join with the users, so that an unknown user's bad timestamp can't close every window.
    Spark's watermark starts at the Unix epoch and treats anything older as late, so such times are clamped to just
    after it. Outputs therefore use the message's own timestamp and rely on `event_time` only to finalize results.
    """
    event_time = timestamp_seconds(greatest(epoch_seconds_col, lit(1)))
    return messages.withColumn("event_time", event_time).withWatermark(
        "event_time", f"{WATERMARK_DELAY_SECONDS} seconds"
    )


def event_window(width: int, slide: int | None = None) -> Column:
    """Return `width`-second windows over `event_time`, starting every `slide` seconds (tumbling by default)."""
    return window("event_time", f"{width} seconds", f"{slide or width} seconds")
