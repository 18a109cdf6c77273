"""Metering filters and aggregations shared by the speed and batch layers.

The user table has no primary key, so a message counts once per user row matching its sender's id. Totals multiply
bytes by that row count, so duplicate users never cause a join fan-out of the messages.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, timestamp_seconds, when

from mastmeter.functions.clock import (
    HOUR,
    floor_to_window,
    is_valid_epoch,
    window_start,
)
from mastmeter.operators.joins import (
    HotKeyFinder,
    SkewThreshold,
    find_hot_keys,
    lookup,
    sample_for_skew,
)
from mastmeter.schemas import (
    MESSAGE_SCHEMA,
    METRIC_FIELDS,
    METRICS,
    QUOTA_BREACHES,
    USER_TOTAL,
    USERS,
)
from mastmeter.sources.scratch import cached

# This many sampled rows correspond to about 10,000 messages.
_HOT_SENDER_THRESHOLD = SkewThreshold(tasks=0, rows=100)


def filter_complete_messages(messages: DataFrame, *required_columns: str) -> DataFrame:
    """Keep messages whose timestamp and `required_columns` are non-null. The timestamp's range is not validated."""
    condition = col("timestamp").isNotNull()
    for name in required_columns:
        condition &= col(name).isNotNull()
    return messages.where(condition)


def filter_valid_timestamps(messages: DataFrame, *required_columns: str) -> DataFrame:
    """Apply `filter_complete_messages` and drop out-of-range timestamps, for results keyed by window or day.

    The speed layer counts out-of-range messages as `impossible_time`, and `compute_metering_balance` reports them
    alongside those without a timestamp.
    """
    return filter_complete_messages(messages, *required_columns).where(is_valid_epoch())


def drop_null_ids(df: DataFrame) -> DataFrame:
    return df.where(col("id").isNotNull())


def find_hot_sender_keys(messages: DataFrame) -> set[int]:
    """Return the id hashes of senders with too many messages per hour to collect into a single row."""
    return find_hot_keys(
        sample_for_skew(messages.select("id")), "id", _HOT_SENDER_THRESHOLD
    )


def enrich_with_users(
    messages: DataFrame, users: DataFrame, find_hot: HotKeyFinder | None = None
) -> DataFrame:
    """Join messages to users on id, appending name, email and quota. Emits one row per message and matching user row."""
    return lookup(
        drop_null_ids(messages),
        drop_null_ids(users).select(USERS.schema.names),
        "id",
        find_hot=find_hot,
    )


def count_user_rows(users: DataFrame) -> DataFrame:
    """Count the user table's rows per non-null `id` as `copies`."""
    return drop_null_ids(users).groupBy("id").agg(count("*").alias("copies"))


def scale_bytes_by_copies(messages: DataFrame) -> DataFrame:
    return messages.withColumn("bytes", col("bytes") * col("copies")).drop("copies")


def filter_known_users(
    messages: DataFrame, users: DataFrame, find_hot: HotKeyFinder | None = None
) -> DataFrame:
    """Keep known users' messages with valid timestamps, without fanning out on duplicate user rows."""
    return lookup(
        filter_valid_timestamps(messages, "id"),
        drop_null_ids(users).select("id").distinct(),
        "id",
        "left_semi",
        find_hot=find_hot,
    )


def get_metered_messages(
    messages: DataFrame, users: DataFrame, find_hot: HotKeyFinder | None = None
) -> DataFrame:
    """Return known users' messages with valid timestamps, multiplying `bytes` by the number of matching user rows."""
    return scale_bytes_by_copies(
        lookup(
            filter_valid_timestamps(messages, "id"),
            count_user_rows(users),
            "id",
            find_hot=find_hot,
        )
    )


def explode_by_metric(
    messages: DataFrame,
    *passthrough_columns: str,
    types: Sequence[str] = tuple(METRIC_FIELDS)
) -> DataFrame:
    """Unpivot to one row per message and metric `type`, with `passthrough_columns` and the app, antenna or user `id`."""
    wide_df = messages.select(
        *passthrough_columns, *(col(METRIC_FIELDS[name]).alias(name) for name in types)
    )
    return wide_df.unpivot(list(passthrough_columns), list(types), "type", "id")


def aggregate_byte_totals(
    messages: DataFrame,
    window_seconds: int,
    types: Sequence[str] = tuple(METRIC_FIELDS),
    closing: Column | None = None,
) -> DataFrame:
    """Sum bytes into metric rows per window of `window_seconds`. All metric types share one scan and one shuffle.

    For streams, `closing` is the event-time window that determines when the totals are finalized.
    """
    window_columns = {
        "timestamp": window_start("timestamp", window_seconds),
        **({} if closing is None else {"closing": closing}),
    }
    metric_rows = explode_by_metric(
        messages.withColumns(window_columns), *window_columns, "bytes", types=types
    )
    return (
        metric_rows.groupBy(*window_columns, "type", "id")
        .agg(F.sum("bytes").alias("value"))
        .select(METRICS.schema.names)
    )


def aggregate_hourly_totals(messages: DataFrame, users: DataFrame) -> DataFrame:
    return aggregate_byte_totals(get_metered_messages(messages, users), HOUR)


def aggregate_usage_by_hour(messages: DataFrame, group_column: str = "id") -> DataFrame:
    """Aggregate `messages` and `bytes` per `group_column` (the user by default) and `hour` in epoch seconds.

    This leaves one row per user and hour regardless of volume, so downstream joins and sorts by user avoid skew.
    """
    hourly_groups = filter_valid_timestamps(messages, group_column).groupBy(
        group_column, floor_to_window("timestamp", HOUR).alias("hour")
    )
    return hourly_groups.agg(
        count("*").alias("messages"), F.sum("bytes").alias("bytes")
    )


def get_quota_accounts(users: DataFrame) -> DataFrame:
    """Return the (email, quota) accounts each `id` is charged to, with their row counts as `copies`."""
    users_with_quota = drop_null_ids(users).where(col("quota").isNotNull())
    return users_with_quota.groupBy("id", "email", "quota").agg(
        count("*").alias("copies")
    )


def quota_breaches(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Return the hours in which an email address's usage strictly exceeded its quota.

    Usage is summed across users with the same email and quota. Users sharing only the email are evaluated separately.
    """
    return _find_over_quota_hours(aggregate_usage_by_hour(messages), users)


def _find_over_quota_hours(hourly_usage: DataFrame, users: DataFrame) -> DataFrame:
    account_usage = scale_bytes_by_copies(
        hourly_usage.join(get_quota_accounts(users), "id")
    )
    return (
        account_usage.groupBy(
            "email", "quota", timestamp_seconds("hour").alias("timestamp")
        )
        .agg(F.sum("bytes").alias("usage"))
        .where(col("usage") > col("quota"))
        .select(QUOTA_BREACHES.schema.names)
    )


@contextmanager
def totals_and_breaches(
    messages: DataFrame, users: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the results of `aggregate_hourly_totals` and `quota_breaches` from a single scan of the messages.

    The shared aggregates stay cached until the context exits.
    """
    known_user_messages = lookup(
        filter_valid_timestamps(messages, "id"), count_user_rows(users), "id"
    ).withColumn("hour", floor_to_window("timestamp", HOUR))
    hourly_sums = (
        explode_by_metric(known_user_messages, "hour", "bytes", "copies")
        .groupBy("hour", "type", "id")
        .agg(
            F.sum(col("bytes") * col("copies")).alias("value"),
            F.sum("bytes").alias("bytes"),
        )
    )
    with cached(hourly_sums):
        totals = hourly_sums.withColumn("timestamp", timestamp_seconds("hour")).select(
            METRICS.schema.names
        )
        yield totals, _find_over_quota_hours(
            hourly_sums.where(col("type") == USER_TOTAL), users
        )


def aggregate_combined_totals(
    archived: DataFrame, recent: DataFrame, users: DataFrame, period: Column
) -> DataFrame:
    """Sum metered bytes per `period`, `id` and `type` for `archived` messages, `recent` messages and both (`value`).

    `has_recent` is true if the group contains any recent message, even one with null bytes.
    """
    tagged_sources = [
        messages.select(*MESSAGE_SCHEMA.names, lit(is_recent).alias("is_recent"))
        for messages, is_recent in ((archived, False), (recent, True))
    ]
    combined_df = get_metered_messages(
        tagged_sources[0].unionByName(tagged_sources[1]), users
    ).withColumn("period", period)
    return (
        explode_by_metric(combined_df, "period", "is_recent", "bytes")
        .groupBy("period", "id", "type")
        .agg(
            F.sum(when(~col("is_recent"), col("bytes"))).alias("archived"),
            F.sum(when(col("is_recent"), col("bytes"))).alias("recent"),
            F.sum("bytes").alias("value"),
            bool_or("is_recent").alias("has_recent"),
        )
    )
