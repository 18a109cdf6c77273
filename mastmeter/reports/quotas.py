"""Reports on quota history, quota breaches and recommended quotas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    col,
    collect_set,
    count,
    count_if,
    desc_nulls_last,
    expr,
    last,
    lit,
    pmod,
    row_number,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from mastmeter.functions.clock import HOUR, floor_to_window
from mastmeter.functions.numbers import percentile_by_group
from mastmeter.operators.joins import lookup
from mastmeter.operators.metering import (
    find_hot_sender_keys,
    get_quota_accounts,
    filter_valid_timestamps,
    aggregate_usage_by_hour,
    drop_null_ids,
)
from mastmeter.operators.sequences import last_per_group, with_previous
from mastmeter.operators.users import EDIT_ORDER, get_max_quotas, is_delete_edit
from mastmeter.schemas import MESSAGE_SCHEMA
from mastmeter.session import get_shuffle_partitions, use_small_splits
from mastmeter.sources.scratch import materialize


def _get_quota_edits(edits: DataFrame) -> DataFrame:
    """Return each edit with the resulting account state: `is_open` and `quota`."""
    return drop_null_ids(edits).select(
        "id",
        *EDIT_ORDER,
        (~is_delete_edit()).alias("is_open"),
        when(~is_delete_edit(), col("quota")).alias("quota")
    )


def build_quota_history(users: DataFrame, edits: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 quota history as [`valid_from`, `valid_to`) periods, where null means unbounded.

    An edit that leaves the quota unchanged does not start a new period. A delete closes the current period.
    """
    initial_states = get_max_quotas(users).withColumn("is_open", lit(True))
    latest_edits = last_per_group(
        _get_quota_edits(edits), ["id", "edited_at"], ["edit_id"]
    ).drop("edit_id")
    states = latest_edits.unionByName(initial_states, allowMissingColumns=True)

    hour_buckets = [floor_to_window(unix_seconds("edited_at"), HOUR)]
    changes = (
        with_previous(
            states,
            ["id"],
            [asc_nulls_first("edited_at")],
            hour_buckets,
            ["is_open", "quota"],
        )
        .where(~struct("is_open", "quota").eqNullSafe(col("previous")))
        .drop("previous")
    )
    # In descending time order, `previous` is the next change, which closes the period.
    return (
        with_previous(
            changes, ["id"], [desc_nulls_last("edited_at")], hour_buckets, ["edited_at"]
        )
        .where("is_open")
        .select(
            "id",
            "quota",
            col("edited_at").alias("valid_from"),
            col("previous.edited_at").alias("valid_to"),
        )
    )


def find_breaches_as_of(
    messages: DataFrame, users: DataFrame, edits: DataFrame
) -> DataFrame:
    """Find the hours in which a user exceeded the quota in effect at the start of the hour.

    This is an as-of join: usage and edits are each reduced to one row per user and hour and unioned, then the latest
    quota is forward-filled. Unlike a range join, it never pairs every hour with every edit.
    """
    effective_hour = (
        floor_to_window(
            unix_seconds(col("edited_at") - expr("INTERVAL 1 MICROSECOND")), HOUR
        )
        + HOUR
    )
    latest_edits = last_per_group(
        _get_quota_edits(edits).withColumn("hour", effective_hour),
        ["id", "hour"],
        EDIT_ORDER,
    )
    quota_rules = latest_edits.unionByName(
        get_max_quotas(users), allowMissingColumns=True
    ).select("id", "hour", struct("quota", "edit_id").alias("rule"))
    forward_fill_window = (
        Window.partitionBy("id")
        .orderBy(asc_nulls_first("hour"), col("rule").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        aggregate_usage_by_hour(messages)
        .unionByName(quota_rules, allowMissingColumns=True)
        .withColumn(
            "in_force", last("rule", ignorenulls=True).over(forward_fill_window)
        )
        .where(col("bytes") > col("in_force.quota"))
        .select(
            "id",
            timestamp_seconds("hour").alias("timestamp"),
            col("bytes").alias("usage"),
            "in_force.*",
        )
    )


def find_breach_streaks(breaches: DataFrame) -> DataFrame:
    """Find runs of consecutive breached hours per email and quota in the output of `quota_breaches`."""
    account_window = Window.partitionBy("email", "quota").orderBy("timestamp")
    # Gaps and islands: the hour minus the row number is constant within a run.
    streak_key = (
        unix_seconds("timestamp")
        - row_number().over(account_window).cast("long") * HOUR
    )
    return (
        breaches.withColumn("streak", streak_key)
        .groupBy("email", "quota", "streak")
        .agg(
            F.min("timestamp").alias("first_hour"),
            F.max("timestamp").alias("last_hour"),
            count("*").alias("hours"),
            F.sum("usage").alias("usage"),
            F.max("usage").alias("peak_usage"),
        )
        .drop("streak")
    )


def find_false_breaches(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Find quota breaches caused only by double counting, so their notifications can be suppressed or retracted.

    For these breaches, `true_usage` (usage after deduplicating resent messages and user rows) is within the quota.

    Messages are collected into one set per user and hour, which deduplicates them without shuffling a row per message.
    Hot keys are salted with a content hash, so duplicates still land in the same group.
    """
    valid_messages = filter_valid_timestamps(messages, "id", "bytes")
    hot_keys = find_hot_sender_keys(valid_messages)
    content = struct(*(name for name in MESSAGE_SCHEMA.names if name != "id"))
    salt = when(
        xxhash64("id").isin(sorted(hot_keys)),
        pmod(xxhash64(content), get_shuffle_partitions(valid_messages.sparkSession)),
    )
    deduplicated_bytes = aggregate(
        collect_set(content)["bytes"], lit(0).cast("long"), lambda acc, x: acc + x
    )
    hourly_usage = valid_messages.groupBy(
        "id", floor_to_window("timestamp", HOUR).alias("hour"), salt.alias("part")
    ).agg(F.sum("bytes").alias("bytes"), deduplicated_bytes.alias("bytes_once"))
    false_breaches = (
        lookup(hourly_usage, get_quota_accounts(users), "id", find_hot=lambda: hot_keys)
        .groupBy("email", "quota", timestamp_seconds("hour").alias("timestamp"))
        .agg(
            F.sum(col("bytes") * col("copies")).alias("usage"),
            F.sum("bytes_once").alias("true_usage"),
        )
        .where("usage > quota AND true_usage <= quota")
    )
    with use_small_splits(valid_messages.sparkSession):
        return materialize(false_breaches, "unfounded-breaches")


def recommend_quotas(
    messages: DataFrame, users: DataFrame, percent: int = 95
) -> DataFrame:
    """Return each known user's current quota and the smallest quota that covers `percent` of their active hours."""
    hourly_usage = aggregate_usage_by_hour(
        messages.where(col("bytes").isNotNull())
    ).join(get_max_quotas(users), "id")
    return (
        hourly_usage.withColumn(
            "proposed", percentile_by_group(["id"], "bytes", percent)
        )
        .groupBy("id")
        .agg(
            count("*").alias("active_hours"),
            F.max("quota").alias("quota"),
            F.max("proposed").alias("proposed_quota"),
            count_if(col("bytes") > col("quota")).alias("breaches_now"),
            count_if(col("bytes") > col("proposed")).alias("breaches_proposed"),
        )
    )
