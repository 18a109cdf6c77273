"""Data quality audits that find where bytes are lost, duplicated or delayed upstream of the metric tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    lit,
    shiftright,
    struct,
    timestamp_seconds,
    try_subtract,
    unix_seconds,
    when,
)

from mastmeter.functions.clock import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    floor_to_window,
    valid_epoch_or_null,
    window_start,
)
from mastmeter.functions.numbers import reaches_percentile, sum_or_zero
from mastmeter.functions.text import normalize_identifier
from mastmeter.operators.decode import decode, hot_senders
from mastmeter.operators.joins import lookup
from mastmeter.operators.metering import (
    get_metered_messages,
    filter_complete_messages,
    count_user_rows,
    drop_null_ids,
)
from mastmeter.operators.sequences import with_previous
from mastmeter.schemas import (
    ANTENNA_TOTAL,
    APP_TOTAL,
    MESSAGE_SCHEMA,
    METRIC_FIELDS,
    METRICS,
    USER_TOTAL,
    USERS,
)
from mastmeter.sources.scratch import materialize

# The allowed-lateness values to compare, in seconds.
LATENESS_ALLOWANCES = (0, MINUTE, FIVE_MINUTES, 15 * MINUTE, HOUR, 6 * HOUR, DAY)


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges in each topic partition, with the arrival times of the records on either side."""
    offset = col("record_offset")
    prev_offset = col("previous.record_offset")
    records_with_prev = with_previous(
        records.select("partition_id", "record_offset", "arrived_at"),
        keys=["partition_id"],
        order=["record_offset"],
        blocks=[shiftright(offset, 10), shiftright(offset, 26)],
        carried=["record_offset", "arrived_at"],
    )
    return records_with_prev.where(offset - 1 > prev_offset).select(
        "partition_id",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - 1 - prev_offset).alias("missing"),
        col("previous.arrived_at").alias("before_at"),
        col("arrived_at").alias("after_at"),
    )


def compute_ingest_lag(records: DataFrame) -> DataFrame:
    """Summarize the lag in seconds between event time and broker arrival for each antenna.

    Percentiles are exact and computed from a histogram whose size is independent of the antenna's message volume.
    A lag that overflows 64 bits is clamped to the maximum long value.
    """
    lag, count = col("lag"), col("count")
    lag_seconds = coalesce(
        try_subtract(unix_seconds("arrived_at"), "timestamp"), lit(2**63 - 1)
    )
    histogram = (
        filter_complete_messages(decode(records))
        .groupBy("antenna_id", lag_seconds.alias("lag"))
        .count()
    )
    antenna_window = Window.partitionBy("antenna_id")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum(count).over(antenna_window.orderBy(lag)),
            "total": F.sum(count).over(antenna_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(reaches_percentile(col("so_far"), col("total"), percent), lag)
        )

    return cumulative_counts.groupBy("antenna_id").agg(
        F.sum(count).alias("messages"),
        sum_or_zero(when(lag > MINUTE, count)).alias("over_minute"),
        sum_or_zero(when(lag < 0, count)).alias("early"),
        percentile(50).alias("p50_lag"),
        percentile(99).alias("p99_lag"),
        F.max(lag).alias("max_lag"),
    )


def compute_lateness_tradeoff(
    records: DataFrame,
    users: DataFrame,
    allowances: Sequence[int] = LATENESS_ALLOWANCES,
    trigger_seconds: int = MINUTE,
) -> DataFrame:
    """Count metered messages and bytes per arrival hour and `allowance`, and how many would be dropped as late.

    Simulates the speed layer's watermark with a micro-batch every `trigger_seconds`: a 5-minute window is closed once
    an earlier micro-batch contains a metered message with an event time at least `allowance` past the window end.
    """
    arrival_seconds = unix_seconds("arrived_at")
    decoded = decode(records).select("arrived_at", "timestamp", "id", "bytes")
    by_batch_window = get_metered_messages(
        decoded, users, partial(hot_senders, records)
    ).groupBy(
        window_start(arrival_seconds, HOUR).alias("arrival_hour"),
        floor_to_window(arrival_seconds, trigger_seconds).alias("batch"),
        (floor_to_window("timestamp", FIVE_MINUTES) + FIVE_MINUTES).alias("window_end"),
    )
    aggregates = (
        F.count("*").alias("messages"),
        F.sum("bytes").alias("bytes"),
        F.max("timestamp").alias("latest"),
    )
    window_totals = materialize(by_batch_window.agg(*aggregates), "arrivals")

    # This unpartitioned window runs in a single task, but there is only one row per micro-batch.
    preceding_batches = Window.orderBy("batch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    batches = window_totals.groupBy("batch").agg(
        F.max(F.max("latest")).over(preceding_batches).alias("reached")
    )
    lateness = col("reached") - col("window_end")

    def sum_late_data(allowance: int) -> Column:
        return struct(
            lit(allowance).cast("long").alias("allowance"),
            sum_or_zero(when(lateness >= allowance, col("messages"))).alias(
                "late_messages"
            ),
            sum_or_zero(when(lateness >= allowance, col("bytes"))).alias("late_bytes"),
        )

    return (
        window_totals.join(batches, "batch")
        .groupBy("arrival_hour")
        .agg(
            array(*map(sum_late_data, allowances)).alias("losses"),
            F.sum("messages").alias("messages"),
            sum_or_zero("bytes").alias("bytes"),
        )
        .select("arrival_hour", inline("losses"), "messages", "bytes")
    )


def summarize_resends(records: DataFrame) -> DataFrame:
    """Count each antenna's distinct timestamped `messages`, its resent duplicates, and the bytes of those duplicates.

    `longest_delay` is the maximum number of seconds between a message's first and last arrival, which is how long
    deduplication state must be retained.
    """
    resend_count = col("copies") - 1
    arrival_seconds = unix_seconds("arrived_at")
    return (
        filter_complete_messages(decode(records))
        .groupBy(MESSAGE_SCHEMA.names)
        .agg(
            F.count("*").alias("copies"),
            (F.max(arrival_seconds) - F.min(arrival_seconds)).alias("delay"),
        )
        .groupBy("antenna_id")
        .agg(
            F.count("*").alias("messages"),
            F.sum(resend_count).alias("resent"),
            sum_or_zero(resend_count * col("bytes")).alias("resent_bytes"),
            F.max(when(resend_count > 0, col("delay"))).alias("longest_delay"),
        )
    )


def compute_metering_balance(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Per hour: metered_bytes = archived_bytes - unknown_bytes + overcounted_bytes. Untimed messages form one row."""
    sender_totals = messages.groupBy(
        window_start(valid_epoch_or_null(), HOUR).alias("timestamp"), "id"
    ).agg(F.count("*").alias("messages"), sum_or_zero("bytes").alias("bytes"))
    num_bytes = col("bytes")
    copies = col("copies")
    return (
        sender_totals.join(count_user_rows(users), "id", "left")
        .groupBy("timestamp")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum(num_bytes).alias("archived_bytes"),
            sum_or_zero(when(copies.isNull(), col("messages"))).alias(
                "unknown_messages"
            ),
            sum_or_zero(when(copies.isNull(), num_bytes)).alias("unknown_bytes"),
            sum_or_zero(num_bytes * copies).alias("metered_bytes"),
            sum_or_zero(num_bytes * (copies - 1)).alias("overcounted_bytes"),
        )
    )


def find_unmetered_senders(
    messages: DataFrame, users: DataFrame, signups: DataFrame
) -> DataFrame:
    """Find senders missing from the user table, with a `signed_up` flag and a `likely_id` match among known users.

    The three tables are unioned and aggregated by id, so no task holds an entire user table or all of a sender's
    messages.
    """
    combined = (
        messages.select(
            "id", "bytes", valid_epoch_or_null().alias("time"), lit(True).alias("sent")
        )
        .unionByName(
            users.select("id", lit(True).alias("known")), allowMissingColumns=True
        )
        .unionByName(
            signups.select("id", lit(True).alias("waiting")), allowMissingColumns=True
        )
    )
    normalized_id_window = Window.partitionBy(normalize_identifier("id"))
    return (
        drop_null_ids(combined)
        .groupBy("id")
        .agg(
            F.count("sent").alias("messages"),
            F.sum("bytes").alias("bytes"),
            timestamp_seconds(F.min("time")).alias("first_seen"),
            timestamp_seconds(F.max("time")).alias("last_seen"),
            (F.count("waiting") > 0).alias("signed_up"),
            (F.count("known") > 0).alias("is_known"),
        )
        .withColumn(
            "likely_id",
            F.min(when(col("is_known"), col("id"))).over(normalized_id_window),
        )
        .where("messages > 0 AND NOT is_known")
        .drop("is_known")
    )


def find_duplicate_users(users: DataFrame, messages: DataFrame) -> DataFrame:
    """Find duplicate ids in the user table and the bytes overcounted because of each."""
    duplicates = (
        drop_null_ids(users)
        .groupBy(USERS.schema.names)
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("variants"),
            F.min("quota").alias("min_quota"),
            F.max("quota").alias("max_quota"),
        )
        .where(col("copies") > 1)
    )
    user_totals = (
        filter_complete_messages(messages, "id")
        .groupBy("id")
        .agg(F.sum("bytes").alias("bytes"))
    )
    overcounted = (col("copies") - 1) * coalesce("bytes", lit(0))
    return (
        duplicates.join(user_totals, "id", "left")
        .withColumn("overcounted_bytes", overcounted)
        .drop("bytes")
    )


def find_inconsistent_windows(metrics: DataFrame) -> DataFrame:
    """Find windows where the app, antenna and user totals differ or any is missing. All three must be equal."""

    def sum_metric(metric_type: str) -> Column:
        return F.sum(when(col("type") == metric_type, coalesce("value", lit(0))))

    app_bytes = col("app_bytes")
    antenna_bytes = col("antenna_bytes")
    user_bytes = col("user_bytes")
    problem = when(
        app_bytes.isNull() | antenna_bytes.isNull() | user_bytes.isNull(),
        "missing_type",
    ).when((app_bytes != antenna_bytes) | (app_bytes != user_bytes), "mismatch")
    return (
        metrics.where(col("type").isin(list(METRIC_FIELDS)))
        .groupBy("timestamp")
        .agg(
            sum_metric(APP_TOTAL).alias("app_bytes"),
            sum_metric(ANTENNA_TOTAL).alias("antenna_bytes"),
            sum_metric(USER_TOTAL).alias("user_bytes"),
        )
        .withColumn("problem", problem)
        .where(col("problem").isNotNull())
    )


def find_layer_differences(five_minute: DataFrame, hourly: DataFrame) -> DataFrame:
    """Find hourly totals that differ between the speed and batch layers, for the hours covered by both.

    Replayed rows are deduplicated.
    """
    from_speed = col("from_speed")
    speed = col("speed_value")
    batch = col("batch_value")
    combined = five_minute.withColumn("from_speed", lit(True)).unionByName(
        hourly.withColumn("from_speed", lit(False))
    )
    combined = combined.select(
        *METRICS.schema.names,
        from_speed,
        window_start(unix_seconds("timestamp"), HOUR).alias("hour")
    )
    coverage = combined.groupBy("hour").agg(
        (bool_or(from_speed) & bool_or(~from_speed)).alias("by_both")
    )

    value = coalesce("value", lit(0))
    status = (
        when(batch.isNull(), "speed_only")
        .when(speed.isNull(), "batch_only")
        .otherwise("differs")
    )
    return (
        lookup(combined, coverage.where("by_both").select("hour"), "hour", "left_semi")
        .distinct()
        .groupBy(col("hour").alias("timestamp"), "id", "type")
        .agg(
            F.sum(when(from_speed, value)).alias("speed_value"),
            F.sum(when(~from_speed, value)).alias("batch_value"),
        )
        .where(~speed.eqNullSafe(batch))
        .withColumns(
            {
                "difference": coalesce(batch, lit(0)) - coalesce(speed, lit(0)),
                "status": status,
            }
        )
    )
