"""Antenna capacity reports. Each pre-aggregates messages into time slots to avoid skew from high-traffic antennas."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    timestamp_seconds,
    when,
)

from mastmeter.functions.clock import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    epoch_seconds,
    floor_to_window,
    hour_of_day,
    utc_day,
)
from mastmeter.functions.numbers import (
    percentile_by_group,
    rank_with_implicit_zeros,
    sum_or_zero,
    percentile_from_ranks,
)
from mastmeter.operators.joins import lookup
from mastmeter.operators.merge import KEY_COLUMN, with_key
from mastmeter.operators.metering import (
    filter_valid_timestamps,
    aggregate_usage_by_hour,
)
from mastmeter.sources.scratch import materialize

_SLOTS_PER_SWEEP = 288


def _aggregate_five_minute_loads(messages: DataFrame) -> DataFrame:
    grouped_by_slot = filter_valid_timestamps(messages, "antenna_id").groupBy(
        "antenna_id", floor_to_window("timestamp", FIVE_MINUTES).alias("slot")
    )
    return grouped_by_slot.agg(sum_or_zero("bytes").alias("load"))


def find_busy_hours(messages: DataFrame) -> DataFrame:
    """Find the busiest 60-minute window per antenna and UTC day, aligned to 5 minutes. Ties go to the earliest."""
    peak_windows = materialize(
        _find_peak_windows(_aggregate_five_minute_loads(messages)), "busy-hours"
    )
    return (
        peak_windows.join(
            _count_users_in_windows(messages, peak_windows),
            ["antenna_id", "day"],
            "left",
        )
        .withColumns(
            {
                "busy_start": timestamp_seconds("start"),
                "busy_users": coalesce("users", lit(0)),
            }
        )
        .select(
            "antenna_id", "day", "busy_start", "busy_bytes", "busy_users", "day_bytes"
        )
    )


def _find_peak_windows(loads: DataFrame) -> DataFrame:
    """Find the sliding one-hour window with the most bytes per antenna and day.

    The total only changes when a slot enters or exits the window, so only those `start` times are evaluated.
    """
    slot, load, start, sign = map(col, ("slot", "load", "start", "sign"))
    day_start = floor_to_window(slot, DAY)
    entry_time = greatest(slot + FIVE_MINUTES - HOUR, day_start)
    exit_time = slot + FIVE_MINUTES
    events = stack(lit(2), entry_time, lit(1), exit_time, lit(-1)).alias(
        "start", "sign"
    )
    cumulative_window = Window.partitionBy("antenna_id", "day").orderBy(start)
    is_candidate = (F.sum(sign).over(cumulative_window) > 0) & (
        start + HOUR <= day_start + DAY
    )
    return (
        loads.select("*", utc_day(slot).alias("day"), events)
        .withColumn(
            "bytes", when(is_candidate, F.sum(sign * load).over(cumulative_window))
        )
        .groupBy("antenna_id", "day")
        .agg(
            max_by(start, struct("bytes", -start)).alias("start"),
            F.max("bytes").alias("busy_bytes"),
            F.sum(when(sign > 0, load)).alias("day_bytes"),
        )
    )


def _count_users_in_windows(messages: DataFrame, peak_windows: DataFrame) -> DataFrame:
    """Count distinct `users` per antenna and day in the 60-minute window beginning at `start`."""
    join_keys = ["antenna_id", "day"]
    user_messages = filter_valid_timestamps(messages, "antenna_id", "id").select(
        "antenna_id", utc_day().alias("day"), "timestamp", "id"
    )
    return (
        lookup(
            with_key(user_messages, join_keys).drop(*join_keys),
            with_key(peak_windows, join_keys).select(KEY_COLUMN, "start"),
            KEY_COLUMN,
        )
        .where((col("timestamp") - col("start")).between(0, HOUR - 1))
        .select(f"{KEY_COLUMN}.*", "id")
        .groupBy(join_keys)
        .agg(count_distinct("id").alias("users"))
    )


def compute_billing_loads(
    messages: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute each antenna's p95, peak and total 5-minute load over [`start`, `end`), counting idle windows as 0."""
    start_epoch = epoch_seconds(start)
    end_epoch = epoch_seconds(end)
    if start_epoch % FIVE_MINUTES or end_epoch % FIVE_MINUTES:
        raise ValueError("the period must begin and end on 5-minute marks")
    num_windows = (end_epoch - start_epoch) // FIVE_MINUTES
    return (
        _aggregate_five_minute_loads(
            messages.where(col("timestamp").between(start_epoch, end_epoch - 1))
        )
        .withColumn(
            "rank", rank_with_implicit_zeros(["antenna_id"], "load", num_windows)
        )
        .groupBy("antenna_id")
        .agg(
            percentile_from_ranks("load", "rank", num_windows, 95).alias("p95_bytes"),
            percentile_from_ranks("load", "rank", num_windows, 100).alias("peak_bytes"),
            F.sum("load").alias("total_bytes"),
            (num_windows - count("*")).alias("idle_windows"),
        )
    )


def compute_peak_concurrency(
    messages: DataFrame, presence_seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Compute peak concurrent users per antenna. A user counts as present for `presence_seconds` after each message.

    A user's messages within one slot of `presence_seconds` are merged into a single presence interval. Arrivals and
    departures are summed per second, then processed with a sweep line in blocks of time. An interval that crosses a
    block boundary emits another arrival there, so that each block can be processed independently.
    """
    block_seconds = _SLOTS_PER_SWEEP * presence_seconds
    arrival, departure, event_time = map(col, ("arrives", "leaves", "moment"))
    next_arrival = lead(arrival).over(
        Window.partitionBy("antenna_id", "id").orderBy(arrival)
    )
    intervals = (
        filter_valid_timestamps(messages, "id", "antenna_id")
        .groupBy("antenna_id", "id", floor_to_window("timestamp", presence_seconds))
        .agg(F.min("timestamp").alias("arrives"), F.max("timestamp").alias("last"))
        .select(
            "antenna_id",
            arrival,
            least(col("last") + presence_seconds, next_arrival).alias("leaves"),
        )
    )
    boundary_arrival = when(
        floor_to_window(departure, block_seconds) > arrival,
        floor_to_window(departure, block_seconds),
    )
    events = stack(
        lit(3), arrival, lit(1), boundary_arrival, lit(1), departure, lit(-1)
    )
    deltas = (
        intervals.select("antenna_id", events.alias("moment", "change"))
        .where(event_time.isNotNull())
        .groupBy("antenna_id", "moment")
        .agg(F.sum("change").alias("change"))
        .withColumn("block", floor_to_window(event_time, block_seconds))
    )

    sweep_window = Window.partitionBy("antenna_id", "block").orderBy(event_time)
    duration = (
        coalesce(lead(event_time).over(sweep_window), col("block") + block_seconds)
        - event_time
    )
    return (
        deltas.withColumns(
            {"present": F.sum("change").over(sweep_window), "seconds": duration}
        )
        .groupBy("antenna_id")
        .agg(
            F.max("present").alias("peak_users"),
            timestamp_seconds(max_by(event_time, struct("present", -event_time))).alias(
                "peak_at"
            ),
            F.sum(col("present") * col("seconds")).alias("user_seconds"),
        )
    )


def detect_load_anomalies(
    messages: DataFrame, min_hours: int = 24, mad_threshold: int = 20
) -> DataFrame:
    """Find hours when an antenna's bytes exceed its median by more than `mad_threshold` median absolute deviations."""
    deviation = col("bytes") - col("median_bytes")
    return (
        aggregate_usage_by_hour(messages.where(col("bytes").isNotNull()), "antenna_id")
        .withColumn("hours", count("*").over(Window.partitionBy("antenna_id")))
        .where(col("hours") >= min_hours)
        .withColumn("median_bytes", percentile_by_group(["antenna_id"], "bytes", 50))
        .withColumn("distance", F.abs(deviation))
        .withColumn("spread", percentile_by_group(["antenna_id"], "distance", 50))
        .where(deviation > col("spread").cast("decimal(20)") * mad_threshold)
        .select(
            "antenna_id",
            timestamp_seconds("hour").alias("timestamp"),
            "bytes",
            "median_bytes",
            "spread",
        )
    )


def detect_outages(
    messages: DataFrame, start: datetime, end: datetime, min_missed: int = 20
) -> DataFrame:
    """Find each antenna's runs of idle hours in [`start`, `end`) where at least `min_missed` messages were expected.

    The baseline is the antenna's median message count for that hour of day, so normally idle hours are not flagged.
    The run's own hours are excluded from the baseline; otherwise a long outage would look like normal behavior.
    """
    start_epoch = epoch_seconds(start)
    end_epoch = epoch_seconds(end)
    if start_epoch % HOUR or end_epoch % HOUR:
        raise ValueError("the period must begin and end on the hour")
    hourly_usage = aggregate_usage_by_hour(
        messages.where(col("timestamp").between(start_epoch, end_epoch - 1)),
        "antenna_id",
    )
    all_hours = explode(
        sequence(lit(start_epoch).cast("long"), lit(end_epoch - HOUR), lit(HOUR))
    )
    # Gaps and islands: the running count of active hours is constant within a run of idle hours.
    run_id = count_if(col("messages") > 0).over(
        Window.partitionBy("antenna_id").orderBy("hour")
    )
    # The run's own hours are zeros and sort first, so the baseline median is the midpoint of the rest of the array.
    num_excluded_hours = count("*").over(
        Window.partitionBy("antenna_id", "clock", "run")
    )
    return (
        hourly_usage.select("antenna_id")
        .distinct()
        .withColumn("hour", all_hours)
        .join(hourly_usage, ["antenna_id", "hour"], "left")
        .fillna({"messages": 0})
        .withColumns({"run": run_id, "clock": hour_of_day("hour")})
        .withColumn(
            "habit",
            sort_array(
                collect_list("messages").over(Window.partitionBy("antenna_id", "clock"))
            ),
        )
        .where("messages = 0")
        .withColumn(
            "usual",
            element_at(
                "habit", ceil((size("habit") + num_excluded_hours) / 2).cast("int")
            ),
        )
        .groupBy("antenna_id", "run")
        .agg(
            timestamp_seconds(F.min("hour")).alias("first_hour"),
            count("*").alias("hours"),
            F.sum("usual").alias("missed_messages"),
        )
        .where(col("missed_messages") >= min_missed)
        .drop("run")
    )
