"""Forecast the 90th percentile of hourly load for each antenna.

The model multiplies a daily seasonal profile (`shape`) by a `level`. The shape is the antenna's message distribution
by hour of day, shrunk towards the network-wide distribution when data is sparse. The level is the 90th percentile of
its deseasonalized loads. Counts and percentiles are used because byte counts are heavy-tailed and would skew a mean.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_seconds,
    when,
)

from mastmeter.functions.clock import HOUR, epoch_seconds, hour_of_day
from mastmeter.functions.numbers import (
    rank_with_implicit_zeros,
    sum_or_zero,
    percentile_from_ranks,
)
from mastmeter.operators.metering import aggregate_usage_by_hour
from mastmeter.sources.scratch import cached
from mastmeter.sources.versions import VersionedOutput

# Weight of the network-wide prior, as a pseudo-count of messages per antenna.
_PRIOR_MESSAGES = 1000
_HOURS_OF_DAY = range(24)


def _compute_hourly_loads(
    messages: DataFrame, start_epoch: int, end_epoch: int
) -> DataFrame:
    return aggregate_usage_by_hour(
        messages.where(col("timestamp").between(start_epoch, end_epoch - 1)),
        "antenna_id",
    )


def fit_load_model(
    messages: DataFrame,
    start: datetime,
    end: datetime,
    output: VersionedOutput,
    percentile: int = 90,
) -> None:
    """Fit the model on the whole days in [`start`, `end`) and publish a `level` and a `shape` per antenna."""
    start_epoch = epoch_seconds(start)
    end_epoch = epoch_seconds(end)
    num_hours = (end_epoch - start_epoch) // HOUR
    with cached(
        _compute_hourly_loads(messages, start_epoch, end_epoch).withColumn(
            "clock", hour_of_day("hour")
        )
    ) as loads:
        hourly_counts = [
            sum_or_zero(when(col("clock") == hour, col("messages")))
            for hour in _HOURS_OF_DAY
        ]
        network_counts = [count + 1 for count in loads.agg(*hourly_counts).first()]
        prior = [
            _PRIOR_MESSAGES * count / sum(network_counts) for count in network_counts
        ]
        shape = array(
            *(
                (hourly_counts[hour] + prior[hour])
                / (F.sum("messages") + _PRIOR_MESSAGES)
                for hour in _HOURS_OF_DAY
            )
        )
        shapes = loads.groupBy("antenna_id").agg(shape.alias("shape"))
        levels = (
            loads.join(shapes, "antenna_id")
            .select(
                "antenna_id",
                (coalesce("bytes", lit(0)) / col("shape")[col("clock")]).alias("level"),
            )
            .withColumn(
                "rank", rank_with_implicit_zeros(["antenna_id"], "level", num_hours)
            )
            .groupBy("antenna_id")
            .agg(
                greatest(
                    percentile_from_ranks("level", "rank", num_hours, percentile),
                    lit(0),
                ).alias("level")
            )
        )
        output.publish(levels.join(shapes, "antenna_id"))


def forecast_loads(model: VersionedOutput, start: datetime, hours: int) -> DataFrame:
    """Return the published model's hourly `forecast` per antenna for `hours` hours from `start`."""
    start_epoch = epoch_seconds(start)
    hour = explode(
        sequence(lit(start_epoch), lit(start_epoch + (hours - 1) * HOUR), lit(HOUR))
    )
    forecast = col("level") * col("shape")[hour_of_day("hour")]
    horizon = model.read().withColumn("hour", hour)
    return horizon.select(
        "antenna_id",
        timestamp_seconds("hour").alias("timestamp"),
        forecast.alias("forecast"),
    )


def backtest(
    model: VersionedOutput, messages: DataFrame, start: datetime, hours: int
) -> DataFrame:
    """Join the forecasts with the `actual` loads."""
    start_epoch = epoch_seconds(start)
    actual = _compute_hourly_loads(
        messages, start_epoch, start_epoch + hours * HOUR
    ).select(
        "antenna_id",
        timestamp_seconds("hour").alias("timestamp"),
        col("bytes").alias("actual"),
    )
    comparison = forecast_loads(model, start, hours).join(
        actual, ["antenna_id", "timestamp"], "left"
    )
    return comparison.fillna({"actual": 0}).select(
        "antenna_id", "timestamp", "actual", "forecast"
    )
