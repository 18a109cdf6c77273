"""Daily traffic reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    lit,
    unix_date,
)

from mastmeter.functions.clock import utc_day
from mastmeter.functions.numbers import safe_ratio, sum_or_zero
from mastmeter.operators.metering import filter_valid_timestamps
from mastmeter.operators.sequences import top_per_group
from mastmeter.sources.files import overwrite_folders

# The cube's aggregation levels, indexed by the grouping id of (app, antenna_id).
_CUBE_LEVELS = ("app_antenna", "app", "antenna", "total")


def build_daily_cube(messages: DataFrame) -> DataFrame:
    """Aggregate daily messages, bytes and exact distinct users by app and antenna, by app, by antenna, and in total."""
    level = lit(list(_CUBE_LEVELS))[grouping("app") * 2 + grouping("antenna_id")]
    grouping_sets = [
        ("day", "app", "antenna_id"),
        ("day", "app"),
        ("day", "antenna_id"),
        ("day",),
    ]
    return (
        filter_valid_timestamps(messages)
        .withColumn("day", utc_day())
        .groupingSets(grouping_sets, "day", "app", "antenna_id")
        .agg(
            level.alias("level"),
            count("*").alias("messages"),
            F.sum("bytes").alias("bytes"),
            count_distinct("id").alias("users"),
        )
        .select("day", "level", "app", "antenna_id", "messages", "bytes", "users")
    )


def export_daily_cube(messages: DataFrame, path: str) -> DataFrame:
    """Write the cube partitioned by day, overwriting the days in the messages, and return the stored table."""
    cube = build_daily_cube(messages)
    overwrite_folders(cube, path, ["day"])
    return (
        messages.sparkSession.read.schema(cube.schema)
        .parquet(path)
        .select(cube.columns)
    )


def find_top_users(messages: DataFrame, places: int = 5) -> DataFrame:
    """Return the top users by bytes for each day and antenna, with their share of the antenna's traffic."""
    group_cols = ["day", "antenna_id"]
    user_totals = (
        filter_valid_timestamps(messages, "id", "antenna_id", "bytes")
        .groupBy(utc_day().alias("day"), "antenna_id", "id")
        .agg(F.sum("bytes").alias("bytes"))
    )
    antenna_totals = user_totals.groupBy(group_cols).agg(F.sum("bytes").alias("total"))
    return (
        top_per_group(user_totals, group_cols, [desc("bytes"), asc("id")], places)
        .join(antenna_totals, group_cols)
        .select(
            *group_cols,
            "place",
            "id",
            "bytes",
            safe_ratio(col("bytes"), col("total")).alias("share")
        )
    )


def compute_app_trend(messages: DataFrame) -> DataFrame:
    """Compute each app's share of daily bytes and its growth over the same weekday of the previous week."""
    daily = (
        filter_valid_timestamps(messages)
        .groupBy(utc_day().alias("day"), "app")
        .agg(sum_or_zero("bytes").alias("bytes"))
    )
    totals = daily.groupBy("day").agg(F.sum("bytes").alias("total"))
    bytes_week_ago = F.sum("bytes").over(
        Window.partitionBy("app").orderBy(unix_date("day")).rangeBetween(-7, -7)
    )
    current = col("bytes")
    previous = col("bytes_week_ago")
    return (
        daily.withColumn("bytes_week_ago", bytes_week_ago)
        .join(totals, "day")
        .withColumns(
            {
                "share": safe_ratio(current, col("total")),
                "growth": safe_ratio(current - previous, previous),
            }
        )
        .select("day", "app", "bytes", "share", "bytes_week_ago", "growth")
    )
