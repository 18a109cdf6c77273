"""Query plans for the exact and approximate daily traffic reports."""

from pyspark.sql import DataFrame, SparkSession

from mastmeter.jobs.serving import DailyTotalsView
from mastmeter.plans import sql
from mastmeter.plans.staging import create_versioned_output
from mastmeter.reports import estimates, traffic
from mastmeter.schemas import MESSAGE_SCHEMA
from mastmeter.sources.export import Export
from mastmeter.sources.scratch import new_scratch_path

_DATED_MESSAGES_SQL = f"(SELECT {sql.DAY_SQL} AS day, app, id, antenna_id, bytes FROM usage_archive WHERE timestamp IS NOT NULL)"


def usage_serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the combined archive and topic daily totals as the SQL view usage_serving_view, and return it."""
    export = Export(spark, data_dir)
    view = DailyTotalsView(spark, new_scratch_path(spark, "served"))
    view.store_archived(export.archive, export.users)
    return view.publish_live("usage_serving_view", export.records, export.users)


SERVED_TOTALS_SQL = f"""
SELECT {sql.DAY_SQL} AS day, id, type, (sum(bytes) FILTER (NOT in_topic))::BIGINT AS batch_value,
       (sum(bytes) FILTER (in_topic))::BIGINT AS speed_value, sum(bytes)::BIGINT AS value
FROM {sql.ARCHIVE_AND_TOPIC_SQL} GROUP BY ALL"""


def usage_cube_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily traffic cube by app and antenna, with subtotals and exact user counts."""
    return traffic.export_daily_cube(
        Export(spark, data_dir).archive, new_scratch_path(spark, "cube")
    )


DAILY_CUBE_SQL = f"""
SELECT day, ['app_antenna', 'app', 'antenna', 'total'][grouping(app, antenna_id) + 1] AS level, app, antenna_id,
       count(*) AS messages, sum(bytes)::BIGINT AS bytes, count(DISTINCT id) AS users
FROM {_DATED_MESSAGES_SQL} GROUP BY day, CUBE (app, antenna_id)"""


def top_users_per_antenna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by bytes per antenna and day, with their share of the antenna's traffic."""
    return traffic.find_top_users(Export(spark, data_dir).archive)


TOP_USERS_SQL = f"""
SELECT day, antenna_id, (row_number() OVER (antenna_day ORDER BY bytes DESC, id))::INT AS place, id, bytes,
       CASE WHEN sum(bytes) OVER antenna_day > 0 THEN bytes / sum(bytes) OVER antenna_day END AS share
FROM (SELECT day, antenna_id, id, sum(bytes)::BIGINT AS bytes FROM {_DATED_MESSAGES_SQL}
      WHERE id IS NOT NULL AND antenna_id IS NOT NULL AND bytes IS NOT NULL GROUP BY ALL)
WINDOW antenna_day AS (PARTITION BY day, antenna_id) QUALIFY place <= 5"""


def app_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app's daily traffic share and week-over-week growth in bytes."""
    return traffic.compute_app_trend(Export(spark, data_dir).archive)


APP_TREND_SQL = f"""
WITH daily AS (
    SELECT day, app, sum(coalesce(bytes, 0))::BIGINT AS size, sum(sum(bytes)) OVER (PARTITION BY day) AS total
    FROM {_DATED_MESSAGES_SQL} GROUP BY day, app)
SELECT d.day, d.app, d.size AS bytes, CASE WHEN d.total > 0 THEN d.size / d.total END AS share,
       w.size AS bytes_week_ago, CASE WHEN w.size > 0 THEN (d.size - w.size) / w.size END AS growth
FROM daily d LEFT JOIN daily w ON w.day = d.day - 7 AND w.app IS NOT DISTINCT FROM d.app"""


def approx_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a user sketch per app and day, and estimate daily and trailing 7-day active users from the sketches."""
    sketches = estimates.store_user_sketches(
        Export(spark, data_dir).archive, new_scratch_path(spark, "sketches")
    )
    return estimates.estimate_active_users(sketches)


def approx_message_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of message size for each app."""
    return estimates.estimate_message_size_quantiles(Export(spark, data_dir).archive)


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (users who sent more than 0.2% of a day's messages) in bounded memory."""
    return estimates.find_heavy_senders(Export(spark, data_dir).archive)


def usage_weighted_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a size-weighted sample of the archive, and compare each app's actual bytes with the sample estimate."""
    messages = Export(spark, data_dir).archive.select(MESSAGE_SCHEMA.names)
    sample = create_versioned_output(spark, "sample").publish(
        estimates.draw_weighted_sample(messages)
    )
    return estimates.evaluate_sample_accuracy(messages, sample)
