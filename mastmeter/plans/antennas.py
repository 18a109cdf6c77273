"""Plans for the antenna load and mobility reports."""

from pyspark.sql import DataFrame, SparkSession

from mastmeter.functions.clock import epoch_seconds
from mastmeter.plans import sql
from mastmeter.plans.staging import ARCHIVE_START, TOPIC_DAY
from mastmeter.reports import antennas, mobility
from mastmeter.sources.export import Export

TRACKING_AREAS = 4

_ANTENNA_MESSAGES_SQL = "(SELECT * FROM usage_archive WHERE timestamp IS NOT NULL AND antenna_id IS NOT NULL)"
_FIRST_SECOND = epoch_seconds(ARCHIVE_START)
_END_SECOND = epoch_seconds(TOPIC_DAY)
_ANTENNA_MESSAGES_IN_PERIOD_SQL = f"(SELECT * FROM {_ANTENNA_MESSAGES_SQL} WHERE timestamp BETWEEN {_FIRST_SECOND} AND {_END_SECOND - 1})"


def antenna_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each antenna's busiest 60-minute window per day, for capacity planning."""
    return antennas.find_busy_hours(Export(spark, data_dir).archive)


BUSY_HOURS_SQL = f"""
WITH spans AS (
    SELECT *, {sql.floor_sql("timestamp", 300)} - unnest(range(0, 3600, 300)) AS start
    FROM (SELECT antenna_id, id, timestamp, coalesce(bytes, 0) AS size, {sql.floor_sql("timestamp", 86400)} AS midnight,
                 (sum(size) OVER (PARTITION BY antenna_id, midnight))::BIGINT AS day_bytes
          FROM {_ANTENNA_MESSAGES_SQL}))
SELECT antenna_id, {sql.to_timestamp_sql("midnight")}::DATE AS day, {sql.to_timestamp_sql("start")} AS busy_start,
       sum(size)::BIGINT AS busy_bytes, count(DISTINCT id) AS busy_users, day_bytes
FROM spans WHERE start BETWEEN midnight AND midnight + 82800 GROUP BY antenna_id, midnight, start, day_bytes
QUALIFY row_number() OVER (PARTITION BY antenna_id, midnight ORDER BY busy_bytes DESC, start) = 1"""


def antenna_p95_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each antenna's p95 5-minute load over the two-week archive, for backhaul sizing and billing."""
    return antennas.compute_billing_loads(
        Export(spark, data_dir).archive, ARCHIVE_START, TOPIC_DAY
    )


BILLING_LOADS_SQL = f"""
SELECT antenna_id, loads[3831] AS p95_bytes, loads[4032] AS peak_bytes, list_sum(loads)::BIGINT AS total_bytes,
       idle_windows
FROM (SELECT antenna_id, list_sort(list_resize(list(total), 4032, 0)) AS loads, 4032 - count(*) AS idle_windows
      FROM (SELECT antenna_id, timestamp // 300, sum(coalesce(bytes, 0))::BIGINT AS total
            FROM {_ANTENNA_MESSAGES_IN_PERIOD_SQL} GROUP BY ALL)
      GROUP BY antenna_id)"""


def antenna_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent users per antenna."""
    return antennas.compute_peak_concurrency(Export(spark, data_dir).archive)


PEAK_CONCURRENCY_SQL = f"""
WITH stays AS (
    SELECT antenna_id, timestamp AS since,
           least(timestamp + 300, lead(timestamp) OVER (PARTITION BY antenna_id, id ORDER BY timestamp)) AS until
    FROM (SELECT DISTINCT antenna_id, id, timestamp FROM {_ANTENNA_MESSAGES_SQL} WHERE id IS NOT NULL)),
levels AS (
    SELECT antenna_id, moment, change, sum(change) OVER (PARTITION BY antenna_id ORDER BY moment) AS present
    FROM (SELECT antenna_id, unnest([since, until]) AS moment, unnest([1, -1]) AS change FROM stays))
SELECT antenna_id, max(present)::BIGINT AS peak_users,
       {sql.to_timestamp_sql("first(moment ORDER BY present DESC, moment)")} AS peak_at,
       sum(-change * moment)::BIGINT AS user_seconds
FROM levels GROUP BY antenna_id"""


def antenna_load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which an antenna's load was far above its baseline."""
    return antennas.detect_load_anomalies(Export(spark, data_dir).archive)


LOAD_ANOMALIES_SQL = f"""
WITH hours AS (
    SELECT antenna_id, {sql.window_sql(3600)} AS timestamp, sum(bytes)::BIGINT AS bytes
    FROM {_ANTENNA_MESSAGES_SQL} WHERE bytes IS NOT NULL GROUP BY ALL),
medians AS (
    SELECT antenna_id, {sql.percentile_sql("bytes", 50)} AS median_bytes
    FROM hours GROUP BY antenna_id HAVING count(*) >= 24),
spreads AS (
    SELECT antenna_id, median_bytes, {sql.percentile_sql("abs(bytes - median_bytes)", 50)} AS spread
    FROM hours JOIN medians USING (antenna_id) GROUP BY antenna_id, median_bytes)
SELECT * FROM hours JOIN spreads USING (antenna_id) WHERE bytes - median_bytes > 20 * spread"""


def antenna_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive hours without traffic on an antenna that is usually busy at that time of day."""
    return antennas.detect_outages(
        Export(spark, data_dir).archive, ARCHIVE_START, TOPIC_DAY
    )


OUTAGES_SQL = f"""
WITH heard AS (
    SELECT antenna_id, timestamp // 3600 * 3600 AS start, count(*) AS sent FROM {_ANTENNA_MESSAGES_IN_PERIOD_SQL} GROUP BY ALL),
hours AS (
    SELECT antenna_id, start, start % 86400 AS clock, coalesce(sent, 0) AS messages
    FROM (SELECT antenna_id, unnest(range({_FIRST_SECOND}, {_END_SECOND}, 3600)) AS start
          FROM (SELECT DISTINCT antenna_id FROM heard))
    LEFT JOIN heard USING (antenna_id, start)),
silent AS (
    SELECT *, start - 3600 * row_number() OVER (PARTITION BY antenna_id ORDER BY start) AS run
    FROM hours WHERE messages = 0),
runs AS (SELECT antenna_id, run, min(start) AS began, max(start) AS ended FROM silent GROUP BY ALL),
habits AS (
    SELECT antenna_id, run, clock, {sql.percentile_sql("messages", 50)} AS usual
    FROM runs JOIN hours USING (antenna_id) WHERE start NOT BETWEEN began AND ended GROUP BY 1, 2, 3)
SELECT antenna_id, {sql.to_timestamp_sql("min(start)")} AS first_hour, count(*) AS hours,
       sum(usual)::BIGINT AS missed_messages
FROM silent LEFT JOIN habits USING (antenna_id, run, clock)
GROUP BY antenna_id, run HAVING sum(usual) >= 20"""


def antenna_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handovers between antennas to derive the network's observed neighbour relations."""
    return mobility.compute_neighbour_relations(Export(spark, data_dir).archive)


NEIGHBOUR_RELATIONS_SQL = f"""
SELECT from_antenna, to_antenna, count(*) AS handovers, count(DISTINCT id) AS users, avg(gap) AS mean_gap
FROM {sql.HANDOVERS_SQL} GROUP BY ALL"""


def antenna_mobility_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group antennas into zones connected by frequent handovers."""
    return mobility.find_mobility_zones(Export(spark, data_dir).archive)


MOBILITY_ZONES_SQL = f"""
WITH RECURSIVE links AS (
    SELECT a, b FROM (
        SELECT unnest([from_antenna, to_antenna]) AS a, unnest([to_antenna, from_antenna]) AS b
        FROM {sql.HANDOVERS_SQL})
    GROUP BY a, b HAVING count(*) >= 5),
reached(antenna_id, other) AS (
    SELECT antenna_id, antenna_id FROM usage_archive WHERE antenna_id IS NOT NULL
    UNION SELECT antenna_id, b FROM reached JOIN links ON a = other)
SELECT antenna_id, min(other) AS zone_id, count(*) AS zone_size FROM reached GROUP BY antenna_id"""


def antenna_handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score antennas by centrality in the handover graph, to find those whose failure would have the most impact."""
    return mobility.compute_handover_rank(Export(spark, data_dir).archive)


def antenna_tracking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition antennas into `TRACKING_AREAS` areas with balanced traffic and few cross-area handovers."""
    return mobility.tracking_areas(Export(spark, data_dir).archive, TRACKING_AREAS)
