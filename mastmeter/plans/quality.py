"""Plans for the data quality audits."""

from pyspark.sql import DataFrame, SparkSession

from mastmeter.plans import sql
from mastmeter.reports import quality
from mastmeter.sources.export import Export


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges within each topic partition."""
    return quality.find_offset_gaps(Export(spark, data_dir).records)


OFFSET_GAPS_SQL = """
SELECT partition_id, lag(record_offset) OVER log + 1 AS first_missing, record_offset - 1 AS last_missing,
       record_offset - 1 - lag(record_offset) OVER log AS missing,
       make_timestamp(epoch_us(lag(arrived_at) OVER log)) AS before_at, make_timestamp(epoch_us(arrived_at)) AS after_at
FROM usage_topic WINDOW log AS (PARTITION BY partition_id ORDER BY record_offset) QUALIFY missing > 0"""


def ingest_lag_by_antenna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event-to-broker lag per antenna, to check whether one minute of allowed lateness is enough."""
    return quality.compute_ingest_lag(Export(spark, data_dir).records)


INGEST_LAG_SQL = f"""
SELECT antenna_id, count(*) AS messages, count(*) FILTER (lag > 60) AS over_minute, count(*) FILTER (lag < 0) AS early,
       {sql.percentile_sql("lag", 50)} AS p50_lag, {sql.percentile_sql("lag", 99)} AS p99_lag, max(lag) AS max_lag
FROM (SELECT antenna_id, {sql.ARRIVAL_SECOND_SQL} - timestamp AS lag FROM {sql.DECODED_SQL} WHERE timestamp IS NOT NULL)
GROUP BY antenna_id"""


def lateness_allowance_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much late data the speed layer would drop each hour under different watermark delays."""
    export = Export(spark, data_dir)
    return quality.compute_lateness_tradeoff(export.records, export.users)


LATENESS_LOSSES_SQL = f"""
WITH messages AS (
    SELECT arrived_at, timestamp, coalesce(bytes, 0) * (SELECT count(*) FROM user_metadata WHERE id = m.id) AS size,
           max(timestamp) OVER (ORDER BY date_trunc('minute', arrived_at)
                                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS reached
    FROM {sql.KNOWN_USER_MESSAGES_SQL} m)
SELECT date_trunc('hour', arrived_at) AS arrival_hour, allowance, count(*) FILTER (is_late) AS late_messages,
       sum(size * is_late::INT)::BIGINT AS late_bytes, count(*) AS messages, sum(size)::BIGINT AS bytes
FROM (SELECT *, coalesce({sql.floor_sql("timestamp", 300)} + 300 <= reached - allowance, false) AS is_late
      FROM (SELECT *, unnest({list(quality.LATENESS_ALLOWANCES)})::BIGINT AS allowance FROM messages))
GROUP BY ALL"""


def resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize resent messages and bytes per antenna, with the longest delay after the first arrival."""
    return quality.summarize_resends(Export(spark, data_dir).records)


RESENDS_SQL = f"""
SELECT antenna_id, count(*) FILTER (NOT is_copy) AS messages, count(*) FILTER (is_copy) AS resent,
       coalesce(sum(bytes) FILTER (is_copy), 0)::BIGINT AS resent_bytes, max(delay) FILTER (is_copy) AS longest_delay
FROM (SELECT *, row_number() OVER alike > 1 AS is_copy, arrival - first(arrival) OVER alike AS delay
      FROM (SELECT *, {sql.ARRIVAL_SECOND_SQL} AS arrival FROM {sql.DECODED_SQL} WHERE timestamp IS NOT NULL)
      WINDOW alike AS (PARTITION BY timestamp, app, id, antenna_id, bytes ORDER BY arrival))
GROUP BY antenna_id"""


def metering_balance_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each hour's archived bytes against metered, unknown-user and overcounted bytes."""
    export = Export(spark, data_dir)
    return quality.compute_metering_balance(export.archive, export.users)


METERING_BALANCE_SQL = f"""
SELECT {sql.window_sql(3600)} AS timestamp, count(*) AS messages, sum(size)::BIGINT AS archived_bytes,
       count(*) FILTER (copies = 0) AS unknown_messages, sum(size * (copies = 0)::INT)::BIGINT AS unknown_bytes,
       sum(size * copies)::BIGINT AS metered_bytes, sum(size * greatest(copies - 1, 0))::BIGINT AS overcounted_bytes
FROM (SELECT timestamp, coalesce(bytes, 0) AS size, (SELECT count(*) FROM user_metadata WHERE id = m.id) AS copies
      FROM usage_archive m)
GROUP BY ALL"""


def unmetered_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders whose traffic is never metered, flagging pending sign-ups and misspellings of known ids."""
    export = Export(spark, data_dir)
    return quality.find_unmetered_senders(export.archive, export.users, export.signups)


UNMETERED_SENDERS_SQL = f"""
SELECT *, EXISTS (SELECT 1 FROM user_signups WHERE id = sender.id) AS signed_up,
       (SELECT min(id) FROM user_metadata WHERE {sql.normalize_text_sql("id")} = {sql.normalize_text_sql("sender.id")}) AS likely_id
FROM (SELECT id, count(*) AS messages, sum(bytes)::BIGINT AS bytes,
             {sql.to_timestamp_sql("min(timestamp)")} AS first_seen, {sql.to_timestamp_sql("max(timestamp)")} AS last_seen
      FROM usage_archive ANTI JOIN user_metadata USING (id) WHERE id IS NOT NULL GROUP BY id) sender"""


def user_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the user table and measure how much each inflates the totals."""
    export = Export(spark, data_dir)
    return quality.find_duplicate_users(export.users, export.archive)


DUPLICATE_USERS_SQL = """
SELECT *, ((copies - 1) * (SELECT coalesce(sum(bytes), 0) FROM usage_archive WHERE id = u.id AND timestamp IS NOT NULL)
          )::BIGINT AS overcounted_bytes
FROM (SELECT id, count(*) AS copies, count(DISTINCT {'name': name, 'email': email, 'quota': quota}) AS variants,
             min(quota) AS min_quota, max(quota) AS max_quota
      FROM user_metadata WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) u"""


def metrics_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored 5-minute windows whose app, antenna and user totals don't match."""
    return quality.find_inconsistent_windows(Export(spark, data_dir).stored_5m)


INCONSISTENT_WINDOWS_SQL = f"""
SELECT *, CASE WHEN list_count([app_bytes, antenna_bytes, user_bytes]) IN (1, 2) THEN 'missing_type'
               WHEN app_bytes <> antenna_bytes OR app_bytes <> user_bytes THEN 'mismatch' END AS problem
FROM (SELECT timestamp, (sum(coalesce(value, 0)) FILTER (type = 'app_total_bytes'))::BIGINT AS app_bytes,
             (sum(coalesce(value, 0)) FILTER (type = 'antenna_total_bytes'))::BIGINT AS antenna_bytes,
             (sum(coalesce(value, 0)) FILTER (type = 'user_total_bytes'))::BIGINT AS user_bytes
      FROM {sql.STORED_5M_SQL} GROUP BY timestamp)
WHERE problem IS NOT NULL"""


def speed_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly totals that differ between the stored speed layer and batch layer tables."""
    export = Export(spark, data_dir)
    return quality.find_layer_differences(export.stored_5m, export.stored_hourly)


def _hourly_rollup_sql(table: str) -> str:
    return f"""
    SELECT date_trunc('hour', timestamp) AS hour, id, type, sum(coalesce(value, 0))::BIGINT AS total
    FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL"""


LAYER_DIFFERENCES_SQL = f"""
WITH s AS ({_hourly_rollup_sql(sql.STORED_5M_SQL)}), b AS ({_hourly_rollup_sql(sql.STORED_HOURLY_SQL)})
SELECT coalesce(s.hour, b.hour) AS timestamp, coalesce(s.id, b.id) AS id, coalesce(s.type, b.type) AS type,
       s.total AS speed_value, b.total AS batch_value, coalesce(b.total, 0) - coalesce(s.total, 0) AS difference,
       CASE WHEN b.total IS NULL THEN 'speed_only' WHEN s.total IS NULL THEN 'batch_only' ELSE 'differs' END AS status
FROM s FULL JOIN b ON s.hour = b.hour AND s.type = b.type AND s.id IS NOT DISTINCT FROM b.id
WHERE s.total IS DISTINCT FROM b.total AND coalesce(s.hour, b.hour) IN (SELECT hour FROM s INTERSECT SELECT hour FROM b)
"""
