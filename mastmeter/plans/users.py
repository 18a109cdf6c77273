"""Query plans for the user and quota reports."""

from pyspark.sql import DataFrame, SparkSession

from mastmeter.operators.metering import quota_breaches
from mastmeter.plans import sql
from mastmeter.plans.staging import create_versioned_output
from mastmeter.reports import quotas, users
from mastmeter.sources.export import Export
from mastmeter.sources.scratch import new_scratch_path

_MAX_QUOTAS_SQL = "(SELECT id, max(quota) AS quota FROM user_metadata WHERE id IS NOT NULL GROUP BY id)"
_USER_MESSAGES_SQL = (
    "(SELECT * FROM usage_archive WHERE id IS NOT NULL AND timestamp IS NOT NULL)"
)
_USER_HOURS_SQL = f"""(
    SELECT id, {sql.window_sql(3600)} AS timestamp, count(*) AS messages, sum(bytes)::BIGINT AS usage
    FROM {_USER_MESSAGES_SQL} GROUP BY ALL)"""


def user_quota_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each user's quota history as validity intervals (SCD Type 2)."""
    export = Export(spark, data_dir)
    return create_versioned_output(spark, "quota-history").publish(
        quotas.build_quota_history(export.users, export.edits)
    )


QUOTA_HISTORY_SQL = f"""
WITH states AS (
    SELECT id, NULL::TIMESTAMP AS since, [quota] AS state FROM {_MAX_QUOTAS_SQL}
    UNION ALL
    SELECT id, edited_at, CASE WHEN op <> 'delete' THEN [quota] END FROM {sql.EDITS_SQL}
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY id, edited_at)),
changes AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY since NULLS FIRST))
SELECT id, state[1] AS quota, since AS valid_from,
       lead(since) OVER (PARTITION BY id ORDER BY since NULLS FIRST) AS valid_to
FROM changes QUALIFY state IS NOT NULL"""


def quota_exceeded_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a user exceeded the quota in effect at the time, rather than their current quota."""
    export = Export(spark, data_dir)
    return quotas.find_breaches_as_of(export.archive, export.users, export.edits)


BREACHES_AS_OF_SQL = f"""
SELECT * FROM (
    SELECT h.id, timestamp, usage,
           CASE WHEN edit_id IS NULL THEN u.quota WHEN op <> 'delete' THEN e.quota END AS quota, edit_id
    FROM {_USER_HOURS_SQL} h
    LEFT JOIN {_MAX_QUOTAS_SQL} u ON u.id = h.id
    LEFT JOIN {sql.EDITS_SQL} e ON e.id = h.id AND edited_at <= timestamp
    QUALIFY row_number() OVER (PARTITION BY h.id, timestamp ORDER BY edited_at DESC, edit_id DESC) = 1)
WHERE usage > quota"""


def quota_breach_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive over-quota hours into streaks, so that a sustained breach produces one notification."""
    export = Export(spark, data_dir)
    return quotas.find_breach_streaks(quota_breaches(export.archive, export.users))


BREACH_STREAKS_SQL = f"""
SELECT email, quota, min(timestamp) AS first_hour, max(timestamp) AS last_hour, count(*) AS hours,
       sum(usage)::BIGINT AS usage, max(usage) AS peak_usage
FROM (SELECT *, timestamp - to_hours(row_number() OVER (PARTITION BY email, quota ORDER BY timestamp)) AS streak
      FROM ({sql.breaches_sql(sql.METERED_ARCHIVE_SQL)}))
GROUP BY email, quota, streak"""


def unfounded_quota_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the false-positive quota breaches caused by duplicate messages or duplicate user rows."""
    export = Export(spark, data_dir)
    return quotas.find_false_breaches(export.archive, export.users)


_DEDUPLICATED_METERED_SQL = sql.metered_sql(
    "(SELECT DISTINCT timestamp, app, id, antenna_id, bytes FROM usage_archive)",
    "(SELECT DISTINCT id, email, quota FROM user_metadata)",
)

FALSE_BREACHES_SQL = f"""
SELECT b.email, b.quota, b.timestamp, usage, true_usage
FROM ({sql.breaches_sql(sql.METERED_ARCHIVE_SQL)}) b
JOIN (SELECT email, quota, {sql.window_sql(3600)} AS hour, sum(bytes)::BIGINT AS true_usage
      FROM {_DEDUPLICATED_METERED_SQL} GROUP BY ALL) t
    ON t.email IS NOT DISTINCT FROM b.email AND t.quota = b.quota AND t.hour = b.timestamp
WHERE true_usage <= b.quota"""


def quota_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend an hourly quota for each user that would have covered 95% of their active hours."""
    export = Export(spark, data_dir)
    return quotas.recommend_quotas(export.archive, export.users)


RECOMMENDED_QUOTAS_SQL = f"""
WITH hours AS (SELECT * FROM {_USER_HOURS_SQL} JOIN {_MAX_QUOTAS_SQL} USING (id) WHERE usage IS NOT NULL),
proposals AS (SELECT id, {sql.percentile_sql("usage", 95)} AS proposed_quota FROM hours GROUP BY id)
SELECT id, count(*) AS active_hours, quota, proposed_quota, count(*) FILTER (usage > quota) AS breaches_now,
       count(*) FILTER (usage > proposed_quota) AS breaches_proposed
FROM hours JOIN proposals USING (id) GROUP BY id, quota, proposed_quota"""


def user_usage_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every user's statement for February 2021, and return the statements."""
    export = Export(spark, data_dir)
    return users.export_statements(
        export.archive, export.users, 2021, 2, new_scratch_path(spark, "statements")
    )


STATEMENTS_SQL = f"""
WITH hours AS (
    SELECT * REPLACE (coalesce(usage, 0) AS usage) FROM {_USER_HOURS_SQL}
    WHERE strftime(timestamp, '%Y-%m') = '2021-02'),
apps AS (
    SELECT id, app, sum(coalesce(bytes, 0)) AS total FROM usage_archive
    WHERE app IS NOT NULL AND strftime({sql.DAY_SQL}, '%Y-%m') = '2021-02' GROUP BY ALL)
SELECT u.id, name, email, quota, coalesce(sum(messages), 0)::BIGINT AS messages,
       coalesce(sum(usage), 0)::BIGINT AS bytes, count(DISTINCT timestamp::DATE) AS active_days,
       count(*) FILTER (usage > quota) AS hours_over,
       coalesce(sum(usage::HUGEINT - quota) FILTER (usage > quota), 0)::BIGINT AS excess_bytes,
       (SELECT first(app ORDER BY total DESC, app) FROM apps WHERE id = u.id) AS top_app
FROM {sql.deduplicate_users_sql("user_metadata")} u LEFT JOIN hours USING (id) GROUP BY u.id, name, email, quota"""


def rolling_24h_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's trailing 24-hour usage for every hour in which they sent a message."""
    return users.trailing_day_usage(Export(spark, data_dir).archive)


TRAILING_DAY_USAGE_SQL = f"""
SELECT id, timestamp, coalesce(usage, 0) AS bytes, (sum(coalesce(usage, 0)) OVER trailing_day)::BIGINT AS bytes_24h,
       count(*) OVER trailing_day AS active_hours
FROM {_USER_HOURS_SQL} WINDOW trailing_day AS (PARTITION BY id ORDER BY timestamp RANGE INTERVAL 23 HOURS PRECEDING)"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the archive, and return each session's time range, volume, and app and antenna counts."""
    return users.sessions(Export(spark, data_dir).archive)


SESSIONS_SQL = f"""
SELECT id, {sql.to_timestamp_sql("min(timestamp)")} AS started_at, {sql.to_timestamp_sql("max(timestamp)")} AS ended_at,
       count(*) AS messages, sum(bytes)::BIGINT AS bytes, count(DISTINCT app) AS apps,
       count(DISTINCT antenna_id) AS antennas
FROM {sql.sessions_sql(_USER_MESSAGES_SQL)} GROUP BY id, session"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user ids into connected components, linking any that have ever shared an email address."""
    export = Export(spark, data_dir)
    return users.account_groups([export.users, export.signups, export.edits])


ACCOUNT_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS (
    SELECT DISTINCT id, nullif({sql.normalize_text_sql("email")}, '') AS address
    FROM (SELECT id, email FROM user_metadata UNION SELECT id, email FROM user_signups
          UNION SELECT id, email FROM user_edits)
    WHERE id IS NOT NULL),
reached(id, other) AS (
    SELECT id, id FROM pairs
    UNION SELECT reached.id, b.id FROM reached JOIN pairs a ON a.id = other JOIN pairs b ON a.address = b.address)
SELECT reached.id, min(other) AS group_id, count(DISTINCT other) AS accounts, count(DISTINCT address) AS emails
FROM reached JOIN pairs ON pairs.id = other GROUP BY reached.id"""
