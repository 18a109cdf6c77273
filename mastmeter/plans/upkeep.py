"""Query plans that maintain the archive, the metric tables and the user table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mastmeter.jobs import archive_upkeep, metric_upkeep
from mastmeter.jobs.erasure import PersonalData, erase_closed_accounts
from mastmeter.jobs.user_edits import UserCdcTable, split_edit_log
from mastmeter.operators.merge import upsert_by_key
from mastmeter.operators.metering import aggregate_hourly_totals
from mastmeter.plans import sql
from mastmeter.plans.staging import (
    TOPIC_DAY,
    create_versioned_output,
    create_scratch_table,
)
from mastmeter.schemas import METRICS
from mastmeter.sources.archive_index import ArchiveIndex
from mastmeter.sources.export import Export
from mastmeter.sources.scratch import new_scratch_path

RETENTION_CUTOFF = datetime(2021, 2, 14, tzinfo=UTC)


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and deduplicate the archive, and report each partition's row count before and after."""
    return archive_upkeep.compact_archive(
        Export(spark, data_dir).archive, create_versioned_output(spark, "compacted")
    )


# The file count depends on the writer, so this query omits the `files` column.
COMPACTED_PARTITIONS_SQL = """
SELECT year, month, day, hour, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
       (sum(bytes) FILTER (kept))::BIGINT AS bytes
FROM (SELECT *, timestamp IS NULL
                OR row_number() OVER (PARTITION BY timestamp, app, id, antenna_id, bytes, year, month, day, hour) = 1
                AS kept
      FROM usage_archive)
GROUP BY ALL"""


def archive_folder_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move each message to the partition for its timestamp's UTC hour, and report the rows moved per partition."""
    return archive_upkeep.repair_partitions(
        Export(spark, data_dir).archive, create_versioned_output(spark, "refiled")
    )


PARTITION_MOVES_SQL = f"""
WITH routes AS (
    SELECT [year, month, day, hour] AS filed, [year(sent), month(sent), day(sent), hour(sent)]::INT[] AS proper,
           (filed IS DISTINCT FROM proper)::INT AS moved
    FROM (SELECT *, {sql.to_timestamp_sql("timestamp")} AS sent FROM usage_archive))
SELECT folder[1] AS year, folder[2] AS month, folder[3] AS day, folder[4] AS hour,
       sum(earlier)::BIGINT AS rows_before, sum(leaving)::BIGINT AS moved_out,
       sum(coming)::BIGINT AS moved_in, sum(later)::BIGINT AS rows_after
FROM (SELECT filed AS folder, 1 AS earlier, moved AS leaving, 0 AS coming, 0 AS later FROM routes
      UNION ALL SELECT proper, 0, 0, moved, 1 FROM routes)
GROUP BY folder"""


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up messages older than `RETENTION_CUTOFF` into daily summaries, and report totals per tier and day."""
    tiers = archive_upkeep.ArchiveTiers(raw=Export(spark, data_dir).archive)
    retained = archive_upkeep.expire_messages(
        tiers, RETENTION_CUTOFF, create_versioned_output(spark, "retained")
    )
    return archive_upkeep.summarize_tiers(retained)


RETAINED_TIERS_SQL = f"""
SELECT tier, sent AS day, CASE WHEN tier = 'raw' THEN count(*) ELSE count(DISTINCT [id, app]) END AS stored_rows,
       count(*) AS messages, sum(bytes)::BIGINT AS bytes
FROM (SELECT *, {sql.DAY_SQL} AS sent,
             CASE WHEN timestamp < {RETENTION_CUTOFF.timestamp():.0f} THEN 'summary' ELSE 'raw' END AS tier
      FROM usage_archive)
GROUP BY tier, sent"""


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts from the archive, user table and hourly metrics, and return a receipt per account."""
    export = Export(spark, data_dir)
    personal_data = PersonalData(export.archive, export.users, export.stored_hourly)
    return erase_closed_accounts(
        personal_data, export.edits, create_versioned_output(spark, "erased")
    )


ERASURE_RECEIPTS_SQL = f"""
SELECT id, edited_at AS closed_at,
       (SELECT count(*) FROM usage_archive WHERE id = closed.id) AS archive_rows,
       (SELECT count(*) FROM user_metadata WHERE id = closed.id) AS user_rows,
       (SELECT count(*) FROM stored_bytes_hourly WHERE id = closed.id AND type = 'user_total_bytes') AS metric_rows
FROM {sql.LATEST_EDITS_SQL} closed WHERE op = 'delete'"""


def user_edits_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the edit log into a stored user table in three batches, and return the table."""
    export = Export(spark, data_dir)
    user_table = UserCdcTable(spark, new_scratch_path(spark, "edited-users"))
    user_table.start_from(export.users)
    for batch in split_edit_log(export.edits, 3):
        user_table.merge(batch)
    return user_table.read()


EDITED_USERS_SQL = f"""
SELECT id, name, email, quota, NULL::BIGINT AS edit_id FROM user_metadata ANTI JOIN user_edits USING (id)
UNION ALL
SELECT id, name, email, quota, edit_id FROM {sql.LATEST_EDITS_SQL} WHERE op <> 'delete'"""


def metrics_5m_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the 5-minute table from the whole archive, including late messages, and return it."""
    export = Export(spark, data_dir)
    table = create_scratch_table(spark, "bytes", METRICS)
    metric_upkeep.rebuild_five_minute_metrics(export.archive, export.users, table)
    return table.read()


REBUILT_TOTALS_SQL = sql.totals_sql(sql.METERED_ARCHIVE_SQL, 300)


def hourly_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive's hourly totals into a copy of the stored table, and return it with each row's `action`."""
    export = Export(spark, data_dir)
    table = create_scratch_table(spark, "bytes_hourly", metric_upkeep.MERGED_METRICS)
    table.append(export.stored_hourly.withColumn("action", lit("kept")))
    upsert_by_key(table, aggregate_hourly_totals(export.archive, export.users))
    return table.read()


MERGED_TOTALS_SQL = f"""
WITH both_sides AS (
    SELECT *, true AS is_fresh FROM ({sql.totals_sql(sql.METERED_ARCHIVE_SQL, 3600)})
    UNION ALL SELECT *, false FROM {sql.STORED_HOURLY_SQL})
SELECT timestamp, id, value, type,
       CASE WHEN NOT is_fresh THEN 'kept'
            WHEN bool_and(is_fresh) OVER alike THEN 'inserted' ELSE 'updated' END AS action
FROM both_sides WINDOW alike AS (PARTITION BY timestamp, id, type) QUALIFY is_fresh = bool_or(is_fresh) OVER alike"""


def late_hours_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate earlier days' hourly totals to include late messages from the topic, and return the corrections."""
    export = Export(spark, data_dir)
    table = create_scratch_table(spark, "corrections", metric_upkeep.CORRECTIONS)
    archive_index = ArchiveIndex(
        spark, export.path("usage_archive"), new_scratch_path(spark, "archive-index")
    )
    metric_upkeep.restate_late_hours(
        export.records, archive_index, export.users, TOPIC_DAY, table
    )
    return table.read()


CORRECTIONS_SQL = f"""
SELECT {sql.window_sql(3600)} AS timestamp, id, type, (sum(bytes) FILTER (NOT in_topic))::BIGINT AS old_value,
       (sum(bytes) FILTER (in_topic))::BIGINT AS late_value, sum(bytes)::BIGINT AS value
FROM {sql.ARCHIVE_AND_TOPIC_SQL} WHERE timestamp < {TOPIC_DAY.timestamp():.0f}
GROUP BY 1, 2, 3 HAVING bool_or(in_topic)"""


def metrics_table_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the stored 5-minute table, counting the partial totals summed and duplicates dropped per row."""
    return metric_upkeep.consolidate_metrics(
        Export(spark, data_dir).stored_5m,
        create_versioned_output(spark, "consolidated"),
    )


CONSOLIDATED_TOTALS_SQL = f"""
SELECT timestamp, id, sum(DISTINCT value)::BIGINT AS value, type, count(DISTINCT [value]) AS fragments,
       count(*) - count(DISTINCT [value]) AS replays
FROM {sql.STORED_5M_SQL} GROUP BY timestamp, id, type"""
