"""Query plans for the speed layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from mastmeter.jobs.provision import add_new_users
from mastmeter.operators.decode import decode
from mastmeter.plans import sql
from mastmeter.plans.staging import (
    FOUR_DELIVERY_CUTOFFS,
    TWO_DELIVERY_CUTOFFS,
    create_deployment,
    create_stream_run,
    create_scratch_table,
    create_replay,
)
from mastmeter.schemas import MESSAGE_SCHEMA, RECORD_KEY, USERS
from mastmeter.sources.archive import read_archive
from mastmeter.sources.export import Export
from mastmeter.streaming import side_outputs
from mastmeter.streaming.health import HEALTH, HealthLog
from mastmeter.streaming.ingest import (
    CAPTURED_RECORDS,
    summarize_offset_continuity,
    start_capture,
)
from mastmeter.streaming.runner import await_caught_up
from mastmeter.streaming.speed_layer import (
    run_speed_layer,
    start_archive,
    start_metrics,
)


def parse_usage_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each broker record into a typed message. All five message fields are null when `readable` is false."""
    return decode(Export(spark, data_dir).records).select(
        *RECORD_KEY, *MESSAGE_SCHEMA.names, "readable"
    )


PARSED_MESSAGES_SQL = f"""
SELECT partition_id, record_offset, timestamp, app, id, antenna_id, bytes, readable FROM {sql.DECODED_SQL}"""


def speed_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speed layer on the whole topic as one backlog, and return the 5-minute totals of the closed windows."""
    export = Export(spark, data_dir)
    settings = create_deployment(export, export.topic)
    run_speed_layer(spark, settings)
    return settings.tables(spark).metrics_5m.read()


CLOSED_TOTALS_SQL = sql.totals_sql(
    sql.closed_window_messages_sql(sql.METERED_TOPIC_SQL, 300), 300
)


def speed_layer_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speed layer on four deliveries, restarting between them, and return its 5-minute totals.

    Open window state survives a restart. Messages whose window was closed by an earlier delivery are excluded.
    """
    export = Export(spark, data_dir)
    replay = create_replay(export, FOUR_DELIVERY_CUTOFFS)
    settings = create_deployment(export, replay.topic)
    for _ in replay.deliveries():
        run_speed_layer(spark, settings)
    return settings.tables(spark).metrics_5m.read()


_LATENESS_BY_DELIVERY_SQL = f"""(
    WITH delivered AS (
        SELECT *, {" + ".join(f"(arrived_at >= '{cutoff:%F %T}')::INT" for cutoff in FOUR_DELIVERY_CUTOFFS)} AS delivery
        FROM {sql.KNOWN_USER_MESSAGES_SQL}),
    marks AS (
        SELECT delivery,
               max(max(timestamp)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60
                   AS watermark
        FROM delivered GROUP BY delivery)
    SELECT *, coalesce({sql.floor_sql("timestamp", 300)} + 300 <= watermark, false) AS is_late
    FROM delivered JOIN marks USING (delivery))"""

ON_TIME_TOTALS_SQL = sql.totals_sql(
    sql.closed_window_messages_sql(
        sql.metered_sql(
            f"(SELECT * FROM {_LATENESS_BY_DELIVERY_SQL} WHERE NOT is_late)"
        ),
        300,
    ),
    300,
)


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream four deliveries, and return the late messages whose window was closed by an earlier delivery."""
    export = Export(spark, data_dir)
    replay = create_replay(export, FOUR_DELIVERY_CUTOFFS)
    settings = create_deployment(export, replay.topic)
    for _ in replay.deliveries():
        start_metrics(spark, settings).awaitTermination()
    return (
        settings.table(spark, settings.names.late_messages, side_outputs.LATE_MESSAGES)
        .read()
        .drop("arrived_at")
    )


LATE_MESSAGES_SQL = f"""
SELECT partition_id, record_offset, id, bytes, {sql.window_sql(300)} AS window_start,
       {sql.to_timestamp_sql("watermark")} AS watermark
FROM {_LATENESS_BY_DELIVERY_SQL} WHERE is_late"""


def stream_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into hourly partitions, restarting once midway, and return the written archive."""
    export = Export(spark, data_dir)
    replay = create_replay(export, TWO_DELIVERY_CUTOFFS)
    settings = create_deployment(export, replay.topic)
    for _ in replay.deliveries():
        start_archive(spark, settings).awaitTermination()
    return read_archive(spark, settings.archive)


ARCHIVED_TOPIC_SQL = f"""
SELECT timestamp, app, id, antenna_id, bytes,
       year(sent)::INT AS year, month(sent)::INT AS month, day(sent)::INT AS day, hour(sent)::INT AS hour
FROM (SELECT *, {sql.to_timestamp_sql("timestamp")} AS sent FROM {sql.DECODED_SQL})"""


def stream_metadata_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich a stream, adding sign-ups to the user table at noon without a restart, and return the enriched messages."""
    export = Export(spark, data_dir)
    replay = create_replay(export, TWO_DELIVERY_CUTOFFS)
    user_table = create_scratch_table(spark, "user_metadata", USERS)
    enriched_table = create_scratch_table(spark, "enriched", side_outputs.ENRICHED)
    user_table.append(export.users)
    query = side_outputs.start_enrichment(
        replay.topic.stream(spark),
        user_table,
        enriched_table,
        create_stream_run(spark, trigger_seconds=0),
    )
    try:
        for delivery in replay.deliveries():
            await_caught_up(query)
            if delivery == 0:
                add_new_users(user_table, export.signups)
    finally:
        query.stop()
    return enriched_table.read().drop("arrived_at")


ENRICHED_STREAM_SQL = f"""
WITH users AS (
    SELECT id, name, email, quota, false AS is_new FROM user_metadata
    UNION ALL SELECT *, true FROM {sql.NEW_USERS_SQL})
SELECT partition_id, record_offset, id, bytes, name, email, quota
FROM {sql.DECODED_SQL} JOIN users USING (id) WHERE NOT is_new OR arrived_at >= '{TWO_DELIVERY_CUTOFFS[0]:%F %T}'"""


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream into accepted and rejected records, and return the rejected ones with their reasons."""
    export = Export(spark, data_dir)
    quarantine_table = create_scratch_table(
        spark, "quarantine", side_outputs.QUARANTINE
    )
    accepted_table = create_scratch_table(spark, "accepted", side_outputs.ACCEPTED)
    query = side_outputs.start_quarantine(
        export.record_stream,
        export.user_table,
        quarantine_table,
        accepted_table,
        create_stream_run(spark),
    )
    query.awaitTermination()
    return (
        quarantine_table.read()
        .withColumn("value_length", octet_length("value"))
        .drop("value")
    )


REJECTED_RECORDS_SQL = f"""
SELECT partition_id, record_offset, arrived_at,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN NOT is_object THEN 'not_object'
            WHEN NOT readable THEN 'bad_type'
            WHEN timestamp IS NULL THEN 'no_timestamp'
            WHEN id IS NULL THEN 'no_user'
            WHEN id NOT IN (SELECT id FROM user_metadata WHERE id IS NOT NULL) THEN 'unknown_user'
            WHEN bytes IS NULL THEN 'no_bytes'
            WHEN bytes < 0 THEN 'negative_bytes' END AS reason,
       octet_length(value)::INT AS value_length
FROM {sql.DECODED_SQL} WHERE reason IS NOT NULL"""


def broker_live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to a topic that already holds the first of four deliveries, and capture the other three as they arrive.

    Returns, per topic partition, the counts of pre-existing (`skipped`) and captured (`records`) records, the first
    and last captured offsets, and the missing offsets and offset rewinds that the stream tolerated.
    """
    export = Export(spark, data_dir)
    replay = create_replay(export, FOUR_DELIVERY_CUTOFFS)
    table = create_scratch_table(spark, "captured", CAPTURED_RECORDS)
    deliveries = replay.deliveries()
    next(deliveries)
    query = start_capture(
        spark, replay.topic, table, create_stream_run(spark, trigger_seconds=0)
    )
    try:
        for _ in deliveries:
            await_caught_up(query)
    finally:
        query.stop()
    source_counts = export.records.groupBy("partition_id").count()
    return (
        source_counts.join(
            summarize_offset_continuity(table.read()), "partition_id", "left"
        )
        .fillna(0, ["records", "missing_offsets", "rewinds"])
        .withColumn("skipped", col("count") - col("records"))
        .drop("count")
    )


def stream_health_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the speed layer over two deliveries, and return health metrics for each stream's micro-batches."""
    export = Export(spark, data_dir)
    replay = create_replay(export, TWO_DELIVERY_CUTOFFS)
    settings = create_deployment(export, replay.topic)
    health_table = settings.table(spark, "stream_health", HEALTH)
    health_log = HealthLog(health_table, replay.topic)
    for _ in replay.deliveries():
        run_speed_layer(spark, settings, [health_log])
    return health_table.read()
