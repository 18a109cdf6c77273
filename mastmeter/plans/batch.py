"""Plans for the batch layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from mastmeter import cli
from mastmeter.functions.clock import parse_hour
from mastmeter.jobs.backfill import run_backfill
from mastmeter.jobs.batch_layer import run_batch_layer
from mastmeter.operators.merge import append_missing
from mastmeter.operators.metering import (
    enrich_with_users,
    aggregate_hourly_totals,
    quota_breaches,
)
from mastmeter.plans import sql
from mastmeter.plans.staging import create_deployment, create_scratch_table
from mastmeter.schemas import HOUR_PARTITION_SCHEMA, METRICS, QUOTA_BREACHES
from mastmeter.sources.archive import (
    in_hour_partition,
    overwrite_hour_partitions,
    read_archive,
    write_archive,
)
from mastmeter.sources.export import Export
from mastmeter.sources.scratch import new_scratch_path

BATCH_HOUR = "2021-02-20T21:00:00Z"
LOCAL_BATCH_HOUR = "2021-02-20T21:00:00+01:00"


def _metered_partition_sql(hour: str) -> str:
    utc = parse_hour(hour)
    partition_filter = f"year = {utc.year} AND month = {utc.month} AND day = {utc.day} AND hour = {utc.hour}"
    return sql.metered_sql(f"(SELECT * FROM usage_archive WHERE {partition_filter})")


def _write_day_partitions(hour: str, export: Export, path: str) -> None:
    """Write the day containing `hour` as hourly partitions for a job to select from, as the export is unpartitioned."""
    write_archive(
        export.archive.where(
            in_hour_partition(parse_hour(hour), ["year", "month", "day"])
        ),
        path,
    )


def enrich_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich known users' archived messages with name, email and quota, once per matching user row."""
    export = Export(spark, data_dir)
    return enrich_with_users(export.archive, export.users)


ENRICHED_ARCHIVE_SQL = "SELECT m.*, u.name, u.email, u.quota FROM usage_archive m JOIN user_metadata u USING (id)"


def quota_exceeded_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archive's hourly quota breaches per email address to the quota table."""
    export = Export(spark, data_dir)
    table = create_scratch_table(spark, "user_quota_limit", QUOTA_BREACHES)
    append_missing(table, quota_breaches(export.archive, export.users))
    return table.read()


QUOTA_BREACHES_SQL = sql.breaches_sql(sql.METERED_ARCHIVE_SQL)


def batch_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch layer on the `BATCH_HOUR` partition and return the union of its totals and quota breaches.

    Each breach is a row of type user_quota_limit, with the email in `id` and the usage in `value`.
    """
    export = Export(spark, data_dir)
    settings = create_deployment(export)
    _write_day_partitions(BATCH_HOUR, export, settings.archive)
    run_batch_layer(spark, settings, parse_hour(BATCH_HOUR))
    tables = settings.tables(spark)
    breaches = tables.quota_breaches.read().withColumnsRenamed(
        {"email": "id", "usage": "value"}
    )
    return tables.metrics_hourly.read().unionByName(
        breaches.withColumn("type", lit("user_quota_limit")), allowMissingColumns=True
    )


ONE_HOUR_TABLES_SQL = f"""
SELECT *, NULL::BIGINT AS quota FROM ({sql.totals_sql(_metered_partition_sql(BATCH_HOUR), 3600)})
UNION ALL
SELECT timestamp, email, usage, 'user_quota_limit', quota FROM ({sql.breaches_sql(_metered_partition_sql(BATCH_HOUR))})"""


def batch_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly-metrics command for `LOCAL_BATCH_HOUR`, an hour given at UTC+1, and return its target."""
    export = Export(spark, data_dir)
    archive_path = new_scratch_path(spark, "archive")
    target = create_scratch_table(spark, "bytes_hourly", METRICS)
    _write_day_partitions(LOCAL_BATCH_HOUR, export, archive_path)
    table_args = ["--users", export.user_table.path, "--target", target.path]
    cli.main(
        [
            "hourly-metrics",
            "--hour",
            LOCAL_BATCH_HOUR,
            "--archive",
            archive_path,
            *table_args,
        ],
        spark,
    )
    return target.read()


ONE_HOUR_TOTALS_SQL = sql.totals_sql(_metered_partition_sql(LOCAL_BATCH_HOUR), 3600)


def batch_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every archived hour, stopping and resuming after the first step, and return the hourly totals."""
    export = Export(spark, data_dir)
    settings = create_deployment(export)
    archive_path = export.path("usage_archive")
    for max_steps in (1, None):
        run_backfill(
            spark,
            settings,
            hours_per_step=240,
            max_steps=max_steps,
            archive_path=archive_path,
        )
    return settings.tables(spark).metrics_hourly.read()


HOURLY_TOTALS_SQL = sql.totals_sql(sql.METERED_ARCHIVE_SQL, 3600)


def hourly_metrics_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archive's hourly totals twice to a copy of the stored table, inserting only missing rows."""
    export = Export(spark, data_dir)
    table = create_scratch_table(spark, "bytes_hourly", METRICS)
    table.append(export.stored_hourly)
    totals = aggregate_hourly_totals(export.archive, export.users)
    for _ in range(2):
        append_missing(table, totals)
    return table.read()


APPENDED_TOTALS_SQL = f"""
SELECT * FROM {sql.STORED_HOURLY_SQL}
UNION ALL
SELECT * FROM ({HOURLY_TOTALS_SQL}) fresh ANTI JOIN {sql.STORED_HOURLY_SQL} kept
    ON fresh.timestamp = kept.timestamp AND fresh.type = kept.type AND fresh.id IS NOT DISTINCT FROM kept.id"""


def historical_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the historical archive, overwrite the `BATCH_HOUR` partition, and read back per-partition totals."""
    export = Export(spark, data_dir)
    historical_path = create_deployment(export).historical
    overwrite_hour_partitions(export.archive, historical_path)
    overwrite_hour_partitions(
        export.archive.where(in_hour_partition(parse_hour(BATCH_HOUR))), historical_path
    )
    return (
        read_archive(spark, historical_path)
        .groupBy(HOUR_PARTITION_SCHEMA.names)
        .agg(
            count("*").alias("messages"),
            count_distinct("id").alias("users"),
            F.sum("bytes").alias("bytes"),
        )
    )


HISTORICAL_PARTITIONS_SQL = """
SELECT year, month, day, hour, count(*) AS messages, count(DISTINCT id) AS users, sum(bytes)::BIGINT AS bytes
FROM usage_archive WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL GROUP BY ALL"""
