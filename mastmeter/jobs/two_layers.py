"""Run the Lambda architecture pipeline end to end."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from mastmeter.config import Settings
from mastmeter.jobs.backfill import run_backfill
from mastmeter.jobs.provision import provision
from mastmeter.streaming.speed_layer import run_speed_layer


def run_lambda_pipeline(
    spark: SparkSession,
    settings: Settings,
    signups: DataFrame | None = None,
    end: datetime | None = None,
) -> None:
    """Provision the tables, stream the topic's available records into the archive, then run the batch layer on it.

    The batch layer processes the hours that have received new messages since the last run, up to `end` (exclusive).
    """
    provision(spark, settings, signups)
    run_speed_layer(spark, replace(settings, trigger_seconds=None))
    run_backfill(spark, settings, end=end)
