"""Provisioning: create the tables of a deployment and load new users."""

import logging

from pyspark.sql import DataFrame, SparkSession

from mastmeter.config import Settings
from mastmeter.operators.merge import append_missing
from mastmeter.operators.users import deduplicate_users
from mastmeter.session import run_concurrently
from mastmeter.sources.tables import Table

log = logging.getLogger(__name__)


def add_new_users(users: Table, signups: DataFrame) -> None:
    """Append one row for each sign-up ID that is not already in the table.

    A duplicated user is metered twice, so neither duplicate sign-ups nor reruns may insert a second row.
    """
    append_missing(users, deduplicate_users(signups))


def provision(
    spark: SparkSession, settings: Settings, signups: DataFrame | None = None
) -> None:
    """Create the user table and the three result tables if they don't exist, then add the new users."""
    tables = settings.tables(spark)
    required_tables = [
        tables.users,
        tables.metrics_5m,
        tables.metrics_hourly,
        tables.quota_breaches,
    ]
    for table, created in zip(
        required_tables,
        run_concurrently(spark, *(table.create for table in required_tables)),
        strict=True,
    ):
        log.info(
            "table %s %s", table.name, "created" if created else "is there already"
        )
    if signups is not None:
        add_new_users(tables.users, signups)
