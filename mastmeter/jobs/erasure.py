"""Erase the stored personal data of closed accounts."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from mastmeter.functions.numbers import sum_or_zero
from mastmeter.operators.joins import fits_broadcast, lookup
from mastmeter.operators.users import get_closed_accounts
from mastmeter.schemas import METRICS, USER_TOTAL, USERS
from mastmeter.session import run_concurrently
from mastmeter.sources.archive import (
    align_with_archive_partitions,
    repartition_by_hour,
    read_archive,
    write_arranged,
)
from mastmeter.sources.scratch import cached, store
from mastmeter.sources.tables import ParquetTable
from mastmeter.sources.versions import VersionedOutput


class IncompleteErasureError(RuntimeError):
    """Raised when the written tables still contain rows for a closed account."""


@dataclass(frozen=True)
class PersonalData:
    archive: DataFrame
    users: DataFrame
    hourly_metrics: DataFrame


def _metric_user_id() -> Column:
    """Return a metric row's user id, or null for app and antenna metrics, even if their id looks like a user's."""
    return when(col("type") == USER_TOTAL, col("id"))


def read_erased(spark: SparkSession, folder: str) -> PersonalData:
    """Read the three tables from a version written by `erase_closed_accounts`."""
    return PersonalData(
        read_archive(spark, f"{folder}/archive"),
        ParquetTable(spark, f"{folder}/users", USERS).read(),
        ParquetTable(spark, f"{folder}/hourly_metrics", METRICS).read(),
    )


def erase_closed_accounts(
    data: PersonalData, edits: DataFrame, output: VersionedOutput
) -> DataFrame:
    """Publish the three tables with closed accounts erased, plus a receipt per account, and return the receipts.

    The version is published only after verifying that the written tables contain no rows for those accounts.
    """
    spark = output.spark
    with cached(
        get_closed_accounts(edits)
    ) as closed_accounts, output.publishing() as version_dir:

        def drop_closed_accounts(df: DataFrame, user_id: Column) -> DataFrame:
            closed_ids = closed_accounts.select(col("id").alias("owner"))
            return lookup(
                df.withColumn("owner", user_id), closed_ids, "owner", "left_anti"
            ).drop("owner")

        # A broadcast anti join preserves the archive's partitioning. Repartition only if the join needs a shuffle.
        messages = drop_closed_accounts(data.archive, col("id"))
        messages = (
            align_with_archive_partitions(messages, data.archive)
            if fits_broadcast(closed_accounts.select("id"))
            else repartition_by_hour(messages)
        )
        users = ParquetTable(spark, f"{version_dir}/users", USERS)
        metrics = ParquetTable(spark, f"{version_dir}/hourly_metrics", METRICS)
        receipts, *_ = run_concurrently(
            spark,
            lambda: store(
                _count_rows_per_account(data, closed_accounts),
                f"{version_dir}/receipts",
            ),
            lambda: write_arranged(messages, f"{version_dir}/archive"),
            lambda: users.append(drop_closed_accounts(data.users, col("id"))),
            lambda: metrics.append(
                drop_closed_accounts(data.hourly_metrics, _metric_user_id())
            ),
        )
        remaining = _count_rows_per_account(
            read_erased(spark, version_dir), closed_accounts
        ).where("archive_rows + user_rows + metric_rows > 0")
        if not remaining.isEmpty():
            raise IncompleteErasureError(
                f"{version_dir} still holds rows of closed accounts and was not published"
            )
    return receipts


def _count_rows_per_account(data: PersonalData, accounts: DataFrame) -> DataFrame:
    """Count each account's rows in each of the three tables."""
    user_ids_by_table = {
        "archive_rows": data.archive.select("id"),
        "user_rows": data.users.select("id"),
        "metric_rows": data.hourly_metrics.select(_metric_user_id().alias("id")),
    }
    counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (
            ids.groupBy("id").agg(count("*").alias(name))
            for name, ids in user_ids_by_table.items()
        ),
    )
    totals = (sum_or_zero(name).alias(name) for name in user_ids_by_table)
    return accounts.join(counts, "id", "left").groupBy("id", "closed_at").agg(*totals)
