"""Maintain a user table from a change data capture (CDC) log of edits."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mastmeter.operators.joins import lookup
from mastmeter.operators.merge import append_missing
from mastmeter.operators.metering import drop_null_ids
from mastmeter.operators.users import is_delete_edit, get_latest_edits
from mastmeter.schemas import USER_EDIT_SCHEMA, USERS, TableSpec
from mastmeter.session import run_concurrently
from mastmeter.sources.files import create_empty_df
from mastmeter.sources.tables import ParquetTable
from mastmeter.sources.versions import VersionedOutput

REJECTED_EDITS = TableSpec(USER_EDIT_SCHEMA, key=("edit_id",))


@dataclass(frozen=True)
class UserCdcTable:
    """A persisted user table that merges CDC edits idempotently, regardless of batching or order.

    Each edited row is stored with the edit that produced it, and deleted users are kept as tombstones. This prevents
    an older, late-arriving edit from overwriting or restoring a user.
    """

    spark: SparkSession
    root: str

    @property
    def _versions(self) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.root}/users")

    @property
    def rejected(self) -> ParquetTable:
        """The table of edits rejected for having a null user ID."""
        return ParquetTable(self.spark, f"{self.root}/rejected_edits", REJECTED_EDITS)

    def start_from(self, users: DataFrame) -> None:
        """Load the initial user snapshot, from before any edits. Later calls add only IDs the table has never seen."""
        if self._versions.current() is None:
            self._versions.publish(
                create_empty_df(self.spark, USER_EDIT_SCHEMA).unionByName(
                    users, allowMissingColumns=True
                )
            )
            return
        new_users = lookup(
            drop_null_ids(users),
            self._stored().select("id").distinct(),
            "id",
            "left_anti",
        )
        if not new_users.isEmpty():
            self._versions.publish(
                self._stored().unionByName(new_users, allowMissingColumns=True)
            )

    def merge(self, edits: DataFrame) -> None:
        stored_users = self._stored()
        is_unedited = col("edit_id").isNull()
        unedited_users = lookup(
            stored_users.where(is_unedited),
            edits.select("id").distinct(),
            "id",
            "left_anti",
        )
        merged_users = unedited_users.unionByName(
            get_latest_edits(stored_users.where(~is_unedited).unionByName(edits))
        )
        run_concurrently(
            self.spark,
            lambda: self._versions.publish(merged_users),
            lambda: append_missing(self.rejected, edits.where(col("id").isNull())),
        )

    def read(self) -> DataFrame:
        """Return the non-deleted users with their latest `edit_id`, which is null for users that were never edited."""
        return (
            self._stored()
            .where(col("op").isNull() | ~is_delete_edit())
            .select(*USERS.schema.names, "edit_id")
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(USER_EDIT_SCHEMA).parquet(
            self._versions.require_current()
        )


def split_edit_log(edits: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the log into at most `num_batches` consecutive `edit_id` ranges."""
    min_id, max_id = edits.agg(F.min("edit_id"), F.max("edit_id")).first()
    if min_id is None:
        return []
    range_size = (max_id - min_id) // num_batches + 1
    starts = range(min_id, max_id + 1, range_size)
    return [
        edits.where(col("edit_id").between(start, min(start + range_size - 1, max_id)))
        for start in starts
    ]
