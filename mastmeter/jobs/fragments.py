"""Add the totals of hourly archive partitions to a metric table, counting each partition's bytes exactly once.

A partition can contain messages from other hours, so several partitions can contribute partial totals to one key. The
table has no row lineage and treats identical rows as replays, so a separate journal tracks each contribution.
"""

from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    least,
    lit,
    timestamp_seconds,
    when,
)

from mastmeter.functions.clock import HOUR, epoch_seconds
from mastmeter.operators.merge import append_missing, upsert_by_key
from mastmeter.schemas import (
    BOOLEAN,
    TIMESTAMP,
    LONG,
    METRICS,
    STRING,
    TableSpec,
    columns,
)
from mastmeter.sources.scratch import cached
from mastmeter.sources.tables import Period, Table

# Each entry records the delta (`added`) that a partition (`folder`) contributed to a total in one `attempt`.
# Applying it appends a row with `value`, or overwrites all rows for the key if `replaces` is set.
_JOURNAL_SPEC = TableSpec(
    columns(
        folder=TIMESTAMP,
        attempt=LONG,
        timestamp=TIMESTAMP,
        id=STRING,
        type=STRING,
        added=LONG,
        value=LONG,
        replaces=BOOLEAN,
    ),
    time_column="folder",
    gather=False,
)

# An attempt is recorded once its journal entries are written, and again once they are all applied to the table.
_ATTEMPTS_SPEC = TableSpec(columns(folder=LONG, attempt=LONG, is_applied=BOOLEAN))


@dataclass(frozen=True)
class IncrementalMetricWriter:
    """Idempotent writer that loads a metric table one archive partition at a time, in any order."""

    target: Table

    @property
    def _journal(self) -> Table:
        return self.target.ledger("fragments", _JOURNAL_SPEC)

    @property
    def _attempts(self) -> Table:
        return self.target.ledger("attempts", _ATTEMPTS_SPEC)

    def add(self, hour: datetime, totals: DataFrame) -> None:
        """Record `totals` as the contribution of this hour's partition. A rerun applies only the delta.

        A new partial total is appended as its own row. If it equals a stored value or corrects an earlier contribution,
        the rows for that key are replaced by their sum.
        """
        partition_ts = epoch_seconds(hour) // HOUR * HOUR
        prior_attempt_ids = self._finish_attempts(partition_ts)
        attempt_id = uuid4().int >> 65
        lineage_cols = {
            "folder": timestamp_seconds(lit(partition_ts)),
            "attempt": lit(attempt_id).cast(LONG),
        }
        if self.target.exists():
            with cached(totals):
                stored_metrics = self.target.read(Period.of(totals, "timestamp"))
                self._journal.append(
                    _build_journal_entries(
                        totals,
                        self._entries(partition_ts, prior_attempt_ids),
                        stored_metrics,
                    ).withColumns(lineage_cols)
                )
        else:
            self._journal.append(
                totals.withColumns(
                    {"added": col("value"), "replaces": lit(False), **lineage_cols}
                )
            )
        self._list(partition_ts, attempt_id, is_applied=False)
        self._apply(partition_ts, attempt_id)

    def _finish_attempts(self, partition_ts: int) -> list[int]:
        """Reapply any attempts interrupted by a crash, and return all attempt IDs for the given partition."""
        if not self._attempts.exists():
            return []
        statuses = (
            self._attempts.read()
            .groupBy("folder", "attempt")
            .agg(F.max("is_applied").alias("is_applied"))
        )
        attempts = statuses.where(
            (col("folder") == partition_ts) | ~col("is_applied")
        ).collect()
        for row in attempts:
            if not row.is_applied:
                self._apply(row.folder, row.attempt)
        return [row.attempt for row in attempts if row.folder == partition_ts]

    def _entries(self, partition_ts: int, attempt_ids: list[int]) -> DataFrame:
        return self._journal.read(Period(((partition_ts, partition_ts + 1),))).where(
            col("attempt").isin(attempt_ids)
        )

    def _apply(self, partition_ts: int, attempt_id: int) -> None:
        entries = self._entries(partition_ts, [attempt_id])
        target_existed = self.target.exists()
        append_missing(self.target, entries.where("NOT replaces"), METRICS.schema.names)
        if target_existed:
            upsert_by_key(self.target, entries.where("replaces"))
        self._list(partition_ts, attempt_id, is_applied=True)

    def _list(self, partition_ts: int, attempt_id: int, is_applied: bool) -> None:
        values = (
            lit(partition_ts).cast(LONG),
            lit(attempt_id).cast(LONG),
            lit(is_applied),
        )
        self._attempts.append(
            self.target.spark.range(1, numPartitions=1)
            .select(*values)
            .toDF(*_ATTEMPTS_SPEC.schema.names)
        )


def _build_journal_entries(
    totals: DataFrame, prior_entries: DataFrame, stored_metrics: DataFrame
) -> DataFrame:
    """Build journal entries against `stored_metrics` for the `totals` that differ from the partition's `prior_entries`."""

    def tag_side(df: DataFrame, value_col: str, side: str) -> DataFrame:
        return df.select(
            *METRICS.key, col(value_col).alias("amount"), lit(side).alias("side")
        )

    def weighted_sum(count_col: str) -> Column:
        return F.sum(when(col(count_col) > 0, col("amount") * col(count_col)))

    def null_safe_add(left: Column, right: Column) -> Column:
        return coalesce(left + right, left, right)

    combined = (
        tag_side(totals, "value", "new")
        .union(tag_side(prior_entries, "added", "old"))
        .union(tag_side(stored_metrics, "value", "held"))
    )
    # Exact duplicates among the stored rows are replays, so count them once.
    amount_counts = combined.groupBy(*METRICS.key, "amount").agg(
        count_if(col("side") == "new").alias("new"),
        count_if(col("side") == "old").alias("old"),
        least(count_if(col("side") == "held"), lit(1)).alias("held"),
    )
    has_prior_entry = F.max("old") > 0
    delta = null_safe_add(weighted_sum("new"), -weighted_sum("old"))
    should_replace = has_prior_entry | (F.max(col("new") * col("held")) > 0)
    has_changed = (F.max("new") > 0) & ~(
        has_prior_entry & weighted_sum("new").eqNullSafe(weighted_sum("old"))
    )
    entries = amount_counts.groupBy(*METRICS.key).agg(
        delta.alias("added"),
        when(should_replace, null_safe_add(weighted_sum("held"), delta))
        .otherwise(delta)
        .alias("value"),
        should_replace.alias("replaces"),
        has_changed.alias("has_changed"),
    )
    return entries.where("has_changed")
