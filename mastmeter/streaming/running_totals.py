"""Running totals persisted in a table, so a stream needs no state store and never drops late messages."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from mastmeter.functions.clock import DAY
from mastmeter.operators.merge import find_missing_rows
from mastmeter.sources.scratch import cached
from mastmeter.sources.tables import Period, Table

BATCHES_PER_COMPACTION = 32


@dataclass(frozen=True)
class RunningTotals:
    """Merge-on-read totals: each micro-batch appends per-key increments tagged with its `batch_id`.

    `merges` maps each value column to its aggregate function. The days that a micro-batch touches are periodically
    compacted to one row per key, so writes stay incremental and reads stay fast. The table is tied to its stream's
    checkpoint: a stream with a new checkpoint needs a new table.
    """

    table: Table
    merges: Mapping[str, Callable[[str], Column]]

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's increments, one row per key. A replay or retry appends only the missing rows."""
        time_column = self.table.spec.time_column
        key_columns = self.table.spec.key
        with cached(
            increments.withColumn("batch_id", lit(batch_id).cast("long"))
        ) as batch_df:
            if not (period := Period.of(batch_df, time_column)):
                return
            if batch_id and batch_id % BATCHES_PER_COMPACTION == 0:
                self._compact(period.widened_to(DAY), batch_id)
            self.table.append(
                find_missing_rows(
                    batch_df,
                    self.table.read(period).where(col("batch_id") == batch_id),
                    key_columns,
                )
            )

    def read(self) -> DataFrame:
        return self.merged(self.table.read()).drop("batch_id")

    def merged(self, rows: DataFrame) -> DataFrame:
        agg_funcs = {**self.merges, "batch_id": F.max}
        return rows.groupBy(*self.table.spec.key).agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )

    def _compact(self, days: Period, batch_id: int) -> None:
        """Compact earlier batches to one row per key. Only the latest can be replayed, so its rows stay separate."""
        stored_df = self.table.read(days)
        is_committed = col("batch_id") < batch_id
        self.table.overwrite_days(
            days,
            self.merged(stored_df.where(is_committed)).unionByName(
                stored_df.where(~is_committed)
            ),
        )
