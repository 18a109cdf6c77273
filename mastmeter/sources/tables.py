"""The table interface that jobs read and write, and its Parquet implementation."""

import json
from abc import ABC, abstractmethod
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import itemgetter
from urllib.parse import unquote
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    raise_error,
    timestamp_seconds,
    unix_seconds,
)

from mastmeter.functions.clock import DAY, floor_to_window, utc_day
from mastmeter.schemas import TableSpec, require_columns
from mastmeter.sources import files

_DAY_PARTITION_COLUMN = "utc_day"

Span = tuple[int, int]


@dataclass(frozen=True)
class Period:
    """Sorted, disjoint [start, end) intervals in epoch seconds that can be pushed down to a scan."""

    spans: tuple[Span, ...]

    @classmethod
    def covering(cls, spans: Iterable[Span]) -> "Period":
        merged: list[Span] = []
        for start, end in sorted(spans):
            if merged and start <= merged[-1][1]:
                start, previous_end = merged.pop()
                end = max(end, previous_end)
            merged.append((start, end))
        return cls(tuple(merged))

    @classmethod
    def of(cls, df: DataFrame, time_column: str) -> "Period":
        """Return a period covering every row of `df`. The result is falsy if `df` is empty.

        Each day with data gets its own span, so an outlier timestamp doesn't stretch the period over decades.
        """
        epoch_seconds = coalesce(
            unix_seconds(time_column), raise_error(f"a row has no {time_column}")
        )
        by_day = df.select(epoch_seconds.alias("second")).groupBy(
            floor_to_window("second", DAY)
        )
        return cls.covering(
            (start, end)
            for _, start, end in by_day.agg(
                F.min("second"), F.max("second") + 1
            ).collect()
        )

    @classmethod
    def of_windows(cls, starts: Iterable[int], width: int) -> "Period":
        """Build a period from windows of `width` seconds with the given start times."""
        return cls.covering((start, start + width) for start in starts)

    def __bool__(self) -> bool:
        return bool(self.spans)

    def widened_to(self, width: int) -> "Period":
        """Expand each span outward to the boundaries of `width`-second windows."""
        return Period.covering(
            (start - start % width, end + -end % width) for start, end in self.spans
        )

    def overlaps(self, start: int, end: int) -> bool:
        candidate_index = bisect_right(self.spans, start, key=itemgetter(1))
        return (
            candidate_index < len(self.spans) and self.spans[candidate_index][0] < end
        )

    def cuts(self, num_parts: int) -> list[int]:
        """Return the epoch seconds that split the period into parts of equal duration, excluding gaps."""
        cumulative = list(accumulate(end - start for start, end in self.spans))
        offsets = (
            part * cumulative[-1] // num_parts
            for part in range(1, num_parts)
            if cumulative
        )
        return [
            self.spans[index := bisect_right(cumulative, offset)][1]
            - (cumulative[index] - offset)
            for offset in offsets
        ]

    def holds_second(self, column: str) -> Column:
        return self._holds(col(column), lit)

    def holds_instant(self, column: str) -> Column:
        return self._holds(col(column), lambda second: timestamp_seconds(lit(second)))

    def _holds(self, time: Column, to_literal: Callable[[int], Column]) -> Column:
        return _any_of(
            [
                (time >= to_literal(start)) & (time < to_literal(end))
                for start, end in self.spans
            ]
        )


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to keep the expression shallow."""
    midpoint = len(conditions) // 2
    if not midpoint:
        return conditions[0] if conditions else lit(False)
    return _any_of(conditions[:midpoint]) | _any_of(conditions[midpoint:])


class Table(ABC):
    """A stored table with a declared schema. A missing table reads as empty and is created by the first append."""

    spark: SparkSession
    name: str
    spec: TableSpec

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def read(self, period: Period | None = None) -> DataFrame:
        """Read the declared columns, optionally filtered to a period. Raises `SchemaMismatch` on an invalid schema."""

    @abstractmethod
    def append(self, df: DataFrame) -> None: ...

    @abstractmethod
    def overwrite_days(self, days: Period, df: DataFrame) -> None:
        """Overwrite the given UTC days with `df`, which may be derived from this table.

        The overwrite is atomic: after a failure, readers see either the old data or the new data.
        """

    @abstractmethod
    def ledger(self, label: str, spec: TableSpec) -> "Table":
        """Return a companion table in the same storage for tracking writes to this table."""

    def read_required(self) -> DataFrame:
        """Like `read`, but raise if the table is missing so that a job doesn't silently produce no output."""
        if not self.exists():
            raise LookupError(f"table {self.name} does not exist")
        return self.read()

    def create(self) -> bool:
        """Create the table if it does not exist, and return whether it was created."""
        is_missing = not self.exists()
        if is_missing:
            self._create_empty()
        return is_missing

    @abstractmethod
    def _create_empty(self) -> None: ...

    def _declared(self, df: DataFrame, period: Period | None = None) -> DataFrame:
        require_columns(df.schema, self.spec.schema, self.name)
        df = df.select(self.spec.schema.names)
        return (
            df
            if period is None
            else df.where(period.holds_instant(self.spec.time_column))
        )


@dataclass(frozen=True)
class ParquetTable(Table):
    """A directory of Parquet files, partitioned by UTC day if the table has a time column.

    Spark overwrites a partition with a delete followed by a rename, so a crash in between would lose data. New
    partitions are therefore written in full under _staged and committed with a marker file. From then on, `read` uses
    the staged data until the overwrite completes.
    """

    spark: SparkSession
    path: str
    spec: TableSpec

    @property
    def name(self) -> str:
        return self.path

    def exists(self) -> bool:
        return bool(self._entries(self.path) or self._unsettled())

    def read(self, period: Period | None = None) -> DataFrame:
        entries = {name: self.path for name in self._entries(self.path)}
        if pending_overwrite := self._unsettled():
            staging_dir, days = pending_overwrite
            entries = {
                name: self.path
                for name in entries
                if not _partition_overlaps_period(name, days)
            }
            entries |= {name: staging_dir for name in self._entries(staging_dir)}
        if not entries:
            return files.create_empty_df(self.spark, self.spec.schema)
        paths = [self.path]
        if (period is not None or pending_overwrite) and _are_day_partitions(entries):
            # Read one partition even if all are pruned, so that the schema is still validated.
            partitions = [
                name
                for name in entries
                if period is None or _partition_overlaps_period(name, period)
            ] or [max(entries)]
            paths = [f"{entries[name]}/{name}" for name in partitions]
        return self._declared(
            self.spark.read.option("recursiveFileLookup", True).parquet(*paths), period
        )

    def append(self, df: DataFrame) -> None:
        if self.spec.time_column:
            self._settle()
            dated_df = self._with_day(df)
            partition_cols = [_DAY_PARTITION_COLUMN]
            writer = files.create_partitioned_writer(
                (
                    files.rebalance_for_write(dated_df, partition_cols)
                    if self.spec.gather
                    else dated_df
                ),
                partition_cols,
            )
        else:
            writer = self._declared(df).write
        writer.mode("append").parquet(self.path)

    def overwrite_days(self, days: Period, df: DataFrame) -> None:
        self._settle()
        if not _are_day_partitions(self._entries(self.path)):
            raise ValueError(
                f"{self.path} holds files outside day folders, whose rows can't be replaced"
            )
        staging_dir = f"{self.path}/_staged/{uuid4().hex}"
        files.create_partitioned_writer(
            files.rebalance_for_write(self._with_day(df), [_DAY_PARTITION_COLUMN]),
            [_DAY_PARTITION_COLUMN],
        ).parquet(staging_dir)
        files.write_text(self.spark, f"{staging_dir}/_DAYS", json.dumps(days.spans))
        self._settle()
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, staging_dir)
        fs.delete(
            files.resolve_hadoop_path(self.spark, f"{staging_dir}/_DAYS")[1], False
        )
        fs.delete(hadoop_path, True)

    def _unsettled(self) -> tuple[str, Period] | None:
        """Return the staging directory and days of a pending overwrite, or None if there is none."""
        for name in (
            files.list_directory(self.spark, f"{self.path}/_staged")
            if self.spec.time_column
            else ()
        ):
            staging_dir = f"{self.path}/_staged/{name}"
            if files.exists(self.spark, f"{staging_dir}/_DAYS") and not files.exists(
                self.spark, f"{staging_dir}/_SETTLED"
            ):
                return staging_dir, Period.covering(
                    json.loads(files.read_text(self.spark, f"{staging_dir}/_DAYS"))
                )
        return None

    def _settle(self) -> None:
        """Apply any pending overwrite. Every write calls this first, in case the previous one was interrupted."""
        if not (pending_overwrite := self._unsettled()):
            return
        staging_dir, days = pending_overwrite
        staged_partitions = self._entries(staging_dir)
        staged_df = (
            self.spark.read.schema(self.spec.schema)
            .option("recursiveFileLookup", True)
            .parquet(staging_dir)
        )
        files.overwrite_folders(
            self._with_day(staged_df), self.path, [_DAY_PARTITION_COLUMN], gather=False
        )
        for name in self._entries(self.path):
            if name not in staged_partitions and _partition_overlaps_period(name, days):
                files.create_empty_df(self.spark, self.spec.schema).write.mode(
                    "overwrite"
                ).parquet(f"{self.path}/{name}")
        files.touch(self.spark, f"{staging_dir}/_SETTLED")

    def ledger(self, label: str, spec: TableSpec) -> "ParquetTable":
        # Parquet readers skip directories whose names start with an underscore.
        return ParquetTable(self.spark, f"{self.path}/_ledgers/{label}", spec)

    def _create_empty(self) -> None:
        # An empty file stores the schema. It goes in a day partition if the table is partitioned.
        output_dir = (
            f"{self.path}/{_DAY_PARTITION_COLUMN}=1970-01-01"
            if self.spec.time_column
            else self.path
        )
        files.create_empty_df(self.spark, self.spec.schema).write.mode(
            "append"
        ).parquet(output_dir)

    def _entries(self, directory: str) -> list[str]:
        return [
            name
            for name in files.list_directory(self.spark, directory)
            if not name.startswith(("_", "."))
        ]

    def _with_day(self, df: DataFrame) -> DataFrame:
        return self._declared(df).withColumn(
            _DAY_PARTITION_COLUMN, utc_day(unix_seconds(self.spec.time_column))
        )


def _are_day_partitions(entries: Iterable[str]) -> bool:
    return all(name.startswith(f"{_DAY_PARTITION_COLUMN}=") for name in entries)


def _partition_overlaps_period(partition_name: str, period: Period) -> bool:
    """Return whether a day partition overlaps the period. Uses NumPy dates because Python's stop at year 9999."""
    start = (
        int(
            np.datetime64(
                unquote(partition_name.removeprefix(f"{_DAY_PARTITION_COLUMN}=")), "D"
            ).astype(np.int64)
        )
        * DAY
    )
    return period.overlaps(start, start + DAY)
