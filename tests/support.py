"""Helpers for building small inputs and comparing results. All test users, addresses and messages are synthetic."""

import json
import os
import time
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mastmeter.schemas import (
    ARCHIVE_SCHEMA,
    METRICS,
    RECORD_SCHEMA,
    USER_EDIT_SCHEMA,
    USERS,
)
from mastmeter.sources.topic import RecordedTopic

TABLE_SCHEMAS = {
    "usage_topic": RECORD_SCHEMA,
    "usage_archive": ARCHIVE_SCHEMA,
    "user_metadata": USERS.schema,
    "user_signups": USERS.schema,
    "user_edits": USER_EDIT_SCHEMA,
    "stored_bytes_5m": METRICS.schema,
    "stored_bytes_hourly": METRICS.schema,
}

# 2021-02-20T21:00:00Z
T = 1613854800


def utc_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_user(id="ann", quota=100, email="ann@example.com", name="Ann") -> tuple:
    return (id, name, email, quota)


def make_message(
    timestamp=T, bytes=1, id="ann", app="chat", antenna_id="north"
) -> dict:
    return {
        "timestamp": timestamp,
        "app": app,
        "id": id,
        "antenna_id": antenna_id,
        "bytes": bytes,
    }


def make_archive_row(
    timestamp=T, bytes=1, id="ann", app="chat", antenna_id="north", filed=None
) -> tuple:
    """Build an archive row, deriving its hour partition from `filed` if given, otherwise from `timestamp`."""
    filed = timestamp if filed is None else filed
    partition_values = (
        (None,) * 4 if filed is None else utc_datetime(filed).timetuple()[:4]
    )
    return (timestamp, app, id, antenna_id, bytes, *partition_values)


def make_arrow_table(schema: StructType, values) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in values],
        to_arrow_schema(schema),
    )


def make_df(spark, schema: StructType | str, values) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, values), schema)


def make_records_df(spark, arrivals) -> DataFrame:
    """Build topic records with consecutive offsets from (arrival time in epoch seconds, message) pairs."""
    records = [
        (offset, 0, utc_datetime(seconds), json.dumps(message).encode())
        for offset, (seconds, message) in enumerate(arrivals)
    ]
    return make_df(spark, RECORD_SCHEMA, records)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to epoch seconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def column_to_list(column: pa.ChunkedArray) -> list:
        if not pa.types.is_timestamp(column.type):
            return column.to_pylist()
        return [
            micros and micros / 1e6 for micros in column.cast(pa.int64()).to_pylist()
        ]

    return list(zip(*map(column_to_list, table.columns), strict=True))


def assert_rows(df: DataFrame, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(rows(df))
    expected_counts = Counter(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:5]}, missing {list(expected_counts - actual_counts)[:5]}"


def write_export(folder: Path, **tables) -> str:
    """Write the given rows as a Parquet export and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def query_duckdb(export_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB SQL query against the tables in an export."""
    with duckdb.connect() as connection:
        for table_path in Path(export_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(sql))


def get_parquet_mtimes(folder: str) -> dict[str, int]:
    """Map the relative path of each Parquet file under `folder` to its modification time in nanoseconds."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*.parquet")
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's write and its commit."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


class FakeTopic:
    """A file-backed topic that tests can publish messages or raw payloads to."""

    def __init__(self, folder: Path):
        folder.mkdir()
        self.topic = RecordedTopic(str(folder))
        self._folder = folder
        self._files = 0
        self._offset = 0
        self._delivered_at = 0.0

    def deliver(self, *values: dict | bytes | None) -> None:
        """Publish values with consecutive offsets from 0 and arrival times one second apart from `T`."""
        encoded = [
            json.dumps(value).encode() if isinstance(value, dict) else value
            for value in values
        ]
        self.deliver_records(
            *(
                (offset, 0, utc_datetime(T + offset), payload)
                for offset, payload in enumerate(encoded, self._offset)
            )
        )
        self._offset += len(values)

    def deliver_records(
        self, *records: tuple, schema: StructType = RECORD_SCHEMA
    ) -> None:
        self._files += 1
        temp_path = self._folder / f".{self._files}"
        pq.write_table(make_arrow_table(schema, records), temp_path)
        # Streams read files in mtime order. Space the mtimes apart, as their resolution is limited to milliseconds.
        self._delivered_at = max(time.time(), self._delivered_at + 0.002)
        os.utime(temp_path, (self._delivered_at, self._delivered_at))
        temp_path.rename(self._folder / f"{self._files}.parquet")
