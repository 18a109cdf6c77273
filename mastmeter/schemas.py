"""Schemas of the records, messages and tables that the jobs exchange."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def require_columns(actual: StructType, expected: StructType, table: str) -> None:
    """Raise `SchemaMismatch` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {types.get(field.name, 'missing')}"
        for field in expected
        if types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"table {table}: " + "; ".join(mismatches))


@dataclass(frozen=True)
class TableSpec:
    """A table definition, independent of the storage backend.

    `key` lists the columns that identify a row for idempotent writes. `time_column` is the timestamp that the table
    is partitioned by, so a write only needs to scan existing rows in its own time range. `gather` makes a write
    shuffle each day's rows into a few files, which is not useful for a table that receives every record of a stream.
    """

    schema: StructType
    key: tuple[str, ...] = ()
    time_column: str | None = None
    gather: bool = True


# A broker record. Its value is one usage message as UTF-8 JSON.
RECORD_SCHEMA = columns(
    record_offset=LONG, partition_id=LONG, arrived_at=TIMESTAMP, value=BINARY
)
RECORD_KEY = ("partition_id", "record_offset")

# A usage message. `timestamp` is in epoch seconds and `id` is the user id.
MESSAGE_SCHEMA = columns(
    timestamp=LONG, app=STRING, id=STRING, antenna_id=STRING, bytes=LONG
)

HOUR_PARTITION_SCHEMA = columns(year=INT, month=INT, day=INT, hour=INT)
ARCHIVE_SCHEMA = StructType(MESSAGE_SCHEMA.fields + HOUR_PARTITION_SCHEMA.fields)

# The three metric types, each mapped to the message field stored in the metric table's `id` column.
APP_TOTAL = "app_total_bytes"
ANTENNA_TOTAL = "antenna_total_bytes"
USER_TOTAL = "user_total_bytes"
METRIC_FIELDS = {APP_TOTAL: "app", ANTENNA_TOTAL: "antenna_id", USER_TOTAL: "id"}

USERS = TableSpec(
    columns(id=STRING, name=STRING, email=STRING, quota=LONG), key=("id",)
)
USER_EDIT_SCHEMA = StructType(
    columns(edit_id=LONG, edited_at=TIMESTAMP, op=STRING).fields + USERS.schema.fields
)

METRICS = TableSpec(
    columns(timestamp=TIMESTAMP, id=STRING, value=LONG, type=STRING),
    key=("timestamp", "id", "type"),
    time_column="timestamp",
)
QUOTA_BREACHES = TableSpec(
    columns(email=STRING, usage=LONG, quota=LONG, timestamp=TIMESTAMP),
    key=("email", "quota", "timestamp"),
    time_column="timestamp",
)

# Whenever a backfill completes an hour, it appends the next `revision` with a checksum of its input `files`.
FINISHED_HOURS = TableSpec(
    columns(hour=TIMESTAMP, revision=LONG, files=LONG), key=("hour", "revision")
)
