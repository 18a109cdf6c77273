"""Record-level streams for quarantine and enrichment.

Each reloads the user table for every micro-batch, so changes are picked up without a restart.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructType

from mastmeter.operators.decode import decode, hot_senders, is_json_object
from mastmeter.operators.joins import lookup
from mastmeter.operators.merge import append_missing
from mastmeter.operators.metering import enrich_with_users, count_user_rows
from mastmeter.schemas import BINARY, TIMESTAMP, LONG, STRING, TableSpec, columns
from mastmeter.session import run_concurrently
from mastmeter.sources.scratch import Steps
from mastmeter.sources.tables import Period, Table
from mastmeter.streaming.runner import StreamRunConfig

RECORD_POSITION = columns(partition_id=LONG, record_offset=LONG, arrived_at=TIMESTAMP)


def _record_table_spec(gather: bool = True, **column_types: DataType) -> TableSpec:
    schema = StructType(RECORD_POSITION.fields + columns(**column_types).fields)
    return TableSpec(
        schema,
        key=tuple(RECORD_POSITION.names),
        time_column="arrived_at",
        gather=gather,
    )


QUARANTINE = _record_table_spec(reason=STRING, value=BINARY)
ACCEPTED = _record_table_spec(
    timestamp=LONG, app=STRING, id=STRING, antenna_id=STRING, bytes=LONG, gather=False
)
LATE_MESSAGES = _record_table_spec(
    id=STRING, bytes=LONG, window_start=TIMESTAMP, watermark=TIMESTAMP
)
ENRICHED = _record_table_spec(
    id=STRING, bytes=LONG, name=STRING, email=STRING, quota=LONG, gather=False
)


def _rejection_reason() -> Column:
    value = col("value")
    return (
        when(value.isNull() | (octet_length(value) == 0), "empty")
        .when(
            ~col("readable"),
            when(is_json_object(value), "bad_type").otherwise("not_object"),
        )
        .when(col("timestamp").isNull(), "no_timestamp")
        .when(col("id").isNull(), "no_user")
        .when(col("copies").isNull(), "unknown_user")
        .when(col("bytes").isNull(), "no_bytes")
        .when(col("bytes") < 0, "negative_bytes")
    )


def validate_records(records: DataFrame, users: DataFrame) -> DataFrame:
    """Decode the records and add a `reason` column with the first failed validation rule, or null if valid."""
    joined_df = lookup(
        decode(records),
        count_user_rows(users),
        "id",
        "left",
        find_hot=partial(hot_senders, records),
    )
    return joined_df.withColumn("reason", _rejection_reason()).drop(
        "readable", "copies"
    )


def start_quarantine(
    records: DataFrame,
    users: Table,
    quarantine: Table,
    accepted: Table,
    run: StreamRunConfig,
) -> StreamingQuery:
    """Route each record to exactly one table: `quarantine` (reason and raw value) or `accepted` (typed columns)."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        # A replay must not revalidate records already in either table, as the user table may have changed since.
        period = Period.of(batch_df, "arrived_at")
        processed_keys = (
            quarantine.read(period)
            .select(RECORD_POSITION.names)
            .union(accepted.read(period).select(RECORD_POSITION.names))
        )
        unprocessed_df = batch_df.join(
            processed_keys, RECORD_POSITION.names, "left_anti"
        )
        is_rejected = col("reason").isNotNull()
        validated_df = validate_records(
            unprocessed_df, users.read_required()
        ).withColumn("value", when(is_rejected, col("value")))
        with Steps(batch_df.sparkSession, "verdicts") as steps:
            staged_df = steps.save(validated_df)
            run_concurrently(
                batch_df.sparkSession,
                lambda: quarantine.append(staged_df.where(is_rejected)),
                lambda: accepted.append(staged_df.where(~is_rejected)),
            )

    return run.each_batch(records, write_batch)


def start_enrichment(
    records: DataFrame, users: Table, table: Table, run: StreamRunConfig
) -> StreamingQuery:
    """Join each message to its sender's current rows in the user table and append the result to an `ENRICHED` table."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        messages = decode(batch_df).select(*RECORD_POSITION.names, "id", "bytes")
        append_missing(
            table,
            enrich_with_users(
                messages, users.read_required(), partial(hot_senders, batch_df)
            ),
        )

    return run.each_batch(records, write_batch)
