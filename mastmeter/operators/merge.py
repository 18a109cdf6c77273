"""Idempotent table writes. Key comparisons are null-safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from mastmeter.functions.clock import DAY
from mastmeter.operators.joins import lookup
from mastmeter.sources.scratch import cached
from mastmeter.sources.tables import Period, Table

Key = Sequence[str | Column]

KEY_COLUMN = "_key"

# The hash comes first because it sorts much faster than strings or structs.
_HASHED_KEY_COLUMNS = ["_hash", KEY_COLUMN]


def with_key(df: DataFrame, key: Key) -> DataFrame:
    """Add the key as a single struct column, `KEY_COLUMN`. Struct equality is field-wise and null-safe."""
    return df.withColumn(KEY_COLUMN, struct(*key))


def _with_hashed_key(df: DataFrame, key: Key) -> DataFrame:
    return with_key(df, key).withColumn("_hash", xxhash64(KEY_COLUMN))


def find_missing_rows(df: DataFrame, existing_df: DataFrame, key: Key) -> DataFrame:
    """Return the rows of `df` whose key is not in `existing_df`. Each side is shuffled at most once."""
    existing_keys = (
        _with_hashed_key(existing_df, key).select(_HASHED_KEY_COLUMNS).distinct()
    )
    return (
        _with_hashed_key(df, key)
        .join(existing_keys, _HASHED_KEY_COLUMNS, "left_anti")
        .select(df.columns)
    )


def upsert_rows(df: DataFrame, existing_df: DataFrame, key: Key) -> DataFrame:
    """Return the result of upserting `df` into `existing_df`, using a single shuffle.

    `action` is `updated` for rows that replace existing ones, `inserted` for new keys and `kept` for untouched rows.
    """
    is_incoming = col("_is_fresh")
    key_window = Window.partitionBy(_HASHED_KEY_COLUMNS)
    combined_df = df.withColumn("_is_fresh", lit(True)).union(
        existing_df.select(*df.columns, lit(False))
    )
    action = (
        when(F.min(is_incoming).over(key_window), "inserted")
        .when(is_incoming, "updated")
        .when(~F.max(is_incoming).over(key_window), "kept")
    )
    return (
        _with_hashed_key(combined_df, key)
        .select(*df.columns, action.alias("action"))
        .where(col("action").isNotNull())
    )


def append_missing(table: Table, df: DataFrame, key: Key | None = None) -> None:
    """Append rows whose key is not yet in the table. Reruns add nothing, and retries complete a partial write.

    If the table has a time column, only the time range of `df` is read, so the cost doesn't grow with the table.
    """
    key = key or table.spec.key
    if not table.exists():
        table.append(df)
    elif not table.spec.time_column:
        table.append(find_missing_rows(df, table.read(), key))
    else:
        with cached(df):
            if period := Period.of(df, table.spec.time_column):
                table.append(find_missing_rows(df, table.read(period), key))


def upsert_by_key(table: Table, df: DataFrame) -> None:
    """Upsert `df`, replacing all existing rows with the same key. Rows sharing a key must fall on the same day.

    Only the affected days are rewritten. If the table has an `action` column, it is populated as in `upsert_rows`.
    """
    incoming_df = df.select(
        [name for name in table.spec.schema.names if name != "action"]
    )
    if table.exists():
        _rewrite_affected_days(
            table,
            incoming_df,
            lambda existing_df: upsert_rows(incoming_df, existing_df, table.spec.key),
        )
    else:
        table.append(incoming_df.withColumn("action", lit("inserted")))


def overwrite_timestamps(table: Table, df: DataFrame) -> None:
    """Write `df`, replacing all existing rows whose timestamp appears in it."""
    time_column = table.spec.time_column

    def merge_with_existing(existing_df: DataFrame) -> DataFrame:
        return lookup(
            existing_df, df.select(time_column).distinct(), time_column, "left_anti"
        ).unionByName(df)

    if table.exists():
        _rewrite_affected_days(table, df, merge_with_existing)
    else:
        table.append(df)


def overwrite_period(table: Table, df: DataFrame, period: Period) -> None:
    """Replace all of the table's rows in `period` with `df`. An empty `df` clears the period."""
    if table.read(period).isEmpty():
        table.append(df)
    else:
        days = period.widened_to(DAY)
        retained_df = table.read(days).where(
            ~period.holds_instant(table.spec.time_column)
        )
        table.overwrite_days(days, retained_df.unionByName(df))


def _rewrite_affected_days(
    table: Table, df: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> None:
    with cached(df):
        if days := Period.of(df, table.spec.time_column).widened_to(DAY):
            table.overwrite_days(days, merge(table.read(days)))
