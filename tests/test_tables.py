"""Test tables and idempotent writes for both Parquet and database backends."""

import shutil

import pytest
from pyspark.sql.functions import timestamp_seconds

from mastmeter.operators.merge import find_missing_rows, upsert_by_key, upsert_rows
from mastmeter.schemas import METRICS, columns
from mastmeter.sources import files
from mastmeter.sources.tables import ParquetTable, Period
from mastmeter.sources.versions import VersionedOutput
from tests.support import (
    T,
    assert_rows,
    utc_datetime,
    get_parquet_mtimes,
    make_df,
    get_physical_plan,
    rows,
)

DAY = 86400


def metrics(spark, values):
    return make_df(
        spark, METRICS.schema, [(utc_datetime(time), *rest) for time, *rest in values]
    )


def test_upsert_reads_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), METRICS)
    table.append(metrics(spark, [(T - day * DAY, "a", 1, "x") for day in range(3)]))
    updates_df = metrics(spark, [(T, "a", 2, "x"), (0, "a", 2, "x")])
    assert all(
        "utc_day=2021-02-20" in path
        for path in table.read(Period.of(updates_df, "timestamp")).inputFiles()
    )
    mtimes_before = get_parquet_mtimes(table.path)
    upsert_by_key(table, updates_df)
    assert {
        path.split("/")[0]
        for path, _ in mtimes_before.items() - get_parquet_mtimes(table.path).items()
    } == {"utc_day=2021-02-20"}


def test_period_has_one_span_per_day(spark):
    two_days_df = metrics(spark, [(time, "a", 1, "x") for time in (5, T, T + 300)])
    assert Period.of(two_days_df, "timestamp").spans == ((5, 6), (T, T + 301))
    many_days_df = metrics(spark, [(day * DAY, "a", 1, "x") for day in range(100)])
    assert Period.of(many_days_df, "timestamp").spans == tuple(
        (day * DAY, day * DAY + 1) for day in range(100)
    )
    assert not Period.of(metrics(spark, []), "timestamp")


def test_upsert_across_many_days_preserves_unaffected_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), METRICS)
    unaffected_rows = [
        (DAY, "a", 1, "x"),
        (10**12, "a", 1, "x"),
        (-(10**12), "a", 1, "x"),
    ]
    epoch_seconds_df = make_df(
        spark, "timestamp long, id string, value long, type string", unaffected_rows
    )
    table.append(
        epoch_seconds_df.withColumn("timestamp", timestamp_seconds("timestamp"))
    )
    mtimes_before = get_parquet_mtimes(table.path)
    upsert_by_key(
        table, metrics(spark, [(2 * day * DAY, "a", 2, "x") for day in range(65)])
    )
    assert (
        mtimes_before.items() < get_parquet_mtimes(table.path).items()
        and table.read().count() == 68
    )


def test_crash_between_partition_delete_and_rename_loses_no_rows(
    spark, tmp_path, monkeypatch
):
    def crash_after_delete(df, path, *_, **__):
        shutil.rmtree(f"{path}/utc_day=2021-02-20")
        raise ZeroDivisionError

    table = ParquetTable(spark, str(tmp_path), METRICS)
    unchanged_rows = [(T, "a", 1, "x"), (T - DAY, "b", 2, "x")]
    updated_row = (T, "b", 4, "x")
    appended_row = (T, "c", 5, "x")
    table.append(metrics(spark, [*unchanged_rows, (T, "b", 3, "x")]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "overwrite_folders", crash_after_delete)
        upsert_by_key(table, metrics(spark, [updated_row]))
    assert_rows(table.read(), [*unchanged_rows, updated_row])
    table.append(metrics(spark, [appended_row]))
    assert_rows(
        spark.read.parquet(table.path).drop("utc_day"),
        [*unchanged_rows, updated_row, appended_row],
    )


def test_upsert_shuffles_each_row_once(spark, without_broadcasts):
    existing_df = metrics(
        spark,
        [(T, None, 1, "x"), (T, None, 2, "x"), (T, "a", 3, "x"), (T, "a", 3, "x")],
    )
    updates_df = metrics(spark, [(T, None, 4, "x"), (T, "b", 5, "x")])
    merged_df = upsert_rows(updates_df, existing_df, METRICS.key)
    assert (
        get_physical_plan(
            find_missing_rows(updates_df, existing_df, METRICS.key)
        ).count("Exchange")
        == 2
    )
    assert get_physical_plan(merged_df).count("Exchange") == 1
    assert_rows(
        merged_df.select("value", "action"),
        [(3, "kept"), (3, "kept"), (4, "updated"), (5, "inserted")],
    )


def test_failed_publish_does_not_change_current_version(spark, tmp_path):
    versions = VersionedOutput(spark, str(tmp_path / "output"))
    assert versions.current() is None
    versions.publish(spark.range(1))
    with pytest.raises(RuntimeError), versions.publishing() as version_dir:
        spark.range(2).write.parquet(version_dir)
        raise RuntimeError
    assert_rows(versions.read(), [(0,)])
    versions.publish(spark.range(5, 6))
    assert_rows(versions.read(), [(5,)])
