"""Tests for the streaming, maintenance and reporting commands on a deployment configured from a single file."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from mastmeter.schemas import ARCHIVE_SCHEMA, USER_TOTAL
from mastmeter.sources.archive import read_archive, sent_between, write_archive
from tests.support import (
    T,
    make_archive_row,
    assert_rows,
    utc_datetime,
    make_df,
    get_physical_plan,
)

HOUR, DAY = 3600, 86400


def select_user_totals(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.where(f"type = '{USER_TOTAL}'").select("id", "value")


def test_time_range_includes_mispartitioned_messages_and_prunes_distant_partitions(
    spark, tmp_path
):
    in_range_rows = [
        make_archive_row(T),
        make_archive_row(T + HOUR - 1, filed=T + 14 * HOUR),
        (*make_archive_row(T)[:8], None),
    ]
    write_archive(
        make_df(
            spark,
            ARCHIVE_SCHEMA,
            [*in_range_rows, make_archive_row(T - 1), make_archive_row(T + HOUR)],
        ),
        f"{tmp_path}/archive",
    )
    messages_df = sent_between(
        read_archive(spark, f"{tmp_path}/archive"),
        utc_datetime(T),
        utc_datetime(T + HOUR),
    )
    assert_rows(messages_df, in_range_rows)
    assert "PartitionFilters: [coalesce(" in get_physical_plan(messages_df)
