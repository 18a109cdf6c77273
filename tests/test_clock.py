from datetime import UTC, date, datetime

import pytest

from mastmeter.functions.clock import (
    partition_start_seconds,
    hour_partition_columns,
    parse_hour,
    utc_day,
    window_start,
)
from mastmeter.schemas import HOUR_PARTITION_SCHEMA
from tests.support import T, assert_rows, make_df


def test_windows_and_days_round_down_even_before_epoch(spark):
    timestamps_df = make_df(
        spark, "timestamp long", [(T + 299,), (T + 300,), (0,), (-1,)]
    )
    assert_rows(
        timestamps_df.select(window_start("timestamp", 300), utc_day()),
        [
            (T, date(2021, 2, 20)),
            (T + 300, date(2021, 2, 20)),
            (0, date(1970, 1, 1)),
            (-300, date(1969, 12, 31)),
        ],
    )


def test_partition_columns_use_utc_and_are_null_for_invalid_timestamps(spark):
    timestamps_df = make_df(
        spark,
        "timestamp long",
        [(T + 3599,), (-1,), (None,), (2**63 - 1,), (-(2**63),)],
    )
    assert_rows(
        timestamps_df.select(*hour_partition_columns().values()),
        [(2021, 2, 20, 21), (1969, 12, 31, 23), *[(None,) * 4] * 3],
    )


def test_partition_start_is_hour_start_or_null_if_invalid(spark):
    partitions_df = make_df(
        spark,
        HOUR_PARTITION_SCHEMA,
        [(2021, 2, 20, 21), (2021, 2, 30, 0), (2021, 2, 20, 24), (2021, None, 20, 1)],
    )
    assert_rows(
        partitions_df.select(partition_start_seconds()),
        [(T,), (None,), (None,), (None,)],
    )


@pytest.mark.parametrize(
    "text",
    ["2021-02-20T20:00:00Z", "2021-02-20T21:00:00+01:00", "2021-02-21T02:44:59+05:45"],
)
def test_parse_hour_normalizes_to_utc_hour(text):
    assert parse_hour(text) == datetime(2021, 2, 20, 20, tzinfo=UTC)


@pytest.mark.parametrize(
    "text", ["", "yesterday", "2021-02-30T00:00:00Z", "2021-02-20T21:00:00"]
)
def test_parse_hour_rejects_malformed_or_naive_timestamps(text):
    with pytest.raises(ValueError):
        parse_hour(text)
