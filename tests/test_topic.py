import time
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from mastmeter.plans import speed
from mastmeter.schemas import RECORD_SCHEMA
from mastmeter.sources.tables import ParquetTable
from mastmeter.sources.topic import KafkaTopic, TopicReplay, from_kafka_rows
from mastmeter.streaming.ingest import (
    CAPTURED_RECORDS,
    summarize_offset_continuity,
    start_capture,
)
from tests.support import T, assert_rows, utc_datetime, make_df, query_duckdb, rows

KAFKA_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def test_kafka_source_starts_at_latest_offsets_and_tolerates_data_loss():
    assert KafkaTopic("broker.example.com:9092", "usage").source_options() == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "subscribe": "usage",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }


def test_extra_options_are_passed_to_source_but_omitted_from_repr():
    # The password is made up for this test.
    topic = KafkaTopic(
        "b:1",
        "usage",
        max_records_per_batch=500,
        options={"kafka.ssl.key.password": "made-up"},
    )
    assert {
        "maxOffsetsPerTrigger": "500",
        "kafka.ssl.key.password": "made-up",
    }.items() < topic.source_options().items()
    assert "made-up" not in repr(topic)


def test_kafka_batch_reads_override_starting_position(spark):
    def get_starting_options(read_fn):
        session = Mock()
        read_fn(session)
        options = session.read.format("kafka").options.call_args.kwargs
        return {
            name: value
            for name, value in options.items()
            if name.startswith("starting")
        }

    topic = KafkaTopic("b:1", "usage", options={"startingTimestamp": "5"})
    assert get_starting_options(topic.records) == {"startingOffsets": "earliest"}
    assert get_starting_options(topic.recent) == {
        "startingTimestamp": pytest.approx((time.time() - 60) * 1000, abs=5000),
        "startingOffsetsByTimestampStrategy": "latest",
    }


def test_kafka_rows_are_converted_to_record_schema(spark):
    records_df = from_kafka_rows(
        make_df(
            spark, KAFKA_SCHEMA, [(None, b"{}", "usage", 3, 2**33, utc_datetime(T), 1)]
        )
    )
    assert records_df.schema == RECORD_SCHEMA
    assert_rows(records_df, [(2**33, 3, T, b"{}")])


def test_kafka_backlog_ignores_rewound_partition():
    source_progress = SimpleNamespace(
        latestOffset='{"usage":{"0":90,"1":5,"2":3}}',
        endOffset='{"usage":{"0":80,"1":400}}',
    )
    assert KafkaTopic("b:1", "usage").backlog(None, source_progress, consumed=0) == 13


def test_replay_starts_new_batch_exactly_at_split_timestamp(spark, tmp_path):
    records_df = make_df(
        spark,
        RECORD_SCHEMA,
        [(offset, 0, utc_datetime(T + offset / 1e6), None) for offset in (-1, 0, 1)],
    )
    replay = TopicReplay(records_df, str(tmp_path / "topic"), [utc_datetime(T)])
    assert [replay.topic.records(spark).count() for _ in replay.deliveries()] == [1, 3]


def test_capture_skips_backlog_and_tolerates_offset_gaps_and_rewinds(
    spark, inbox, run, tmp_path
):
    table = ParquetTable(spark, str(tmp_path / "captured"), CAPTURED_RECORDS)
    inbox.deliver_records((99, 0, utc_datetime(T), b"old"))
    start_capture(spark, inbox.topic, table, run).awaitTermination()
    inbox.deliver_records(
        (100, 0, utc_datetime(T), b"a"),
        (105, 0, utc_datetime(T + 1), b"b"),
        (7, 1, utc_datetime(T - 5), b"c"),
    )
    start_capture(spark, inbox.topic, table, run).awaitTermination()
    inbox.deliver_records(
        (98, 0, utc_datetime(T + 100), b"d"),
        (99, 0, utc_datetime(T + 101), b"e"),
        (100, 0, utc_datetime(T + 102), b"f"),
    )
    start_capture(spark, inbox.topic, table, run).awaitTermination()

    assert_rows(
        table.read().select("value"), [(bytes([letter]),) for letter in b"abcdef"]
    )
    assert_rows(
        summarize_offset_continuity(table.read()),
        [(0, 5, 100, 100, 4, 1), (1, 1, 7, 7, 0, 0)],
    )


def test_live_ingest_accounts_for_every_record(spark, awkward_export):
    expected_sql = """
        SELECT partition_id, count(*) FILTER (is_new), min(record_offset) FILTER (is_new), max(record_offset),
               max(record_offset) - min(record_offset) FILTER (is_new) + 1 - count(*) FILTER (is_new), 0,
               count(*) FILTER (NOT is_new)
        FROM (SELECT *, arrived_at >= '2021-02-21 06:00:00+00' AS is_new FROM usage_topic) GROUP BY partition_id"""
    assert_rows(
        speed.broker_live_ingest(spark, awkward_export),
        rows(query_duckdb(awkward_export, expected_sql)),
    )


def test_health_monitor_counts_every_record_in_both_streams(spark, awkward_export):
    [(record_count, unreadable_count)] = rows(
        query_duckdb(
            awkward_export,
            f"SELECT count(*), count(*) FILTER (NOT readable) FROM ({speed.PARSED_MESSAGES_SQL})",
        )
    )
    health_df = speed.stream_health_monitor(spark, awkward_export)
    totals_df = health_df.groupBy("stream").sum("records", "unreadable")
    assert_rows(
        totals_df,
        [("metrics", record_count, unreadable_count), ("archive", record_count, None)],
    )
    assert not health_df.where("late > 0").isEmpty()
