"""Test streaming outputs across micro-batches, restarts and replays."""

import json
import time
from dataclasses import replace
from functools import partial

import pytest

from mastmeter.schemas import METRICS, USER_EDIT_SCHEMA, USER_TOTAL, USERS
from mastmeter.sources.tables import ParquetTable
from mastmeter.streaming import (
    closures,
    live_totals,
    quota_alerts,
    running_totals,
    side_outputs,
    silence,
    windows,
)
from mastmeter.streaming.intake import StreamSource
from tests.support import (
    FakeTopic,
    T,
    assert_rows,
    utc_datetime,
    get_parquet_mtimes,
    make_df,
    delete_last_commit,
    make_message,
    make_user,
)

HOUR, DAY = 3600, 86400


@pytest.fixture
def table(spark, tmp_path):
    return lambda spec, name="output": ParquetTable(spark, str(tmp_path / name), spec)


@pytest.fixture
def users(spark, table):
    users_table = table(USERS, "users")
    users_table.append(make_df(spark, USERS.schema, [make_user()]))
    return users_table


@pytest.fixture
def intake(inbox, users):
    return StreamSource(inbox.topic, users.read())


@pytest.fixture
def records(spark, inbox):
    return inbox.topic.stream(spark)


@pytest.fixture
def play(inbox, run):
    """Return a helper that publishes messages, runs a query to completion and returns its last progress report."""

    def publish_and_run(start_query, args, *messages):
        if messages:
            inbox.deliver(*messages)
        query = start_query(*args, run)
        query.awaitTermination()
        return query.lastProgress

    return publish_and_run


def test_quota_alert_is_emitted_once_and_totals_survive_restarts(
    play, intake, table, run
):
    alerts = table(quota_alerts.QUOTA_ALERTS)
    job = quota_alerts.start_quota_alerts, (intake, alerts)
    play(*job, make_message(T, 60), make_message(T, 40))
    assert_rows(alerts.read(), [])
    play(*job, make_message(T, -10), make_message(T, 15), make_message(T, -500))
    expected = [("ann@example.com", 100, T, T + 3, 105)]
    assert_rows(alerts.read(), expected)
    delete_last_commit(run.checkpoint)
    play(*job, make_message(T, 9000))
    assert_rows(alerts.read(), expected)


def test_quota_alert_reports_first_breach_and_ignores_near_misses(
    play, intake, inbox, table
):
    usage_events = [
        (0, -50),
        (1, 140),
        (60, -30),
        (61, 40),
        (120, 1),
        (121, -1),
        (180, 500),
    ]
    inbox.deliver_records(
        *(
            (
                offset,
                0,
                utc_datetime(T + offset),
                json.dumps(make_message(T, size)).encode(),
            )
            for offset, size in usage_events
        )
    )
    alerts = table(quota_alerts.QUOTA_ALERTS)
    play(quota_alerts.start_quota_alerts, (intake, alerts))
    assert_rows(alerts.read(), [("ann@example.com", 100, T, T + 120, 101)])


@pytest.mark.parametrize(("batches_per_compaction", "stored_rows"), [(32, 4), (1, 3)])
def test_daily_totals_apply_each_batch_exactly_once(
    play, intake, table, run, monkeypatch, batches_per_compaction, stored_rows
):
    monkeypatch.setattr(
        running_totals, "BATCHES_PER_COMPACTION", batches_per_compaction
    )
    totals = table(live_totals.DAILY_TOTALS)
    job = live_totals.start_daily_totals, (intake, totals)
    play(*job, make_message(T, 1), make_message(T + DAY, None))
    initial_mtimes = get_parquet_mtimes(totals.path)
    play(*job, make_message(T - HOUR, 2))
    delete_last_commit(run.checkpoint)
    play(*job, make_message(T + HOUR, 4))
    assert_rows(
        live_totals.daily_totals(totals).drop("day"),
        [("ann", 3, 7, T + HOUR), ("ann", 1, None, T + DAY)],
    )
    assert totals.read().count() == stored_rows
    assert (initial_mtimes.items() < get_parquet_mtimes(totals.path).items()) == (
        batches_per_compaction > 1
    )


@pytest.mark.parametrize(
    ("start", "spec", "read", "expected"),
    [
        (
            live_totals.start_daily_totals,
            live_totals.DAILY_TOTALS,
            live_totals.daily_totals,
            "bytes",
        ),
        (
            quota_alerts.start_quota_alerts,
            quota_alerts.QUOTA_ALERTS,
            ParquetTable.read,
            "usage",
        ),
    ],
)
def test_running_totals_accept_late_data_without_state_store(
    play, intake, table, start, spec, read, expected
):
    job = start, (intake, table(spec))
    play(*job, make_message(T, 60), make_message(T + 900 * DAY, 200))
    progress = play(*job, make_message(T, 50))
    assert_rows(read(table(spec)).select(expected), [(110,), (200,)])
    assert progress.stateOperators == []


def test_duplicate_message_counts_once_and_state_expires_with_window(
    play, intake, table
):
    metrics = table(METRICS)
    job = windows.start_deduplicated_metrics, (intake, metrics)
    play(*job, make_message(T, 5, app=None), make_message(T + 299, 1))
    progress = play(*job, make_message(T, 5, app=None), make_message(T + 360))
    assert_rows(
        metrics.read().where(f"type = '{USER_TOTAL}'"), [(T, "ann", 6, USER_TOTAL)]
    )
    assert [state.numRowsTotal for state in progress.stateOperators] == [1]


def test_open_session_survives_restart_and_closes_at_watermark(play, intake, table):
    sessions = table(windows.SESSIONS)
    job = windows.start_sessions, (intake, sessions)
    play(*job, make_message(T, 1))
    play(*job, make_message(T + 1800, 2), make_message(T + 1800 + 1859, 4))
    assert_rows(sessions.read(), [])
    play(*job, make_message(T + 1800 + 1860, 8))
    assert_rows(sessions.read(), [("ann", T, T + 1800, 2, 3)])


def test_silence_alarm_is_emitted_before_antenna_recovers(play, intake, table):
    alarms = table(silence.SILENCE_ALARMS)
    job = silence.start_silence_alarms, (intake, alarms)
    play(*job, make_message(T), make_message(T + 3660, antenna_id=None))
    assert_rows(alarms.read(), [])
    play(*job, make_message(T + 3661, antenna_id=None))
    assert_rows(alarms.read(), [("north", T, None)])
    play(*job, make_message(T + 9000))
    assert_rows(alarms.read(), [("north", T, None), ("north", T, T + 9000)])
    assert_rows(silence.get_silence_periods(alarms.read()), [("north", T, T + 9000)])


def test_silence_alarm_is_deferred_while_late_data_can_fill_gap(play, intake, table):
    alarms = table(silence.SILENCE_ALARMS)
    job = silence.start_silence_alarms, (intake, alarms)
    play(
        *job,
        *(
            make_message(T + second, antenna_id=antenna)
            for second in (0, 3630)
            for antenna in ("north", "south")
        ),
    )
    play(*job, make_message(T + 3590))
    assert_rows(alarms.read(), [])
    play(*job, make_message(T + 3661, antenna_id=None))
    assert_rows(alarms.read(), [("south", T, T + 3630)])


def test_complete_backlog_emits_final_gap_immediately(play, intake, table):
    alarms = table(silence.SILENCE_ALARMS)
    start_query = partial(silence.start_silence_alarms, is_complete=True)
    play(
        start_query,
        (intake, alarms),
        make_message(T + 7201),
        make_message(T),
        make_message(T + 3600),
        make_message(T),
    )
    assert_rows(alarms.read(), [("north", T + 3600, T + 7201)])


def test_hourly_load_rolls_up_five_minute_windows(play, intake, table):
    loads = table(windows.HOURLY_ANTENNA_LOAD)
    messages = (
        make_message(T, 1),
        make_message(T + 299, 2),
        make_message(T + 300, None),
        make_message(T + 3599, -4),
        make_message(T + 3660, 9),
    )
    play(
        windows.start_hourly_antenna_load,
        (intake, loads),
        *messages,
        make_message(T, None, antenna_id=None),
    )
    assert_rows(loads.read(), [(T, "north", 3, -1, 3), (T, None, 1, None, None)])


def test_message_counts_in_three_sliding_windows(play, intake, table):
    loads = table(windows.SLIDING_ANTENNA_LOAD)
    messages = (
        make_message(T + 299, 1),
        make_message(T + 300, 2),
        make_message(T + 300, 4, id="stranger"),
        make_message(T + 1259),
    )
    play(windows.start_sliding_antenna_load, (intake, loads), *messages)
    assert_rows(
        loads.read(),
        [
            (T - 600, "north", 1, 1, 1),
            (T - 300, "north", 2, 3, 1),
            (T, "north", 2, 3, 1),
        ],
    )


def test_top_apps_break_ties_by_name_and_exclude_null_app_or_bytes(play, intake, table):
    top_apps = table(windows.TOP_APPS)
    bytes_by_app = {"b": 5, "a": 5, "C": 5, "d": 9, None: 99, "e": None}
    messages = [make_message(T, size, app=app) for app, size in bytes_by_app.items()]
    play(
        windows.start_top_apps,
        (intake, top_apps),
        *messages,
        make_message(T + 360, app=None),
    )
    assert_rows(top_apps.read(), [(T, 1, "d", 9), (T, 2, "C", 5), (T, 3, "a", 5)])


def test_microsecond_timestamp_is_not_quarantined(spark, inbox, users):
    inbox.deliver(
        make_message(T * 10**6),
        make_message(T * 10**6, id="stranger"),
        make_message(None),
    )
    validated_df = side_outputs.validate_records(
        inbox.topic.records(spark), users.read()
    )
    assert_rows(
        validated_df.select("record_offset", "reason"),
        [(0, None), (1, "unknown_user"), (2, "no_timestamp")],
    )


def test_detects_hot_sender_early_in_backlog(intake, inbox):
    inbox.deliver(*[make_message(id="gateway")] * 3000)
    for _ in range(20):
        inbox.deliver()
    assert len(intake.hot_senders()) == 1
    assert not replace(intake, read_until=int(time.time()) + 60).hot_senders()


def test_closure_salting_uses_initial_state_partition_count_after_restart(
    spark, records, inbox, table, run, tmp_path
):
    edits_topic = FakeTopic(tmp_path / "edits")
    matches = table(closures.USAGE_AFTER_CLOSURE)
    edits = spark.readStream.schema(USER_EDIT_SCHEMA).parquet(edits_topic.topic.path)
    for edit_id, num_partitions in ((1, 3), (2, 5)):
        edits_topic.deliver_records(
            (edit_id, utc_datetime(T), "delete", "ann", None, None, None),
            schema=USER_EDIT_SCHEMA,
        )
        query = closures.start_usage_after_closure(
            records, edits, matches, replace(run, state_partitions=num_partitions)
        )
        query.awaitTermination()
        assert query.lastProgress.stateOperators[0].numRowsTotal == 3 * edit_id


def test_replay_keeps_each_record_in_its_original_output_table(
    spark, play, records, users, table, run
):
    quarantine = table(side_outputs.QUARANTINE, "quarantine")
    accepted = table(side_outputs.ACCEPTED, "accepted")
    job = side_outputs.start_quarantine, (records, users, quarantine, accepted)
    # The first payload is intentionally malformed.
    play(*job, b"\xff\x00", make_message(T, 5), make_message(id="bob"))
    delete_last_commit(run.checkpoint)
    users.append(make_df(spark, USERS.schema, [make_user("bob")]))
    play(*job, make_message(T, 6, id="bob"))
    assert_rows(
        quarantine.read().select("record_offset", "reason"),
        [(0, "not_object"), (2, "unknown_user")],
    )
    assert_rows(
        quarantine.read().where("record_offset = 0").select("value"), [(b"\xff\x00",)]
    )
    assert_rows(
        accepted.read().select("record_offset", "id", "bytes"),
        [(1, "ann", 5), (3, "bob", 6)],
    )


def test_closure_join_matches_in_either_arrival_order_and_evicts_state(
    spark, play, records, table, tmp_path
):
    edits_topic = FakeTopic(tmp_path / "edits")
    matches = table(closures.USAGE_AFTER_CLOSURE)
    edits = spark.readStream.schema(USER_EDIT_SCHEMA).parquet(edits_topic.topic.path)
    job = closures.start_usage_after_closure, (records, edits, matches)
    play(*job, make_message(T - 1, 1), make_message(T, 2))
    edits_topic.deliver_records(
        (1, utc_datetime(T), "delete", "ann", None, None, None), schema=USER_EDIT_SCHEMA
    )
    num_state_rows = (
        play(*job, make_message(T + DAY - 1, 3), make_message(T + DAY, 4))
        .stateOperators[0]
        .numRowsTotal
    )
    assert_rows(matches.read().select("edit_id", "bytes"), [(1, 2), (1, 3)])

    edits_topic.deliver_records(
        (2, utc_datetime(T + 9 * DAY), "delete", "bob", None, None, None),
        schema=USER_EDIT_SCHEMA,
    )
    assert (
        play(*job, make_message(T + 9 * DAY)).stateOperators[0].numRowsRemoved
        == num_state_rows
    )
