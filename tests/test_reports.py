"""Test the exact (non-approximate) reports on small inputs against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from mastmeter.operators.handovers import handovers
from mastmeter.reports import antennas, mobility, quality, quotas, traffic
from mastmeter.schemas import (
    ANTENNA_TOTAL,
    APP_TOTAL,
    ARCHIVE_SCHEMA,
    METRICS,
    QUOTA_BREACHES,
    USER_EDIT_SCHEMA,
    USER_TOTAL,
    USERS,
)
from tests.support import (
    T,
    make_archive_row,
    assert_rows,
    utc_datetime,
    make_df,
    make_message,
    get_physical_plan,
    make_records_df,
    make_user,
)

HOUR, DAY = 3600, 86400
MIDNIGHT = T - 21 * HOUR
TODAY = date(2021, 2, 20)
MICROSECONDS = T * 10**6


@pytest.fixture
def archive(spark):
    return lambda *rows: make_df(spark, ARCHIVE_SCHEMA, rows)


@pytest.fixture
def people(spark):
    return lambda *rows: make_df(spark, USERS.schema, rows)


@pytest.fixture
def metrics(spark):
    return lambda *rows: make_df(
        spark, METRICS.schema, [(utc_datetime(time), *rest) for time, *rest in rows]
    )


@pytest.fixture
def edits(spark):
    """Build Ann's edit log from (edit_id, time, quota) tuples. A quota of "delete" closes the account."""

    def make_edit(edit_id, time, quota):
        change = (
            ("delete", "ann", None, None, None)
            if quota == "delete"
            else ("upsert", *make_user(quota=quota))
        )
        return (edit_id, utc_datetime(time), *change)

    return lambda *rows: make_df(
        spark, USER_EDIT_SCHEMA, [make_edit(*row) for row in rows]
    )


def test_offset_gaps_are_detected_per_partition_and_across_blocks(spark):
    offsets = [(0, 1022), (0, 1023), (0, 1024), (0, 1026), (0, 2**33), (1, 1025)]
    records_df = make_df(spark, "partition_id long, record_offset long", offsets)
    result_df = quality.find_offset_gaps(
        records_df.withColumn("arrived_at", timestamp_seconds("record_offset"))
    )
    assert_rows(
        result_df,
        [
            (0, 1025, 1025, 1, 1024, 1026),
            (0, 1027, 2**33 - 1, 2**33 - 1027, 1026, 2**33),
        ],
    )


def test_ingest_lag_includes_extreme_timestamps_and_uses_strict_bounds(spark):
    lagging = [(T + 0.9, make_message(T - lag)) for lag in (-1, 0, 60, 61)]
    invalid = [
        (T, make_message(time, antenna_id=None))
        for time in (MICROSECONDS, -(2**63), None)
    ]
    expected = [
        ("north", 4, 1, 1, 0, 61, 61),
        (None, 2, 1, 1, T - MICROSECONDS, 2**63 - 1, 2**63 - 1),
    ]
    assert_rows(
        quality.compute_ingest_lag(make_records_df(spark, lagging + invalid)), expected
    )


def test_lateness_uses_max_event_time_of_prior_batches_not_processing_time(
    spark, people
):
    records_df = make_records_df(
        spark,
        [
            (T + 1000, make_message(T + 360, 1)),
            (T + 1001, make_message(T, 2)),
            (T + 1002, make_message(T + DAY, id="stranger")),
            (T + 2000, make_message(T + 299, 4)),
            (T + HOUR, make_message(T + 300, None)),
        ],
    )
    result_df = quality.compute_lateness_tradeoff(
        records_df, people(make_user(), make_user()), [60, 61]
    )
    next_hour_rows = [
        (T + HOUR, allowed_lateness, 0, 0, 1, 0) for allowed_lateness in (60, 61)
    ]
    assert_rows(
        result_df, [(T, 60, 1, 8, 3, 14), (T, 61, 0, 0, 3, 14), *next_hour_rows]
    )


def test_resends_must_match_on_all_five_fields(spark):
    duplicates = [
        (T + delay, make_message(MICROSECONDS, 5, app=None)) for delay in (0, 30, 7)
    ]
    others = [
        (T, make_message(T, 6)),
        (T, make_message(T, None, antenna_id=None)),
        (T, make_message(None)),
        (T, make_message(None)),
    ]
    assert_rows(
        quality.summarize_resends(make_records_df(spark, duplicates + others)),
        [("north", 2, 2, 10, 30), (None, 1, 0, 0, None)],
    )


def test_metering_balance_reconciles(archive, people):
    messages_df = archive(
        make_archive_row(T, 1),
        make_archive_row(T + 3599, 2, "bob"),
        make_archive_row(T, 4, None),
        make_archive_row(None, None, "ANN"),
    )
    result_df = quality.compute_metering_balance(
        messages_df,
        people(
            make_user(), make_user(), make_user(), make_user("bob"), make_user(None)
        ),
    )
    assert_rows(result_df, [(T, 3, 7, 1, 4, 5, 2), (None, 1, 0, 1, 0, 0, 0)])
    assert result_df.where(
        "metered_bytes <> archived_bytes - unknown_bytes + overcounted_bytes"
    ).isEmpty()


def test_unmetered_senders_are_matched_to_signups_and_normalized_ids(archive, people):
    messages_df = archive(
        make_archive_row(T, 1, "ANN "),
        make_archive_row(T + 5, 2, "ANN "),
        make_archive_row(None, None, "new"),
        make_archive_row(id=None),
    )
    result_df = quality.find_unmetered_senders(
        messages_df,
        people(make_user(), make_user("Ann")),
        people(make_user("new"), make_user("new")),
    )
    assert_rows(
        result_df,
        [
            ("ANN ", 2, 3, T, T + 5, False, "Ann"),
            ("new", 1, None, None, None, True, None),
        ],
    )


def test_duplicate_users_overcount_all_timestamped_bytes(archive, people):
    users_df = people(
        make_user(),
        make_user(),
        make_user(quota=None),
        make_user("bob"),
        make_user("bob", 7),
        make_user("cy"),
        make_user(None),
        make_user(None),
    )
    messages_df = archive(
        make_archive_row(T, 1),
        make_archive_row(MICROSECONDS, 2, filed=T),
        make_archive_row(None, 4),
    )
    assert_rows(
        quality.find_duplicate_users(users_df, messages_df),
        [("ann", 3, 2, 100, 100, 6), ("bob", 2, 2, 7, 100, 0)],
    )


def test_window_is_inconsistent_if_metric_type_is_missing_or_mismatched(metrics):
    metric_types = APP_TOTAL, ANTENNA_TOTAL, USER_TOTAL
    values = {T: (0, None, 0), T + 300: (1, 1, 2), T + 600: (1, 1)}
    metric_rows = [
        (time, "x", value, metric_type)
        for time, row in values.items()
        for value, metric_type in zip(row, metric_types)
    ]
    result_df = quality.find_inconsistent_windows(
        metrics(*metric_rows, (T + 900, "x", 1, "other"))
    )
    assert_rows(
        result_df,
        [(T + 300, 1, 1, 2, "mismatch"), (T + 600, 1, 1, None, "missing_type")],
    )


def test_layer_comparison_uses_overlapping_hours_and_ignores_replays(metrics):
    speed_rows = [
        (T, None, 1),
        (T, None, 1),
        (T + 3300, None, 1),
        (T, "a", 3),
        (T, "b", None),
        (T + HOUR, "a", 9),
    ]
    batch_rows = [(T, None, 2), (T, "a", 1), (T, "c", 5)]
    result_df = quality.find_layer_differences(
        *(metrics(*((*row, "x") for row in rows)) for rows in (speed_rows, batch_rows))
    )
    expected = [
        ("a", 3, 1, -2, "differs"),
        ("b", 0, None, 0, "speed_only"),
        ("c", None, 5, 5, "batch_only"),
    ]
    assert_rows(result_df.drop("timestamp", "type"), expected)


def test_quota_history_skips_noop_and_superseded_edits(people, edits):
    edits_df = edits(
        (1, T, 100),
        (3, T + 1, 7),
        (2, T + 1, 8),
        (4, T + HOUR, "delete"),
        (5, T + DAY, None),
    )
    result_df = quotas.build_quota_history(
        people(make_user(quota=5), make_user()), edits_df
    )
    assert_rows(
        result_df.drop("id"),
        [(100, None, T + 1), (7, T + 1, T + HOUR), (None, T + DAY, None)],
    )


def test_breaches_use_quota_as_of_hour_start(archive, people, edits):
    messages_df = archive(
        *(
            make_archive_row(T + hours * HOUR, size)
            for hours, size in enumerate([101, 51, 10, 11, 999], -1)
        )
    )
    result_df = quotas.find_breaches_as_of(
        messages_df,
        people(make_user()),
        edits((1, T, 50), (2, T + 1, 10), (3, T + 3 * HOUR, "delete")),
    )
    assert_rows(
        result_df.drop("id"),
        [(T - HOUR, 101, 100, None), (T, 51, 50, 1), (T + 2 * HOUR, 11, 10, 2)],
    )


def test_streak_ends_at_first_hour_without_breach(spark):
    breach_rows = [(None, 5, 1, 0), (None, 7, 1, 1), (None, 3, 1, 3), (None, 4, 2, 2)]
    breaches_df = make_df(
        spark,
        QUOTA_BREACHES.schema,
        [(*row, utc_datetime(hour * HOUR)) for *row, hour in breach_rows],
    )
    expected = [
        (1, 0, HOUR, 2, 12, 7),
        (1, 3 * HOUR, 3 * HOUR, 1, 3, 3),
        (2, 2 * HOUR, 2 * HOUR, 1, 4, 4),
    ]
    assert_rows(quotas.find_breach_streaks(breaches_df).drop("email"), expected)


def test_breach_is_false_if_deduplicated_usage_is_within_quota(archive, people):
    duplicates = [make_archive_row(T, 100)] * 2
    over_quota = [make_archive_row(T + HOUR, 101)] * 2
    messages_df = archive(
        *duplicates,
        *over_quota,
        make_archive_row(T, 60, "bob"),
        make_archive_row(T + HOUR, 50, "bob")
    )
    result_df = quotas.find_false_breaches(
        messages_df,
        people(make_user(), make_user("bob", email=None), make_user("bob", email=None)),
    )
    assert_rows(
        result_df, [("ann@example.com", 100, T, 200, 100), (None, 100, T, 120, 60)]
    )


@pytest.mark.parametrize(("hours", "proposed"), [(19, 19), (20, 19), (21, 20)])
def test_recommended_quota_covers_95_percent_of_hours(archive, people, hours, proposed):
    messages_df = archive(
        make_archive_row(T, None),
        *(make_archive_row(T + size * HOUR, size) for size in range(1, hours + 1))
    )
    result_df = quotas.recommend_quotas(
        messages_df, people(make_user(quota=3), make_user(quota=10))
    )
    assert_rows(result_df, [("ann", hours, 10, proposed, hours - 10, hours - proposed)])


def test_busy_hour_is_earliest_peak_hour_within_day(archive):
    messages_df = archive(
        make_archive_row(T, 5),
        make_archive_row(T + 3599, 5, "bob"),
        make_archive_row(T + HOUR, 5),
        make_archive_row(MIDNIGHT + DAY, 1),
    )
    expected = [(TODAY, T, 10, 2, 15), (date(2021, 2, 21), MIDNIGHT + DAY, 1, 1, 1)]
    assert_rows(antennas.find_busy_hours(messages_df).drop("antenna_id"), expected)


def test_billing_loads_rank_idle_windows_as_zero(archive):
    north_rows = (
        make_archive_row(T - 1, 99),
        make_archive_row(T, 9),
        make_archive_row(T + 300, 4),
        make_archive_row(T + 5999, -1),
        make_archive_row(T + 6000, 99),
    )
    result_df = antennas.compute_billing_loads(
        archive(*north_rows, make_archive_row(T, 7, antenna_id="south")),
        utc_datetime(T),
        utc_datetime(T + 6000),
    )
    assert_rows(result_df, [("north", 4, 9, 12, 17), ("south", 0, 7, 7, 19)])


def test_peak_concurrency_uses_half_open_five_minute_intervals(archive):
    events = [(-100, "ann"), (0, "ann"), (299, "bob"), (300, "cy"), (0, None)]
    result_df = antennas.compute_peak_concurrency(
        archive(
            *(make_archive_row(MIDNIGHT + time, id=user_id) for time, user_id in events)
        )
    )
    assert_rows(result_df, [("north", 2, MIDNIGHT + 299, 1000)])


def test_load_anomaly_requires_more_than_twenty_deviations(archive):
    messages = [
        make_archive_row(T + hour * HOUR, size)
        for hour, size in enumerate([31, 30] + [9] * 10 + [10] * 3 + [11] * 9)
    ]
    assert_rows(
        antennas.detect_load_anomalies(archive(*messages)), [("north", T, 31, 10, 1)]
    )
    assert_rows(antennas.detect_load_anomalies(archive(*messages[:-1])), [])


@pytest.mark.parametrize(
    ("dead_days", "expected"), [(1, []), (2, [(62, 20)]), (8, [(206, 80)])]
)
def test_outage_baseline_excludes_outage_days(archive, dead_days, expected):
    active_days = [day for day in range(14) if not 3 <= day < 3 + dead_days]
    messages_df = archive(
        *(
            make_archive_row(MIDNIGHT + day * DAY + hour * HOUR)
            for day in active_days
            for hour in range(8, 18)
        )
    )
    result_df = antennas.detect_outages(
        messages_df, utc_datetime(MIDNIGHT), utc_datetime(MIDNIGHT + 14 * DAY)
    )
    assert_rows(
        result_df,
        [("north", MIDNIGHT + 2 * DAY + 18 * HOUR, *outage) for outage in expected],
    )


def test_cube_distinguishes_null_app_from_subtotal(archive):
    result_df = traffic.build_daily_cube(
        archive(
            make_archive_row(T, 1),
            make_archive_row(T, None, None, None),
            make_archive_row(T, 2),
            make_archive_row(None),
        )
    )
    expected = [
        ("app_antenna", "chat", "north", 2, 3, 1),
        ("app_antenna", None, "north", 1, None, 0),
        ("app", "chat", None, 2, 3, 1),
        ("app", None, None, 1, None, 0),
        ("antenna", None, "north", 3, 3, 1),
        ("total", None, None, 3, 3, 1),
    ]
    assert_rows(result_df, [(TODAY, *row) for row in expected])


def test_top_users_break_ties_by_id_and_have_null_share_of_zero_total(archive):
    north_rows = (
        make_archive_row(T, 3, "bob"),
        make_archive_row(T, 3),
        make_archive_row(T, 2, "cy"),
        make_archive_row(T, 9, None),
    )
    result_df = traffic.find_top_users(
        archive(*north_rows, make_archive_row(T, 0, antenna_id="south")), places=2
    )
    expected = [
        ("north", 1, "ann", 3, 0.375),
        ("north", 2, "bob", 3, 0.375),
        ("south", 1, "ann", 0, None),
    ]
    assert_rows(result_df.drop("day"), expected)


def test_app_growth_compares_with_same_day_of_previous_week(archive):
    messages = (
        make_archive_row(T - 7 * DAY, 2, app=None),
        make_archive_row(T - 6 * DAY, 5),
        make_archive_row(T, 3, app=None),
        make_archive_row(T, 1),
    )
    result_df = traffic.compute_app_trend(archive(*messages)).where(col("day") == TODAY)
    assert_rows(
        result_df.drop("day"), [(None, 3, 0.75, 2, 0.5), ("chat", 1, 0.25, None, None)]
    )


@pytest.mark.parametrize("start", [T, MICROSECONDS, -(2**63), 2**63 - 1 - 1201, 4095])
def test_handovers_order_by_time_then_antenna_and_ignore_duplicates(archive, start):
    trajectory = [
        (0, "c"),
        (0, "a"),
        (0, "b"),
        (1, None),
        (600, "a"),
        (600, "b"),
        (1201, "c"),
    ]
    messages = [
        make_archive_row(start + second, antenna_id=antenna, filed=T)
        for second, antenna in trajectory
    ]
    result_df = mobility.compute_neighbour_relations(archive(*messages, *messages))
    assert_rows(
        result_df, [("a", "b", 2, 1, 0), ("b", "c", 1, 1, 0), ("c", "a", 1, 1, 600)]
    )


def test_handovers_partition_user_events_by_timestamp_before_sorting(archive):
    plan = get_physical_plan(handovers(archive(make_archive_row())))
    assert (
        plan.index("Window")
        < plan.index("hashpartitioning(id")
        < plan.index("partial_collect_set")
    )
    assert all(
        "timestamp" in line or "block" in line
        for line in plan.splitlines()
        if "Exchange" in line
    )
