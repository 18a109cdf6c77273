from mastmeter.operators.metering import (
    aggregate_byte_totals,
    enrich_with_users,
    aggregate_hourly_totals,
    get_metered_messages,
    quota_breaches,
)
from mastmeter.schemas import (
    ANTENNA_TOTAL,
    APP_TOTAL,
    ARCHIVE_SCHEMA,
    USER_TOTAL,
    USERS,
)
from mastmeter.sources.export import Export
from tests.support import (
    T,
    make_archive_row,
    assert_rows,
    make_df,
    get_physical_plan,
    make_user,
)


def tables(spark, messages, users):
    return make_df(spark, ARCHIVE_SCHEMA, messages), make_df(spark, USERS.schema, users)


def test_enrichment_drops_unknown_users_and_emits_one_row_per_match(spark):
    messages = [
        make_archive_row(None),
        make_archive_row(id="ANN"),
        make_archive_row(id=None),
    ]
    enriched = enrich_with_users(
        *tables(spark, messages, [make_user(), make_user(), make_user(id=None)])
    )
    assert_rows(
        enriched, [(*make_archive_row(None), "Ann", "ann@example.com", 100)] * 2
    )


def test_totals_count_message_once_per_user_row_and_keep_null_groups(spark):
    messages = [
        make_archive_row(T, 5),
        make_archive_row(T + 3599, None, app=None),
        make_archive_row(None, 9),
        make_archive_row(T, 9, id="stranger"),
    ]
    assert_rows(
        aggregate_hourly_totals(
            *tables(spark, messages, [make_user(), make_user(quota=None)])
        ),
        [
            (T, "chat", 10, APP_TOTAL),
            (T, None, None, APP_TOTAL),
            (T, "north", 10, ANTENNA_TOTAL),
            (T, "ann", 10, USER_TOTAL),
        ],
    )


def test_byte_totals_support_single_metric_type_and_custom_window(spark):
    metered = get_metered_messages(
        *tables(
            spark,
            [
                make_archive_row(T, 1),
                make_archive_row(T + 299, 2),
                make_archive_row(T + 300, 4),
            ],
            [make_user()],
        )
    )
    assert_rows(
        aggregate_byte_totals(metered, 300, [APP_TOTAL]),
        [(T, "chat", 3, APP_TOTAL), (T + 300, "chat", 4, APP_TOTAL)],
    )


def test_out_of_range_timestamp_is_treated_as_null(spark):
    messages = [
        make_archive_row(2**62, 500, filed=T),
        make_archive_row(-(2**63), 500, filed=T),
    ]
    assert_rows(aggregate_hourly_totals(*tables(spark, messages, [make_user()])), [])
    assert_rows(quota_breaches(*tables(spark, messages, [make_user()])), [])


def test_breach_requires_usage_strictly_above_quota(spark):
    messages = [
        make_archive_row(T, 100),
        make_archive_row(T + 3600, 101),
        make_archive_row(T + 7200, 150),
        make_archive_row(T + 7201, -50),
    ]
    assert_rows(
        quota_breaches(*tables(spark, messages, [make_user()])),
        [("ann@example.com", 101, 100, T + 3600)],
    )


def test_quota_breaches_group_usage_by_email_and_quota(spark):
    users = [
        make_user("a", 100, None),
        make_user("b", 100, None),
        make_user("c", 99, None),
        make_user("d", None, None),
    ]
    messages = [make_archive_row(T, 60, user_id) for user_id in "abcd"]
    assert_rows(quota_breaches(*tables(spark, messages, users)), [(None, 120, 100, T)])


def test_hourly_totals_scan_and_shuffle_messages_once(spark, awkward_export):
    export = Export(spark, awkward_export)
    plan = get_physical_plan(aggregate_hourly_totals(export.archive, export.users))
    assert plan.count("FileScan parquet [timestamp") == 1
    assert plan.count("Exchange hashpartitioning(timestamp") == 1
    assert "BroadcastHashJoin" in plan and "partial_sum" in plan and "year" not in plan


def test_quota_breaches_prune_unused_columns(spark, awkward_export):
    export = Export(spark, awkward_export)
    plan = get_physical_plan(quota_breaches(export.archive, export.users))
    assert "struct<timestamp:bigint,id:string,bytes:bigint>" in plan
    assert "struct<id:string,email:string,quota:bigint>" in plan
