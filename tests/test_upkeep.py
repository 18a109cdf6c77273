from dataclasses import replace

import pytest
from pyspark.sql.functions import raise_error

from mastmeter.jobs import archive_upkeep, erasure, metric_upkeep
from mastmeter.jobs.serving import DailyTotalsView
from mastmeter.jobs.user_edits import UserCdcTable, split_edit_log
from mastmeter.plans.upkeep import EDITED_USERS_SQL
from mastmeter.schemas import (
    APP_TOTAL,
    ARCHIVE_SCHEMA,
    METRICS,
    USER_EDIT_SCHEMA,
    USER_TOTAL,
    USERS,
)
from mastmeter.sources.archive import (
    filed_between,
    read_archive,
    write_archive,
    write_arranged,
)
from mastmeter.sources.export import Export
from mastmeter.sources.tables import ParquetTable
from mastmeter.sources.versions import VersionedOutput
from tests.support import (
    T,
    make_archive_row,
    assert_rows,
    utc_datetime,
    get_parquet_mtimes,
    make_df,
    make_message,
    get_physical_plan,
    query_duckdb,
    rows,
    make_user,
)

HOUR, DAY = 3600, 86400


@pytest.fixture
def output(spark, tmp_path):
    return VersionedOutput(spark, str(tmp_path / "output"))


@pytest.fixture
def users(spark):
    return make_df(spark, USERS.schema, [make_user()])


def test_compaction_bounds_the_files_and_a_second_one_removes_nothing(spark, output):
    messages = [make_archive_row(T + second) for second in range(5)] * 2 + [
        make_archive_row(None)
    ] * 2
    report = archive_upkeep.compact_archive(
        make_df(spark, ARCHIVE_SCHEMA, messages).repartition(6), output, rows_per_file=3
    )
    assert_rows(
        report.drop("year", "month", "day"), [(21, 10, 5, 5, 2), (None, 2, 2, 2, 1)]
    )
    again = archive_upkeep.compact_archive(
        read_archive(spark, output.current()), output
    )
    assert_rows(
        again.drop("year", "month", "day"), [(21, 5, 5, 5, 1), (None, 2, 2, 2, 1)]
    )


def test_a_failed_compaction_leaves_the_earlier_archive(spark, output):
    archive_upkeep.compact_archive(
        make_df(spark, ARCHIVE_SCHEMA, [make_archive_row()]), output
    )
    failing = read_archive(spark, output.current()).withColumn(
        "app", raise_error("boom").cast("string")
    )
    with pytest.raises(Exception, match="boom"):
        archive_upkeep.compact_archive(failing, output)
    assert_rows(read_archive(spark, output.current()), [make_archive_row()])


def test_repair_leaves_no_emptied_folder_and_a_second_one_moves_nothing(spark, output):
    archive = make_df(
        spark,
        ARCHIVE_SCHEMA,
        [
            make_archive_row(T),
            make_archive_row(T, filed=T + HOUR),
            make_archive_row(None, filed=T + HOUR),
        ],
    )
    report = archive_upkeep.repair_partitions(archive, output).drop(
        "year", "month", "day"
    )
    assert_rows(report, [(21, 1, 0, 1, 2), (22, 2, 2, 0, 0), (None, 0, 0, 1, 1)])
    assert not any("hour=22" in path for path in get_parquet_mtimes(output.current()))
    again = archive_upkeep.repair_partitions(
        read_archive(spark, output.current()), output
    )
    assert again.where("moved_out + moved_in > 0").isEmpty()


def test_retention_keeps_every_byte_as_the_cutoff_moves_and_a_repeat_writes_nothing(
    spark, output
):
    archive = make_df(
        spark,
        ARCHIVE_SCHEMA,
        [
            make_archive_row(T - 1, 1),
            make_archive_row(T, 2),
            make_archive_row(T + DAY, 4),
            make_archive_row(None, 8),
        ],
    )
    tiers = archive_upkeep.expire_messages(
        archive_upkeep.ArchiveTiers(archive), utc_datetime(T), output
    )
    written = get_parquet_mtimes(output.root)
    tiers = archive_upkeep.expire_messages(tiers, utc_datetime(T), output)
    assert get_parquet_mtimes(output.root) == written
    tiers = archive_upkeep.expire_messages(tiers, utc_datetime(T + DAY), output)
    assert_rows(tiers.summary, [(utc_datetime(T).date(), "ann", "chat", 2, 3)])
    assert_rows(tiers.raw, [make_archive_row(T + DAY, 4), make_archive_row(None, 8)])


@pytest.fixture
def personal_data(spark):
    return erasure.PersonalData(
        make_df(
            spark,
            ARCHIVE_SCHEMA,
            [
                make_archive_row(),
                make_archive_row(),
                make_archive_row(id=None),
                make_archive_row(id="ANN"),
            ],
        ),
        make_df(spark, USERS.schema, [make_user(), make_user(id=None)]),
        make_df(
            spark,
            METRICS.schema,
            [
                (utc_datetime(T), "ann", 1, USER_TOTAL),
                (utc_datetime(T), "ann", 2, APP_TOTAL),
            ],
        ),
    )


@pytest.fixture
def closure(spark):
    return make_df(
        spark,
        USER_EDIT_SCHEMA,
        [
            (1, utc_datetime(T), "delete", "ann", None, None, None),
            (2, utc_datetime(T - 1), "upsert", *make_user()),
        ],
    )


def test_erasure_removes_only_the_rows_of_the_account(
    spark, personal_data, closure, output
):
    erasure.erase_closed_accounts(personal_data, closure, output)
    kept = erasure.read_erased(spark, output.current())
    assert_rows(
        spark.read.parquet(f"{output.current()}/receipts"), [("ann", T, 2, 1, 1)]
    )
    assert_rows(kept.archive, [make_archive_row(id=None), make_archive_row(id="ANN")])
    assert_rows(kept.users, [make_user(id=None)])
    assert_rows(kept.hourly_metrics, [(T, "ann", 2, APP_TOTAL)])


def test_an_erasure_that_left_rows_behind_is_not_published(
    personal_data, closure, output, monkeypatch
):
    monkeypatch.setattr(erasure, "lookup", lambda facts, *_: facts)
    with pytest.raises(erasure.IncompleteErasureError):
        erasure.erase_closed_accounts(personal_data, closure, output)
    assert output.current() is None


def test_edits_give_the_same_users_backwards_and_twice(spark, awkward_export, tmp_path):
    export = Export(spark, awkward_export)
    table = UserCdcTable(spark, str(tmp_path))
    for portion in [*reversed(split_edit_log(export.edits, 3)), export.edits]:
        table.start_from(export.users)
        table.merge(portion)
    assert_rows(table.read(), rows(query_duckdb(awkward_export, EDITED_USERS_SQL)))
    rejected = rows(export.edits.where("id IS NULL"))
    assert rejected
    assert_rows(table.rejected.read(), rejected)


def test_a_user_who_is_provisioned_later_joins_the_edited_table_and_no_deleted_one_returns(
    spark, closure, tmp_path
):
    table = UserCdcTable(spark, str(tmp_path))
    for provisioned in (
        [make_user(), make_user(None)],
        [make_user(), make_user(None), make_user("bob")],
    ):
        table.start_from(make_df(spark, USERS.schema, provisioned))
        table.merge(closure)
    assert_rows(table.read().select("id"), [(None,), ("bob",)])


@pytest.fixture
def written_plans(monkeypatch):
    """The plan of each archive that an upkeep job writes."""

    def spy(rows, *arguments):
        plans.append(get_physical_plan(rows))
        write_arranged(rows, *arguments)

    plans = []
    for job in (archive_upkeep, erasure):
        monkeypatch.setattr(job, "write_arranged", spy)
    return plans


@pytest.fixture
def foldered(spark, tmp_path):
    filed = [
        make_archive_row(T - DAY),
        make_archive_row(T),
        make_archive_row(T),
        make_archive_row(T, filed=T + HOUR),
    ]
    write_archive(make_df(spark, ARCHIVE_SCHEMA, filed), f"{tmp_path}/archive")
    return read_archive(spark, f"{tmp_path}/archive")


def test_rows_that_stay_in_their_folder_are_not_shuffled(
    foldered, output, personal_data, closure, written_plans
):
    archive_upkeep.expire_messages(
        archive_upkeep.ArchiveTiers(foldered), utc_datetime(T), output
    )
    erasure.erase_closed_accounts(
        replace(personal_data, archive=foldered), closure, output
    )
    archive_upkeep.repair_partitions(foldered, output)
    assert [plan.count("partitioning(year") for plan in written_plans] == [0, 0, 1]
    assert written_plans[2].index("FileScan") < written_plans[2].index("Exchange")


def test_compacting_some_hours_opens_only_their_folders(
    foldered, output, written_plans
):
    report = archive_upkeep.compact_archive(
        filed_between(foldered, utc_datetime(T), utc_datetime(T + HOUR)), output
    )
    assert_rows(report.select("hour", "rows_before", "rows_after"), [(21, 2, 1)])
    assert "PartitionFilters: []" not in written_plans[0]


def test_compaction_merges_a_flood_of_one_message_before_the_shuffle(
    spark, output, written_plans
):
    archive_upkeep.compact_archive(
        make_df(
            spark,
            ARCHIVE_SCHEMA,
            [make_archive_row(T)] * 5000 + [make_archive_row(T, 2)] * 2,
        ),
        output,
    )
    assert written_plans[0].count("hashpartitioning(timestamp") == 1
    assert_rows(
        read_archive(spark, output.current()),
        [make_archive_row(T), make_archive_row(T, 2)],
    )


def test_consolidation_writes_a_table_that_is_already_consolidated(spark, output):
    stored = make_df(
        spark,
        METRICS.schema,
        [(utc_datetime(T), None, value, APP_TOTAL) for value in (1, 1, 2, None, None)],
    )
    assert_rows(
        metric_upkeep.consolidate_metrics(stored, output),
        [(T, None, 3, APP_TOTAL, 3, 2)],
    )
    written = ParquetTable(spark, output.current(), METRICS).read()
    assert_rows(
        metric_upkeep.deduplicate_and_sum_metrics(written),
        [(T, None, 3, APP_TOTAL, 1, 0)],
    )


def test_the_serving_view_can_be_queried_from_another_session_and_prunes_days(
    spark, users, inbox, tmp_path
):
    inbox.deliver(make_message(T, 2))
    served = DailyTotalsView(spark, f"{tmp_path}/served")
    served.store_archived(
        make_df(
            spark,
            ARCHIVE_SCHEMA,
            [make_archive_row(T, 1), make_archive_row(T - DAY, 4)],
        ),
        users,
    )
    served.publish_live("served", inbox.topic.records(spark), users)
    wanted = "SELECT batch_value, speed_value, value FROM global_temp.served WHERE id = 'ann' AND day = '2021-02-20'"
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(spark.sql(wanted))
    assert_rows(spark.newSession().sql(wanted), [(1, 2, 3)])
