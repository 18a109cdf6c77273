"""Test report results and shuffle volume on large inputs."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from mastmeter.models import abuse, next_antenna
from mastmeter.operators.handovers import handovers
from mastmeter.operators.metering import find_hot_sender_keys
from mastmeter.reports import estimates, mobility, quality, quotas
from mastmeter.schemas import USERS
from mastmeter.sources import scratch
from tests.support import (
    T,
    assert_rows,
    utc_datetime,
    make_df,
    get_physical_plan,
    rows,
    make_user,
)

SENDERS = [f"user{number}" for number in range(40)]
MESSAGE_COUNT = 100_000


def count_shuffled_rows(node) -> int:
    """Return the total number of shuffle records written by an executed physical plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    children = node.children()
    return records_written + sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )


@pytest.fixture
def shuffled(monkeypatch):
    """Return a function that counts the rows shuffled for a DataFrame and for all intermediates stored earlier in the test."""
    counts, original_store = [], scratch.store

    def measure_shuffle(df):
        df.collect()
        counts.append(count_shuffled_rows(df._jdf.queryExecution().executedPlan()))
        return sum(counts)

    def measure_and_store(df, path):
        measure_shuffle(df)
        return original_store(df, path)

    monkeypatch.setattr(scratch, "store", measure_and_store)
    return measure_shuffle


@pytest.fixture
def commutes(spark):
    """Generate 2,500 one-byte messages per sender, ten seconds apart, switching between north and south every 500 messages."""
    return spark.range(MESSAGE_COUNT).selectExpr(
        f"{T} + id DIV 40 * 10 AS timestamp",
        "'chat' AS app",
        "concat('user', id % 40) AS id",
        "IF(id DIV 20000 % 2 = 0, 'north', 'south') AS antenna_id",
        "1L AS bytes",
    )


def test_resend_detection_avoids_full_shuffle(spark, commutes, shuffled):
    duplicates_df = commutes.where(col("timestamp") == T + 3600)
    users_df = make_df(
        spark,
        USERS.schema,
        [make_user(user_id, 360, f"{user_id}@example.com") for user_id in SENDERS],
    )
    result_df = quotas.find_false_breaches(commutes.union(duplicates_df), users_df)
    assert_rows(
        result_df,
        [(f"{user_id}@example.com", 360, T + 3600, 361, 360) for user_id in SENDERS],
    )
    assert 0 < shuffled(result_df) < MESSAGE_COUNT / 20


def test_hot_sender_is_deduplicated_when_its_hour_is_split_across_partitions(
    spark, without_broadcasts
):
    messages_df = spark.range(30_000).selectExpr(
        f"{T} + id DIV 10 AS timestamp",
        "IF(id % 2 = 0, 'chat', NULL) AS app",
        "'ann' AS id",
        "nullif(string(id % 5), '0') AS antenna_id",
        "1L AS bytes",
    )
    assert len(find_hot_sender_keys(messages_df)) == 1
    result_df = quotas.find_false_breaches(
        messages_df.union(messages_df),
        make_df(spark, USERS.schema, [make_user(quota=30_000)]),
    )
    assert_rows(result_df, [("ann@example.com", 30_000, T, 60_000, 30_000)])


def test_weighted_sample_filters_non_candidates_before_shuffle(commutes, shuffled):
    assert (
        0
        < shuffled(estimates.draw_weighted_sample(commutes, threshold=100))
        < MESSAGE_COUNT / 20
    )


@pytest.mark.parametrize("copies", ["1 + id % 3", "IF(id < 10, 300, 1 + id % 2)", "20"])
def test_weighted_sample_matches_sampling_each_duplicate_independently(spark, copies):
    messages_df = spark.range(4000).selectExpr(
        "nullif(id, 0) AS kind", "1 + id % 30 AS bytes", f"{copies} AS copies"
    )
    messages_df = messages_df.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    ).select("kind", "bytes")
    copy_index = (
        row_number().over(Window.partitionBy("kind").orderBy("bytes")).cast("long") - 1
    )
    sample_hash = pmod(
        xxhash64(lit(0), copy_index, "kind", "bytes", isnull("kind"), isnull("bytes")),
        lit(100),
    )
    expected_df = (
        messages_df.withColumn("draw", sample_hash)
        .where("draw < bytes")
        .select("kind", "bytes", lit(100))
    )
    assert_rows(
        estimates.draw_weighted_sample(messages_df, threshold=100), rows(expected_df)
    )


def test_unmetered_senders_are_aggregated_before_user_lookup(spark, commutes, shuffled):
    users_df = make_df(
        spark, USERS.schema, [make_user(user_id) for user_id in ["USER0", *SENDERS[2:]]]
    )
    result_df = quality.find_unmetered_senders(
        commutes,
        users_df,
        make_df(spark, USERS.schema, [make_user("user1"), make_user("silent")]),
    )
    totals = (2500, 2500, T, T + 24_990)
    assert_rows(
        result_df, [("user0", *totals, False, "USER0"), ("user1", *totals, True, None)]
    )
    assert 0 < shuffled(result_df) < MESSAGE_COUNT / 20
    # Spark may push a join below the aggregation, which would sort all of a sender's messages in one task.
    assert "Join" not in get_physical_plan(result_df)


def test_abuse_scoring_avoids_full_shuffle(spark, commutes, shuffled):
    result_df = abuse.compute_abuse_scores(
        commutes,
        make_df(spark, USERS.schema, [make_user(user_id) for user_id in SENDERS]),
    )
    assert_rows(
        result_df.select("id", "messages", F.round("score", 6)),
        [(user_id, 2500, 0) for user_id in SENDERS],
    )
    assert 0 < shuffled(result_df) < MESSAGE_COUNT / 20


@pytest.mark.parametrize("max_gap", [0, 1, 600])
def test_handovers_match_for_hot_and_regular_senders_at_block_boundaries(
    spark, max_gap
):
    boundaries = [
        -(2**63),
        2**63,
        *range(-(2**19), 2**19, 2**12),
        *range(2**20, 2**23, 2**17),
    ]
    offsets = [
        (-1, 0),
        (-600, 0),
        (-601, 0),
        (-1, 599),
        (-1, 600),
        (-300, 0, 0, 1, 601, 1202),
        (-2, -1, -1, 0),
    ]
    times = [
        boundary + offset
        for i, boundary in enumerate(boundaries)
        for offset in offsets[i % len(offsets)]
    ]
    trajectory = sorted(
        {
            (time, "abcc"[i % 4])
            for i, time in enumerate(times)
            if -(2**63) <= time < 2**63
        }
    )
    trajectory_df = make_df(spark, "timestamp long, antenna_id string", trajectory)
    hot_sender_df = trajectory_df.withColumn(
        "id", explode(array_repeat(lit("busy"), 40))
    )
    messages_df = trajectory_df.withColumn("id", lit("quiet")).union(hot_sender_df)
    assert len(find_hot_sender_keys(messages_df)) == 1
    expected = [
        (time, src, dst, time - prev_time)
        for (prev_time, src), (time, dst) in zip(trajectory, trajectory[1:])
        if src != dst and time - prev_time <= max_gap
    ]
    assert_rows(
        handovers(messages_df, max_gap),
        [
            (user_id, *handover)
            for user_id in ("busy", "quiet")
            for handover in expected
        ],
    )


def test_handover_rank_avoids_full_shuffle(commutes, shuffled):
    result_df = mobility.compute_handover_rank(commutes)
    assert_rows(
        result_df.withColumn("score", F.round("score", 6)),
        [("north", 80, 80, 0.5), ("south", 80, 80, 0.5)],
    )
    assert 0 < shuffled(result_df) < MESSAGE_COUNT / 20


def test_next_antenna_backtest_avoids_full_shuffle(commutes, shuffled):
    result_df = next_antenna.backtest(commutes, utc_datetime(T + 20_000))
    assert_rows(
        result_df,
        [(user_id, T + 20_000, "south", "north", "north") for user_id in SENDERS],
    )
    assert 0 < shuffled(result_df) < MESSAGE_COUNT / 20


def test_tracking_areas_avoid_full_shuffle(commutes, shuffled):
    result_df = mobility.tracking_areas(commutes, areas=2)
    assert_rows(result_df, [("north", 0, 60_000, 0, 160), ("south", 1, 40_000, 0, 160)])
    assert 0 < shuffled(result_df) < MESSAGE_COUNT / 20


def test_neighbour_relations_avoid_full_shuffle(commutes, shuffled):
    result_df = mobility.compute_neighbour_relations(commutes)
    assert_rows(
        result_df, [("north", "south", 80, 40, 10), ("south", "north", 80, 40, 10)]
    )
    assert 0 < shuffled(result_df) < MESSAGE_COUNT / 20


def test_mobility_zones_avoid_full_shuffle(commutes, shuffled):
    result_df = mobility.find_mobility_zones(commutes)
    assert_rows(result_df, [("north", "north", 2), ("south", "north", 2)])
    assert 0 < shuffled(result_df) < MESSAGE_COUNT / 20
