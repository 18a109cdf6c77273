import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when, xxhash64

from mastmeter.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    null_safe_join,
    lookup,
)
from mastmeter.session import session_settings
from mastmeter.sources.scratch import store
from tests.support import assert_rows, make_df, get_physical_plan, rows


@pytest.mark.parametrize("threshold", ["10m", "-1"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, how, threshold):
    keys = ["hot"] * 300 + [None] * 100 + [f"k{i}" for i in range(400)]
    facts = make_df(
        spark, "n long, key string", [(i % 7, key) for i, key in enumerate(keys)]
    )
    dimension = make_df(
        spark,
        "key string, tag long",
        [("hot", 1), ("hot", 1), ("k5", 2), (None, 3), ("unused", 4)],
    )
    expected = facts.join(dimension, "key", how)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        actual = lookup(facts, dimension, "key", how)
        assert actual.columns[:2] == facts.columns
        assert ("Broadcast" in get_physical_plan(actual)) == (threshold != "-1")
        assert_rows(actual, rows(expected.select(actual.columns)))


@pytest.mark.parametrize("hot_key", ["gateway", None])
def test_lookup_distributes_duplicate_hot_key_rows_across_partitions(
    spark, without_broadcasts, hot_key
):
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id").cast("string"))
    facts = spark.range(0, 20_000, numPartitions=100).select(key.alias("key"))
    dimension = make_df(spark, "key string, tag long", [("gateway", 1)])
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        partition_counts = rows(
            lookup(facts, dimension, "key", "left")
            .groupBy(spark_partition_id())
            .count()
        )
    assert sum(count for _, count in partition_counts) == 20_000
    assert max(count for _, count in partition_counts) < 2_500


def test_find_hot_keys_returns_only_skewed_keys(spark):
    facts = make_df(
        spark,
        "key string",
        [("gateway",)] * 30 + [(None,)] * 30 + [(f"k{n % 8}",) for n in range(40)],
    )
    expected = facts.where("key IS NULL OR key = 'gateway'").select(xxhash64("key"))
    assert find_hot_keys(facts, "key") == {key_hash for (key_hash,) in rows(expected)}
    assert find_hot_keys(facts.where("false"), "key") == set()


def test_fits_broadcast_uses_row_size_not_file_size(spark, tmp_path):
    compressible_df = store(
        spark.range(2000).select(repeat(lit("x"), 1000).alias("text")),
        str(tmp_path / "small"),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert not fits_broadcast(compressible_df)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "3000000"}):
        assert fits_broadcast(compressible_df)


def test_null_safe_join_matches_null_keys(spark):
    left = make_df(spark, "key string, a long", [(None, 1), ("x", 2)])
    right = make_df(spark, "key string, b long", [(None, 3)])
    assert_rows(
        null_safe_join(left, right, ["key"], "left"), [(None, 1, 3), ("x", 2, None)]
    )
