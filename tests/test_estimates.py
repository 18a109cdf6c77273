"""Compare approximate reports with exact results on edge-case data and on inputs that exceed sketch capacity."""

import math
from bisect import bisect_left, bisect_right

import pytest

from mastmeter.functions.sketches import distinct_estimate, distinct_sketch
from mastmeter.plans import live, sql, traffic
from mastmeter.reports import estimates
from tests.support import T, assert_rows, utc_datetime, query_duckdb, rows


@pytest.fixture(params=["awkward", "sf0.01"])
def export(request, awkward_export, data_root):
    return (
        awkward_export if request.param == "awkward" else f"{data_root}/{request.param}"
    )


def index_by_key(result, num_key_columns):
    result_rows = rows(result)
    rows_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in result_rows}
    assert len(rows_by_key) == len(result_rows)
    return rows_by_key


def is_near(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_users_per_antenna_and_hour(spark, export):
    exact_sql = f"""
        SELECT antenna_id, {sql.window_sql(3600)}, count(*), count(DISTINCT id) FROM {sql.DECODED_SQL}
        WHERE timestamp IS NOT NULL AND id IS NOT NULL AND antenna_id IS NOT NULL GROUP BY ALL"""
    actual = index_by_key(live.approx_antenna_users(spark, export), 2)
    expected = index_by_key(query_duckdb(export, exact_sql), 2)
    assert actual.keys() == expected.keys()
    for key, (message_count, user_count) in expected.items():
        assert actual[key][0] == message_count and is_near(actual[key][1], user_count)


def test_approx_daily_and_weekly_active_users(spark, export):
    exact_sql = f"""
        WITH uses AS (SELECT DISTINCT app, {sql.DAY_SQL} AS sent, id FROM usage_archive WHERE id IS NOT NULL)
        SELECT app, d.sent, count(DISTINCT id) FILTER (u.sent = d.sent), count(DISTINCT id)
        FROM (SELECT DISTINCT app, sent FROM uses) d JOIN uses u USING (app)
        WHERE u.sent BETWEEN d.sent - 6 AND d.sent GROUP BY ALL"""
    actual = index_by_key(traffic.approx_weekly_active_users(spark, export), 2)
    expected = index_by_key(query_duckdb(export, exact_sql), 2)
    assert actual.keys() == expected.keys()
    assert all(all(map(is_near, actual[key], expected[key])) for key in expected)


@pytest.mark.parametrize("count", [5_000, 200_000])
def test_distinct_estimate_is_independent_of_order_partitioning_and_duplicates(
    spark, count
):
    def estimate_distinct(ids_df):
        return ids_df.agg(distinct_estimate(distinct_sketch("id"))).first()[0]

    baseline = estimate_distinct(spark.range(0, count, numPartitions=1))
    assert is_near(baseline, count)
    assert (
        estimate_distinct(
            spark.range(count - 1, -1, -1, numPartitions=7).union(spark.range(count))
        )
        == baseline
    )


def test_size_quantiles_are_input_values_within_rank_tolerance(spark, export):
    sizes_sql = "SELECT app, list(bytes ORDER BY bytes) FROM usage_archive WHERE bytes IS NOT NULL GROUP BY app"
    actual = index_by_key(traffic.approx_message_size_quantiles(spark, export), 1)
    expected = index_by_key(query_duckdb(export, sizes_sql), 1)
    assert actual.keys() == expected.keys()
    for app, (values,) in expected.items():
        count, min_size, *quantiles, max_size = actual[app]
        assert (count, min_size, max_size) == (len(values), values[0], values[-1])
        for probability, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def assert_heavy_senders(actual, exact):
    assert actual and actual.keys() <= exact.keys()
    for key, (count, total) in exact.items():
        if key in actual:
            assert (
                count >= 0.001 * total
                and abs(actual[key][0] - count) <= 0.001 * total
                and actual[key][1] == total
            )
        else:
            assert count <= 0.002 * total


def test_approx_heavy_senders(spark, export):
    exact_sql = f"""
        SELECT {sql.DAY_SQL} AS sent, id, count(*), (sum(count(*)) OVER (PARTITION BY sent))::BIGINT
        FROM usage_archive WHERE timestamp IS NOT NULL AND id IS NOT NULL GROUP BY sent, id"""
    assert_heavy_senders(
        index_by_key(traffic.approx_heavy_senders(spark, export), 2),
        index_by_key(query_duckdb(export, exact_sql), 2),
    )


def test_heavy_senders_when_user_count_exceeds_sketch_capacity(spark):
    sender_expr = "CASE WHEN id % 480 = 0 THEN 'above' WHEN id % 1021 = 0 THEN 'below' ELSE string(id) END AS id"
    messages = spark.range(200_000).selectExpr(f"{T}L AS timestamp", sender_expr)
    exact = {
        (utc_datetime(T).date(), user_id): (count, 200_000)
        for user_id, count in rows(messages.groupBy("id").count())
    }
    assert_heavy_senders(index_by_key(estimates.find_heavy_senders(messages), 2), exact)


def test_weighted_sample_estimates_app_totals_within_error_bound(spark, export):
    threshold = estimates.SAMPLE_THRESHOLD
    exact_sql = f"""
        SELECT app, sum(bytes)::BIGINT, count(*) FILTER (bytes >= {threshold}) FROM usage_archive WHERE bytes > 0 GROUP BY 1"""
    result = traffic.usage_weighted_sample(spark, export)
    assert_rows(
        result.select("app", "bytes", "large_rows"),
        rows(query_duckdb(export, exact_sql)),
    )
    for _, total_bytes, large_rows, sampled_rows, estimated_bytes in rows(result):
        assert (
            sampled_rows >= large_rows
            and abs(estimated_bytes - total_bytes)
            <= 6 * math.sqrt(threshold * total_bytes) + 6 * threshold
        )


def test_weighted_sample_draws_duplicates_independently_and_is_deterministic(spark):
    messages = spark.range(60_007).selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS kind", "100L AS bytes"
    )
    sample = rows(estimates.draw_weighted_sample(messages, threshold=1000))
    assert 1800 < sum(kind == -1 for kind, *_ in sample) < 2200
    assert sum(weight for *_, weight in sample) == pytest.approx(6_000_700, rel=0.05)
    assert_rows(
        estimates.draw_weighted_sample(messages.repartition(7), threshold=1000), sample
    )
    assert sorted(
        rows(estimates.draw_weighted_sample(messages, threshold=1000, seed=1))
    ) != sorted(sample)
    assert estimates.draw_weighted_sample(messages, threshold=100).count() == 60_007


def test_size_quantiles_preserve_values_beyond_double_precision(spark):
    sizes = spark.range(1, 6, 2).selectExpr("'chat' AS app", f"id + {2**53} AS bytes")
    actual = (
        estimates.estimate_message_size_quantiles(sizes)
        .select("p50", "p95", "p99")
        .first()
    )
    assert tuple(actual) == (2**53 + 3, 2**53 + 5, 2**53 + 5)
