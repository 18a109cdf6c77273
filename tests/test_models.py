"""Test the models for holdout accuracy, data leakage and valid results on edge-case data."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from mastmeter.models import abuse, breach_risk, load_forecast, next_antenna, segments
from mastmeter.plans import predictions
from mastmeter.plans.sql import HANDOVERS_SQL
from mastmeter.plans.staging import ARCHIVE_START
from mastmeter.schemas import ARCHIVE_SCHEMA, USERS
from mastmeter.sources.export import Export
from mastmeter.sources.versions import VersionedOutput
from tests.support import (
    T,
    make_archive_row,
    assert_rows,
    utc_datetime,
    make_df,
    query_duckdb,
    rows,
    make_user,
)

HOUR, DAY = 3600, 86400
START = int(ARCHIVE_START.timestamp())
HELD_OUT = int(predictions.HOLDOUT_START.timestamp())
BREACH_DAY = HELD_OUT + DAY

ACTUAL_LOADS_SQL = f"""
SELECT a.antenna_id, start, coalesce(sum(bytes), 0)::BIGINT
FROM (SELECT DISTINCT antenna_id, unnest(range({HELD_OUT}, {HELD_OUT + 2 * DAY}, 3600)) AS start FROM usage_archive
      WHERE antenna_id IS NOT NULL AND timestamp >= {START} AND timestamp < {HELD_OUT}) a
LEFT JOIN usage_archive m ON m.antenna_id = a.antenna_id AND timestamp // 3600 * 3600 = start GROUP BY ALL"""

BREACHED_SQL = f"""
SELECT id, quota, coalesce(bool_or(usage > quota), false)
FROM (SELECT id, max(quota) AS quota FROM user_metadata WHERE id IS NOT NULL AND quota IS NOT NULL GROUP BY id)
LEFT JOIN (SELECT id, timestamp // 3600, sum(bytes) AS usage FROM usage_archive
           WHERE timestamp // {DAY} * {DAY} = {BREACH_DAY} GROUP BY ALL) USING (id)
GROUP BY ALL"""


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture
def model(spark, tmp_path):
    return VersionedOutput(spark, str(tmp_path / "model"))


def pinball_loss(actual, forecast):
    return np.where(actual > forecast, 9 * (actual - forecast), forecast - actual).sum()


def test_load_forecast_has_about_90_percent_coverage_and_beats_constant_baseline(
    spark, sample
):
    result = predictions.antenna_load_forecast(spark, sample)
    assert_rows(result.drop("forecast"), rows(query_duckdb(sample, ACTUAL_LOADS_SQL)))
    actual, forecast = np.array(rows(result.select("actual", "forecast"))).T
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    assert 0.8 <= (actual <= forecast).mean() <= 0.97

    training_sql = f"""
        SELECT coalesce(sum(bytes), 0)::BIGINT FROM usage_archive
        WHERE antenna_id IS NOT NULL AND timestamp >= {START} AND timestamp < {HELD_OUT}
        GROUP BY antenna_id, timestamp // 3600"""
    loads = [load for (load,) in rows(query_duckdb(sample, training_sql))]
    idle_loads = [0] * (len(actual) // 48 * 288 - len(loads))
    assert pinball_loss(actual, forecast) < pinball_loss(
        actual, np.quantile(loads + idle_loads, 0.9)
    )


def test_load_forecast_has_no_holdout_leakage(spark, awkward_export, model):
    archive = Export(spark, awkward_export).archive
    forecasts = []
    for messages in (archive, archive.where(col("timestamp") < HELD_OUT)):
        load_forecast.fit_load_model(
            messages, ARCHIVE_START, utc_datetime(HELD_OUT), model
        )
        forecasts.append(
            Counter(
                rows(load_forecast.forecast_loads(model, utc_datetime(HELD_OUT), 48))
            )
        )
    assert forecasts[0] == forecasts[1]
    backtest_df = load_forecast.backtest(model, archive, utc_datetime(HELD_OUT), 48)
    assert_rows(
        backtest_df.where("forecast >= 0").drop("forecast"),
        rows(query_duckdb(awkward_export, ACTUAL_LOADS_SQL)),
    )


def test_breach_probabilities_have_high_auc_and_beat_constant_baseline(spark, sample):
    result = predictions.quota_breach_prediction(spark, sample)
    assert_rows(result.drop("probability"), rows(query_duckdb(sample, BREACHED_SQL)))
    breached, probability = np.array(rows(result.select("breached", "probability"))).T
    pairwise_margins = probability[breached == 1][:, None] - probability[breached == 0]
    assert (pairwise_margins > 0).mean() + (pairwise_margins == 0).mean() / 2 >= 0.8
    assert ((probability - breached) ** 2).mean() < breached.var()


def test_breach_probabilities_have_no_target_day_leakage(spark, data_root, model):
    export = Export(spark, f"{data_root}/sf0.001")
    probabilities = []
    for messages in (
        export.archive,
        export.archive.where(col("timestamp") < BREACH_DAY),
    ):
        breach_risk.fit_breach_model(
            messages, export.users, predictions.BREACH_DAY, model
        )
        scored = breach_risk.predict_breach_probabilities(
            model, messages, export.users, predictions.BREACH_DAY
        )
        probabilities.append(dict(rows(scored.select("id", "probability"))))
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-9)


def test_breach_model_uses_only_training_and_lookback_days(spark, data_root, model):
    export = Export(spark, f"{data_root}/sf0.001")
    probabilities = []
    for messages in (
        export.archive,
        export.archive.where(col("timestamp") >= BREACH_DAY - 3 * DAY),
    ):
        args = messages, export.users, predictions.BREACH_DAY
        breach_risk.fit_breach_model(*args, model, training_days=1, lookback_days=2)
        probabilities.append(
            dict(
                rows(
                    breach_risk.predict_breach_probabilities(model, *args).select(
                        "id", "probability"
                    )
                )
            )
        )
    assert probabilities[0] == pytest.approx(probabilities[1], abs=1e-9)


def test_breach_probabilities_without_positive_training_labels(spark, awkward_export):
    result = predictions.quota_breach_prediction(spark, awkward_export).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_rows(
        result.drop("probability"), rows(query_duckdb(awkward_export, BREACHED_SQL))
    )


def get_holdout_predictions_and_baseline(spark, export):
    """Return sanity-checked holdout predictions and each antenna's most frequent destination in the training data."""
    handovers = rows(
        query_duckdb(
            export,
            f"SELECT id, timestamp, from_antenna, to_antenna FROM {HANDOVERS_SQL}",
        )
    )
    route_counts = Counter(
        (source, target)
        for _, timestamp, source, target in handovers
        if timestamp < HELD_OUT
    )
    baseline = dict(
        sorted(
            route_counts,
            key=lambda route: (-route_counts[route], route[1]),
            reverse=True,
        )
    )
    prediction_rows = rows(predictions.next_antenna_prediction(spark, export))
    assert Counter(row[:4] for row in prediction_rows) == Counter(
        handover for handover in handovers if handover[1] >= HELD_OUT
    )
    assert all(
        predicted != source and (predicted is None) == (source not in baseline)
        for _, _, source, _, predicted in prediction_rows
    )
    return prediction_rows, baseline


def test_next_antenna_accuracy_meets_most_frequent_baseline_within_tolerance(
    spark, sample
):
    prediction_rows, baseline = get_holdout_predictions_and_baseline(spark, sample)
    num_correct = sum(predicted == target for *_, target, predicted in prediction_rows)
    assert num_correct >= sum(
        baseline.get(source) == target for *_, source, target, _ in prediction_rows
    ) - 0.02 * len(prediction_rows)


def test_next_antenna_predictions_on_edge_case_data(
    spark, awkward_export, without_broadcasts
):
    assert get_holdout_predictions_and_baseline(spark, awkward_export)[0]


def test_frequent_user_route_overrides_global_route_but_single_handover_does_not(spark):
    handovers = [(f"user{i}", "home", "town") for i in range(60)]
    handovers += [("commuter", "home", "farm")] * 20 + [("visitor", "home", "farm")]
    routes = next_antenna.fit_route_model(
        make_df(spark, "id string, from_antenna string, to_antenna string", handovers)
    )
    positions = make_df(
        spark,
        "id string, from_antenna string",
        [(user_id, "home") for user_id in ("commuter", "visitor", "new")],
    )
    predictions_df = next_antenna.with_prediction(positions, routes).drop(
        "from_antenna"
    )
    assert_rows(
        predictions_df, [("commuter", "farm"), ("visitor", "town"), ("new", "town")]
    )


def test_route_table_has_global_default_and_per_user_overrides(spark):
    trips = [(f"user{i}", T, "town") for i in range(60)]
    trips += [("commuter", T - day * DAY, "farm") for day in range(20)]
    messages = [
        make_archive_row(timestamp, id=user_id, antenna_id="home")
        for user_id, timestamp, _ in trips
    ]
    messages += [
        make_archive_row(timestamp + 60, id=user_id, antenna_id=destination)
        for user_id, timestamp, destination in trips
    ]
    routes = next_antenna.build_route_table(make_df(spark, ARCHIVE_SCHEMA, messages))
    assert_rows(routes, [(None, "home", "town"), ("commuter", "home", "farm")])


def exact_profiles(export):
    usage_rows = rows(
        query_duckdb(
            export,
            "SELECT id, app FROM usage_archive WHERE id IS NOT NULL AND app IS NOT NULL",
        )
    )
    user_app_counts = Counter(usage_rows)
    user_counts = Counter(user_id for user_id, _ in usage_rows)
    app_counts = Counter(app for _, app in usage_rows)
    top_apps = sorted(app_counts, key=lambda app: (-app_counts[app], app))[:20]
    return {
        user_id: (count, [user_app_counts[user_id, app] / count for app in top_apps])
        for user_id, count in user_counts.items()
        if count >= 20
    }


@pytest.mark.parametrize("rich", [True, False], ids=["sample", "awkward"])
def test_users_are_assigned_to_nearest_stored_centroid(
    spark, sample, awkward_export, model, rich
):
    export = sample if rich else awkward_export
    actual = rows(segments.segment_users(Export(spark, export).archive, model))
    expected = exact_profiles(export)
    assert sorted(row[:2] for row in actual) == sorted(
        (user_id, count) for user_id, (count, _) in expected.items()
    )

    profiles = np.array([expected[user_id][1] for user_id, *_ in actual])
    labels, distances = np.array([row[2:] for row in actual]).T
    centroids = dict(rows(model.read().select("segment", "mean")))
    for label, centroid in centroids.items():
        assert centroid == pytest.approx(profiles[labels == label].mean(axis=0))
    assert distances == pytest.approx(
        np.linalg.norm(profiles - [centroids[label] for label in labels], axis=1)
    )
    min_distances = np.min(
        [
            np.linalg.norm(profiles - centroid, axis=1)
            for centroid in centroids.values()
        ],
        axis=0,
    )
    assert (distances <= min_distances + 1e-9).mean() >= 0.95
    if rich:
        assert sorted(centroids) == list(range(5))
        assert (distances**2).sum() <= 0.85 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def test_synthetic_abusers_score_highest_with_expected_main_signal(spark):
    rng = random.Random(2)

    def generate_usage(
        user_id,
        hours=(8, 18),
        apps=("chat", "maps"),
        antennas=("home", "town"),
        size=1000,
        burst=3,
    ):
        return [
            make_archive_row(
                START + day * DAY + hour * HOUR + second,
                size,
                user_id,
                rng.choice(apps),
                rng.choice(antennas),
            )
            for day in range(7)
            for hour in hours
            for second in range(rng.randint(burst, 2 * burst))
        ]

    abusive_usage = {
        "volume": generate_usage("volume", size=10**6, burst=40),
        "hours": generate_usage("hours", hours=(2, 3)),
        "apps": generate_usage("apps", apps=("tunnel", "relay")),
        "movement": generate_usage("movement", antennas=("home", "abroad")),
    }
    normal_usage = {f"user{i}": generate_usage(f"user{i}") for i in range(40)}
    messages = make_df(
        spark,
        ARCHIVE_SCHEMA,
        sum(
            {**abusive_usage, **normal_usage}.values(),
            generate_usage("stranger") + [make_archive_row(T)],
        ),
    )
    users = make_df(
        spark,
        USERS.schema,
        [
            make_user(user_id)
            for user_id in [*abusive_usage, *normal_usage, "user0", "silent"]
        ],
    )
    ranked = rows(
        abuse.compute_abuse_scores(messages, users)
        .orderBy(desc("score"))
        .select("id", "main_sign")
    )
    assert len(ranked) == 44
    assert set(ranked[:4]) == {(signal, signal) for signal in abuse.SIGNALS}


def test_every_known_sender_gets_finite_abuse_score_on_edge_case_data(
    spark, awkward_export
):
    senders_sql = "SELECT DISTINCT id FROM usage_archive JOIN user_metadata USING (id) WHERE timestamp IS NOT NULL"
    scores = predictions.user_abuse_scores(spark, awkward_export)
    assert_rows(scores.select("id"), rows(query_duckdb(awkward_export, senders_sql)))
    assert all(
        math.isfinite(score) and score >= 0 for (score,) in rows(scores.select("score"))
    )
