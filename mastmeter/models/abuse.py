"""Anomaly scores for detecting cloned and resold accounts.

These accounts are shared by several people, so they show high volume, activity at all hours, unusual apps, and rare
handovers between antennas. Each of these four signals is scored relative to other users.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from mastmeter.functions.clock import hour_of_day
from mastmeter.functions.numbers import sum_or_zero
from mastmeter.operators.joins import lookup
from mastmeter.operators.metering import (
    filter_valid_timestamps,
    aggregate_usage_by_hour,
)
from mastmeter.operators.network import HandoverGraph
from mastmeter.operators.users import get_max_quotas
from mastmeter.session import run_concurrently
from mastmeter.sources.scratch import Steps, materialize

SIGNALS = ("volume", "hours", "apps", "movement")

# Pseudo-count that shrinks each user's rarity towards the mean, so a few observations cannot produce a high score.
_PRIOR_OBSERVATIONS = 20

# Lower bound on a signal's spread, for when nearly all users have the same value. All signals are on a log scale.
_MIN_SPREAD = 0.1


def compute_abuse_scores(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per known user with a timestamped message: each signal's robust z-score (floored at zero),
    the combined `score`, and the strongest signal as `main_sign`, which is null if no signal exceeds its median.
    """
    signals = _compute_signals(filter_valid_timestamps(messages, "id"), users)
    quartiles = signals.agg(
        *(
            percentile_approx(signal, [0.25, 0.5, 0.75]).alias(signal)
            for signal in SIGNALS
        )
    ).first()
    z_scores = signals.withColumns(
        {
            signal: _positive_robust_z_score(signal, *quartiles[signal] or (0, 0, 0))
            for signal in SIGNALS
        }
    )
    score = sqrt(sum(col(signal) ** 2 for signal in SIGNALS))
    top_signal = greatest(
        *(
            struct(col(signal).alias("excess"), lit(signal).alias("sign"))
            for signal in SIGNALS
        )
    )
    return z_scores.withColumns(
        {"score": score, "main_sign": when(score > 0, top_signal["sign"])}
    )


def _positive_robust_z_score(
    signal: str, q1: float, median: float, q3: float
) -> Column:
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    return greatest(
        (col(signal) - median) / max((q3 - q1) / 1.349, _MIN_SPREAD), lit(0.0)
    )


def _compute_signals(messages: DataFrame, users: DataFrame) -> DataFrame:
    graph = HandoverGraph(messages)
    undirected_edge = struct(
        least("from_antenna", "to_antenna"), greatest("from_antenna", "to_antenna")
    )
    observations = {
        "hours": aggregate_usage_by_hour(messages).select(
            "id", hour_of_day("hour").alias("choice")
        ),
        "apps": messages.select("id", col("app").alias("choice")).dropna(),
        "movement": graph.handovers().select("id", undirected_edge.alias("choice")),
    }
    totals = messages.groupBy("id").agg(
        count("*").alias("messages"), sum_or_zero("bytes").alias("bytes")
    )
    volume = (log1p("messages") + log1p(greatest("bytes", lit(0)))) / 2
    signals = get_max_quotas(users).join(totals, "id").withColumn("volume", volume)
    with Steps(messages.sparkSession, "abuse") as steps, graph.small_tasks():

        def compute_signal(signal: str) -> DataFrame:
            return _compute_rarity(
                steps.save(observations[signal].groupBy("id", "choice").count())
            ).toDF("id", signal)

        for rarity in run_concurrently(
            messages.sparkSession,
            *(partial(compute_signal, signal) for signal in observations)
        ):
            signals = signals.join(rarity, "id", "left")
        return materialize(signals.fillna(0.0, list(observations)), "abuse-measures")


def _compute_rarity(counts: DataFrame) -> DataFrame:
    """Return, per id, the smoothed mean of how far the log user counts of its `choice` values fall below average."""
    popularity = counts.groupBy("choice").agg(
        log(count("*")).alias("commonness"), count("*").alias("users")
    )
    mean_log_users = (
        popularity.agg(
            F.sum(col("commonness") * col("users")) / F.sum("users")
        ).first()[0]
        or 0.0
    )
    total_rarity = F.sum(col("count") * (mean_log_users - col("commonness")))
    return (
        lookup(counts, popularity, "choice")
        .groupBy("id")
        .agg(total_rarity / (F.sum("count") + _PRIOR_OBSERVATIONS))
    )
