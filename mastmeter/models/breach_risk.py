"""Predict the probability that a user exceeds their hourly quota on a given day.

The model is a logistic regression on features from the preceding days: breach frequency, peak quota utilisation and
activity level. It is trained on the observed outcomes of the last few days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from mastmeter.functions.clock import DAY, floor_to_window
from mastmeter.functions.numbers import sum_or_zero
from mastmeter.operators.metering import aggregate_usage_by_hour
from mastmeter.operators.users import get_max_quotas
from mastmeter.sources import files
from mastmeter.sources.scratch import Steps
from mastmeter.sources.versions import VersionedOutput

LOOKBACK_DAYS = 10
TRAINING_DAYS = 3


def _midnight_epoch_seconds(day: date) -> int:
    return (day - date(1970, 1, 1)).days * DAY


def _build_features(days_ago: Column, lookback_days: int) -> list[Column]:
    """Build feature aggregates over a user's daily usage. Only days with positive `days_ago` count, to avoid leakage."""
    peak = col("peak")
    quota = greatest("quota", lit(0)).cast("double")
    breached = (peak > col("quota")).cast("int")

    def daily_mean(value: Column, days: int = lookback_days) -> Column:
        return sum_or_zero(when(days_ago.between(1, days), value)) / days

    utilisation = daily_mean(
        least((greatest(peak, lit(0)) + 1.0) / (quota + 1), lit(1))
    )
    return [
        daily_mean(breached),
        daily_mean(breached, days=1),
        utilisation,
        log(utilisation + 0.01),
        daily_mean(lit(1)),
        log1p(daily_mean(col("messages"))),
        log1p(quota),
    ]


def _build_examples(
    messages: DataFrame,
    users: DataFrame,
    target_days: Sequence[int],
    lookback_days: int,
) -> DataFrame:
    """Build lookback `features` and a `breached` label per user with a quota and target day (midnight epoch seconds)."""
    messages_in_range = messages.where(
        col("timestamp").between(
            min(target_days) - lookback_days * DAY, max(target_days) + DAY - 1
        )
    )
    daily_usage = (
        aggregate_usage_by_hour(messages_in_range)
        .groupBy("id", floor_to_window("hour", DAY).alias("day"))
        .agg(F.max("bytes").alias("peak"), F.sum("messages").alias("messages"))
    )
    days_ago = (col("target") - col("day")) / DAY
    breached = count_if((days_ago == 0) & (col("peak") > col("quota"))) > 0
    return (
        get_max_quotas(users)
        .dropna()
        .join(daily_usage, "id", "left")
        .withColumn("target", explode(lit(list(target_days))))
        .groupBy("id", "quota", "target")
        .agg(
            array_to_vector(array(*_build_features(days_ago, lookback_days))).alias(
                "features"
            ),
            breached.alias("breached"),
        )
    )


def fit_breach_model(
    messages: DataFrame,
    users: DataFrame,
    day: date,
    output: VersionedOutput,
    training_days: int = TRAINING_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> None:
    """Train on the messages before the given UTC day and publish the model.

    Each user contributes one labelled example for each of the last `training_days`, with features from the preceding
    `lookback_days`. The value of `lookback_days` is saved with the model.
    """
    spark = messages.sparkSession
    target_days = [
        _midnight_epoch_seconds(day) - days_ago * DAY
        for days_ago in range(1, training_days + 1)
    ]
    label = col("breached").cast("double").alias("label")
    examples = _build_examples(messages, users, target_days, lookback_days).select(
        "features", label
    )
    # One all-zero example per class keeps the coefficients finite when the history is empty or has only one class.
    zero_vector = array_to_vector(
        array_repeat(lit(0.0), len(_build_features(lit(0), lookback_days)))
    )
    smoothing_examples = spark.range(0, 2, numPartitions=1).select(
        zero_vector.alias("features"), col("id").cast("double")
    )
    with Steps(spark, "breach-examples") as steps, output.publishing() as model_dir:
        regression = LogisticRegression(family="binomial", regParam=0.002, tol=1e-4)
        regression.fit(steps.save(examples.union(smoothing_examples))).save(model_dir)
        files.write_text(spark, f"{model_dir}/lookback_days", str(lookback_days))


def predict_breach_probabilities(
    model: VersionedOutput, messages: DataFrame, users: DataFrame, day: date
) -> DataFrame:
    """Return each user's breach `probability` for `day`, using only earlier messages, and the actual `breached` label."""
    model_dir = model.require_current()
    lookback_days = int(files.read_text(model.spark, f"{model_dir}/lookback_days"))
    predictions = LogisticRegressionModel.load(model_dir).transform(
        _build_examples(messages, users, [_midnight_epoch_seconds(day)], lookback_days)
    )
    return predictions.select(
        "id",
        "quota",
        "breached",
        vector_to_array("probability")[1].alias("probability"),
    )
