"""Plans for the models. Predictive models train on the archive's earlier days and are evaluated on its last days."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from mastmeter.models import abuse, breach_risk, load_forecast, next_antenna, segments
from mastmeter.plans.staging import ARCHIVE_START, create_versioned_output
from mastmeter.sources.export import Export

HOLDOUT_START = datetime(2021, 2, 19, tzinfo=UTC)
BREACH_DAY = date(2021, 2, 20)


def antenna_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each antenna's 90th-percentile load over a 48-hour holdout and return it with the actual load."""
    archive = Export(spark, data_dir).archive
    model_output = create_versioned_output(spark, "load-model")
    load_forecast.fit_load_model(archive, ARCHIVE_START, HOLDOUT_START, model_output)
    return load_forecast.backtest(model_output, archive, HOLDOUT_START, hours=48)


def quota_breach_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of an hourly quota breach on `BREACH_DAY` and return it with the outcome."""
    export = Export(spark, data_dir)
    model_output = create_versioned_output(spark, "breach-model")
    breach_risk.fit_breach_model(export.archive, export.users, BREACH_DAY, model_output)
    return breach_risk.predict_breach_probabilities(
        model_output, export.archive, export.users, BREACH_DAY
    )


def next_antenna_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out handover with its predicted destination antenna."""
    return next_antenna.backtest(Export(spark, data_dir).archive, HOLDOUT_START)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by app usage, as a basis for quota plans."""
    return segments.segment_users(
        Export(spark, data_dir).archive, create_versioned_output(spark, "segments")
    )


def user_abuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by how anomalous their traffic volume, active hours, app usage and mobility are."""
    export = Export(spark, data_dir)
    return abuse.compute_abuse_scores(export.archive, export.users)
