"""Segment users by app usage with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    desc,
    lit,
    sqrt,
    when,
    zip_with,
)

from mastmeter.functions.numbers import sum_or_zero
from mastmeter.operators.joins import lookup
from mastmeter.sources.scratch import cached, materialize
from mastmeter.sources.versions import VersionedOutput


def segment_users(
    messages: DataFrame,
    output: VersionedOutput,
    num_segments: int = 5,
    num_apps: int = 20,
    min_messages: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return the `segment` and `distance` to its centroid for each user with at least `min_messages` messages.

    A user's profile is their share of messages in each of the `num_apps` most used apps. Each segment is published
    with its number of `users`, the selected `apps` and its `mean` profile, which follows the order of `apps`.
    """
    with cached(
        messages.dropna(subset=["id", "app"]).groupBy("id", "app").count()
    ) as counts:
        ranked_apps = (
            counts.groupBy("app")
            .agg(F.sum("count").alias("count"))
            .orderBy(desc("count"), "app")
        )
        top_apps = [row.app for row in ranked_apps.take(num_apps)]
        shares = (
            sum_or_zero(when(col("app") == app, col("count"))) / F.sum("count")
            for app in top_apps
        )
        profiles = counts.groupBy("id").agg(
            F.sum("count").alias("messages"),
            array(*shares).cast("array<double>").alias("profile"),
        )
        profiles = materialize(
            profiles.where(col("messages") >= min_messages), "profiles"
        )

    assignments = _cluster_profiles(profiles, num_segments, seed)
    mean = array(*(avg(col("profile")[index]) for index in range(len(top_apps)))).cast(
        "array<double>"
    )
    summary = assignments.groupBy("segment").agg(
        count("*").alias("users"), mean.alias("mean")
    )
    centroids = output.publish(
        summary.withColumn("apps", lit(top_apps).cast("array<string>"))
    )

    squared_diffs = zip_with(
        "profile", "mean", lambda share, mean_share: (share - mean_share) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    joined = lookup(assignments, centroids.select("segment", "mean"), "segment")
    return joined.select("id", "messages", "segment", distance.alias("distance"))


def _cluster_profiles(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    # Every iteration lowers the cost, so k-means converges to `tol`. Spark requires `maxIter`, but it is never reached.
    kmeans = KMeans(
        predictionCol="segment", k=num_segments, maxIter=2**31 - 1, tol=1e-3, seed=seed
    )
    return kmeans.fit(features_df).transform(features_df)
