"""Predict the destination antenna of a user's next handover.

The prediction is the most common destination from the current antenna, unless the user's own history outweighs it.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    min_by,
    struct,
    timestamp_seconds,
)

from mastmeter.functions.clock import epoch_seconds, valid_epoch_or_null
from mastmeter.operators.joins import lookup
from mastmeter.operators.network import HandoverGraph
from mastmeter.operators.sequences import top_per_group
from mastmeter.sources.scratch import materialize

# Weight of the global prior, as a pseudo-count of handovers per user.
_GLOBAL_PRIOR_WEIGHT = 30


@dataclass(frozen=True)
class RouteModel:
    """Global next-antenna predictions with per-user overrides.

    `crowd` (from_antenna, usual) holds the global defaults. `habits` (id, from_antenna, habitual) holds only the
    per-user predictions that differ from them.
    """

    crowd: DataFrame
    habits: DataFrame


def fit_route_model(handovers: DataFrame) -> RouteModel:
    """Fit the model, scoring each destination as the user's handover count plus its weighted share among all users."""
    user_counts = materialize(
        handovers.groupBy("id", "from_antenna", "to_antenna").agg(
            count("*").alias("own")
        ),
        "routes",
    )
    flows = materialize(
        user_counts.groupBy("from_antenna", "to_antenna").agg(
            F.sum("own").alias("flow")
        ),
        "flows",
    )
    default_routes = flows.groupBy("from_antenna").agg(
        min_by("to_antenna", struct(-col("flow"), "to_antenna")).alias("usual"),
        F.max("flow").alias("usual_flow"),
        F.sum("flow").alias("outflow"),
    )
    # Scores are relative to the most common destination's share, so a positive score beats the global default.
    penalty = _GLOBAL_PRIOR_WEIGHT * (col("usual_flow") - col("flow")) / col("outflow")
    route_key = struct("from_antenna", "to_antenna")
    penalties = lookup(flows, default_routes, "from_antenna").select(
        route_key.alias("route"), "usual", penalty.alias("handicap")
    )
    scored = lookup(
        user_counts.withColumn("route", route_key), penalties, "route"
    ).withColumn("score", col("own") - col("handicap"))
    top_routes = top_per_group(
        scored.where("score > 0"),
        ["id", "from_antenna"],
        [desc("score"), asc("to_antenna")],
        1,
    )
    user_overrides = top_routes.where(col("to_antenna") != col("usual"))
    return RouteModel(
        default_routes.select("from_antenna", "usual"),
        materialize(
            user_overrides.select(
                "id", "from_antenna", col("to_antenna").alias("habitual")
            ),
            "habits",
        ),
    )


def with_prediction(positions: DataFrame, model: RouteModel) -> DataFrame:
    """Add `predicted` to rows with `id` and `from_antenna`. It is null if the antenna had no outgoing handovers."""
    join_key = struct("id", "from_antenna").alias("place")
    joined = lookup(
        positions.select("*", join_key),
        model.habits.select(join_key, "habitual"),
        "place",
        "left",
    )
    joined = lookup(joined, model.crowd, "from_antenna", "left")
    return joined.select(
        *positions.columns, coalesce("habitual", "usual").alias("predicted")
    )


def build_route_table(messages: DataFrame) -> DataFrame:
    """Return all predictions as (id, from_antenna, predicted). Null-id rows apply to users without an override."""
    graph = HandoverGraph(messages)
    with graph.small_tasks():
        model = fit_route_model(
            graph.named(graph.handovers(), "from_antenna", "to_antenna")
        )
    user_overrides = model.habits.withColumnRenamed("habitual", "predicted")
    return user_overrides.unionByName(
        model.crowd.withColumnRenamed("usual", "predicted"), allowMissingColumns=True
    )


def backtest(messages: DataFrame, start: datetime) -> DataFrame:
    """Return the handovers from `start` onwards with predictions from a model trained only on earlier ones."""
    graph = HandoverGraph(messages)
    with graph.small_tasks():
        handovers = materialize(
            graph.named(graph.handovers().drop("gap"), "from_antenna", "to_antenna"),
            "handovers",
        )
    is_training = col("timestamp") < epoch_seconds(start)
    predictions = with_prediction(
        handovers.where(~is_training), fit_route_model(handovers.where(is_training))
    )
    return predictions.withColumn("timestamp", timestamp_seconds(valid_epoch_or_null()))
