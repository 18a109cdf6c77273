"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mastmeter.plans import (
    antennas,
    batch,
    deployment,
    live,
    predictions,
    quality,
    speed,
    traffic,
    upkeep,
    users,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in (
        speed,
        batch,
        deployment,
        live,
        upkeep,
        quality,
        users,
        traffic,
        antennas,
        predictions,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
