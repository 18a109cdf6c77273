"""Spark session setup for the CLI. Library functions work with any session they are given."""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The default, INT96, has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_SETTINGS = {
    # Listing local directories is faster than launching a Spark job for partition discovery.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Local files are cheap to open, so even a table of a few megabytes is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "512k",
    # On small data, codegen takes longer than execution. Micro-batches and iterations reuse the same code, so cache it.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Sorting messages takes about 20x their Parquet size. These limits keep a sort within a task's memory.
_SORTABLE_SPLIT_BYTES = 16 * 2**20
_SORTABLE_MESSAGES = 1_500_000


def create_cluster_session(app_name: str) -> SparkSession:
    """Create a session that takes its master, memory and shuffle partition count from spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS).getOrCreate()


def create_local_session(
    app_name: str,
    cores: int,
    settings: Mapping[str, str] | None = None,
    memory: str = "8g",
) -> SparkSession:
    """Create a local-mode session for experiments and tests."""
    resource_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    conf = {**_SETTINGS, **_LOCAL_SETTINGS, **resource_settings, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name)
        .master(f"local[{cores}]")
        .config(map=conf)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, key: str, default: str) -> int:
    """Read a size setting such as 64m and return it in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key, default).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the input split size for actions run in this context, so that tasks can sort without spilling."""
    key = "spark.sql.files.maxPartitionBytes"
    return session_settings(
        spark,
        {key: str(min(get_conf_bytes(spark, key, "128m"), _SORTABLE_SPLIT_BYTES))},
    )


@contextmanager
def small_tasks(spark: SparkSession, messages: int) -> Iterator[None]:
    """Apply `use_small_splits` and set enough shuffle partitions to process `messages` rows without spilling."""
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(messages / _SORTABLE_MESSAGES)
    )
    with use_small_splits(spark), session_settings(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently to keep the cluster busy, and return their results.

    If any action fails, the others still run to completion before the first error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
