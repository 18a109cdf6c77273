"""Scratch storage in the cluster's shared checkpoint directory, where intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from mastmeter.session import is_local, session_settings
from mastmeter.sources import files

_TEMP_ROOT_CONF_KEY = "spark.mastmeter.temporaryScratch"
_LOCAL_ROOT_CONF_KEY = "spark.mastmeter.localScratch"

# By default, Spark keeps shuffle files until garbage collection finds them unused.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    if not spark.conf.get(_LOCAL_ROOT_CONF_KEY, None):
        temp_dir = tempfile.mkdtemp(prefix="mastmeter-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        spark.conf.set(_LOCAL_ROOT_CONF_KEY, f"file:{temp_dir}")
    return spark.conf.get(_LOCAL_ROOT_CONF_KEY)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under `spark.checkpoint.dir`."""
    parent = (
        spark.conf.get(_TEMP_ROOT_CONF_KEY, None)
        or f"{_get_scratch_root(spark).rstrip('/')}/mastmeter"
    )
    return f"{parent}/{label}-{uuid4().hex}"


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame in shared storage to truncate its lineage and give the optimizer its actual size."""
    return store(rows, new_scratch_path(rows.sparkSession, label))


class Steps:
    """Context manager that stores an iterative job's intermediate results in a scratch directory, deleted on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self.folder = new_scratch_path(spark, label)

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame for later steps and clean up its shuffle files."""
        with session_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            return store(rows, f"{self.folder}/{uuid4().hex}")

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *exc_info) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self.folder)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place all scratch paths created in the block under a temporary directory that is deleted on exit."""
    with Steps(spark, "temporary") as steps, session_settings(
        spark, {_TEMP_ROOT_CONF_KEY: steps.folder}
    ):
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
