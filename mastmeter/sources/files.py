"""File system helpers built on Hadoop's FileSystem API, so they work on any storage that Spark can read."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

ROWS_PER_FILE = 5_000_000

_REBALANCE_CONF_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled",
)
_STREAMING_AQE_CONF_KEY = "spark.sql.adaptive.streaming.stateless.enabled"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_local_filesystem(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on the local file system rather than in HDFS or an object store."""
    fs, _ = resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_last_modified(spark: SparkSession, folder: str) -> int | None:
    """Return the latest modification time of a directory's entries in epoch seconds, or None if it has none."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return max(
        (status.getModificationTime() // 1000 for status in statuses), default=None
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = resolve_hadoop_path(spark, f"{path}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, resolve_hadoop_path(spark, path)[1]):
        raise OSError(f"{path} could not be created")


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema, used in place of a missing directory or table."""
    return spark.range(0).select(
        [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def rebalance_for_write(rows: DataFrame, folders: list[str]) -> DataFrame:
    """Rebalance rows by the partition columns in `folders` to avoid writing many small files.

    Rebalancing coalesces small partitions and splits skewed ones. It requires adaptive query execution (AQE). Without
    AQE (as in a stateful micro-batch) each output partition would go to a single task, so the hint is skipped.
    """
    required_keys = (
        (*_REBALANCE_CONF_KEYS, _STREAMING_AQE_CONF_KEY)
        if rows.isStreaming
        else _REBALANCE_CONF_KEYS
    )
    can_split = all(
        rows.sparkSession.conf.get(key).lower() == "true" for key in required_keys
    )
    return rows.hint("rebalance", *folders) if can_split else rows


def create_partitioned_writer(
    rows: DataFrame, folders: list[str], rows_per_file: int = ROWS_PER_FILE
) -> DataFrameWriter:
    return rows.write.partitionBy(folders).option("maxRecordsPerFile", rows_per_file)


def overwrite_folders(
    rows: DataFrame, path: str, folders: list[str], gather: bool = True
) -> None:
    """Overwrite only the partitions present in `rows`. They are replaced only after all tasks succeed."""
    writer = create_partitioned_writer(
        rebalance_for_write(rows, folders) if gather else rows, folders
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
