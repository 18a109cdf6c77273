"""Joins that handle skewed keys and tables too large to broadcast."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from mastmeter.session import get_shuffle_partitions, get_conf_bytes

# Fraction of rows sampled to detect hot keys. This only affects partitioning, never the result.
_SKEW_SAMPLE_FRACTION = 0.01

# Maximum number of keys to salt. Any other key holds under 0.1% of the rows and is left to adaptive query execution.
_MAX_HOT_KEYS = 1000

# Salts are hash-partitioned, so several per task are needed to balance the load.
_SALTS_PER_TASK = 4

# Spark's default is lower because it applies to compressed file sizes, whereas this applies to measured row sizes.
_DEFAULT_BROADCAST_LIMIT = "64m"
_BYTES_PER_FIELD = 16

# Returns a fact table's hot key hashes (see `find_hot_keys`). Only called when a shuffle join is needed.
HotKeyFinder = Callable[[], set[int]]


@dataclass(frozen=True)
class SkewThreshold:
    """A key is hot if its row count exceeds both `rows` and `tasks` times the average shuffle partition size."""

    tasks: float
    rows: int = 0


SALTING_THRESHOLD = SkewThreshold(tasks=0.5)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes, using the session's threshold if set. Negative disables broadcasting."""
    return get_conf_bytes(
        spark, "spark.sql.autoBroadcastJoinThreshold", _DEFAULT_BROADCAST_LIMIT
    )


def estimate_row_bytes(*columns: str) -> Column:
    """Estimate the in-memory size of the given columns for each row."""
    return octet_length(struct(*columns).cast("string")) + _BYTES_PER_FIELD * len(
        columns
    )


def measure_size_bytes(df: DataFrame) -> int:
    return df.agg(F.sum(estimate_row_bytes(*df.columns))).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the uncompressed size of `df` is within `get_broadcast_limit`.

    Spark's estimate is unreliable: database tables have none, and a Parquet file can be far smaller than its rows.
    """
    limit = get_broadcast_limit(df.sparkSession)
    return limit >= 0 and measure_size_bytes(df) <= limit


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample enough rows for `find_hot_keys` to detect skew."""
    return df.sample(_SKEW_SAMPLE_FRACTION, seed=0)


def find_hot_keys(
    df: DataFrame, key: str, threshold: SkewThreshold = SALTING_THRESHOLD
) -> set[int]:
    """Return the hashes of the keys whose row counts exceed `threshold`."""
    counts = df.select(xxhash64(key).alias("hash")).rollup("hash").count()
    top_counts = dict(counts.orderBy(desc("count")).take(_MAX_HOT_KEYS + 1))
    rows_per_partition = top_counts.pop(None, 0) / get_shuffle_partitions(
        df.sparkSession
    )
    return {
        key_hash
        for key_hash, count in top_counts.items()
        if count > max(threshold.tasks * rows_per_partition, threshold.rows)
    }


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    small: bool = False,
    find_hot: HotKeyFinder | None = None,
) -> DataFrame:
    """Equi-join a large, possibly skewed or streaming fact table with a dimension of any size.

    `how` is inner, left, left_semi or left_anti. The result has the columns of `facts`, followed by the remaining
    dimension columns. The dimension is broadcast if its measured size allows; otherwise a shuffle join is used, with
    hot keys salted. Set `small` to skip the size check when the dimension is known to be within
    `get_broadcast_limit`. Streams can't be sampled for hot keys, so they require `find_hot`.
    """
    if facts.isStreaming and find_hot is None:
        raise ValueError("a stream's lookup needs find_hot")
    if small or fits_broadcast(dimension):
        joined = facts.join(broadcast(dimension), key, how)
    else:
        hot_keys = (
            find_hot()
            if find_hot
            else find_hot_keys(sample_for_skew(facts.select(key)), key)
        )
        joined = salted_join(facts, dimension, key, how, hot_keys)
    return joined.select(
        *facts.columns, *(name for name in joined.columns if name not in facts.columns)
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    hot_keys: set[int],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Join with hot keys salted, spreading their fact rows across all tasks and replicating their dimension rows.

    `extra_keys` lists additional equi-join columns.
    """
    if not hot_keys:
        return join_with_hash_prefix(facts, dimension, [key, *extra_keys], how)
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    salts_per_key = when(xxhash64(key).isin(sorted(hot_keys)), num_salts).otherwise(1)
    # The input partition id spreads out duplicate rows. Unlike a random number, it is stable across task retries.
    salted_facts = facts.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), *facts.columns), salts_per_key)
    )
    replicated_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return join_with_hash_prefix(
        salted_facts, replicated_dimension, [key, *extra_keys, "_salt"], how
    ).drop("_salt")


def join_with_hash_prefix(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with a hash as the leading join key, which sorts much faster than strings or structs.

    Each key must have the same type on both sides.
    """
    left, right = (side.withColumn("_hash", xxhash64(*keys)) for side in (left, right))
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping one copy of the key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
