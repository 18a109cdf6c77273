"""Approximate reports that trade a known error bound for bounded memory or a compact stored summary."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    greatest,
    hll_union_agg,
    inline,
    isnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from mastmeter.functions.clock import utc_day
from mastmeter.functions.sketches import distinct_estimate, distinct_sketch
from mastmeter.operators.joins import null_safe_join
from mastmeter.operators.metering import filter_valid_timestamps
from mastmeter.sources.files import overwrite_folders

# Messages of at least this many bytes are always in the weighted sample.
SAMPLE_THRESHOLD = 200_000

_DUPLICATE_SKEW_THRESHOLD = 1000

# These only control how many rows are filtered out before the shuffle. They never change the resulting sample.
_MAX_HOT_ROWS = 1000
_MAX_PREFILTER_DRAWS = 16


def store_user_sketches(messages: DataFrame, path: str) -> DataFrame:
    """Write a distinct-user sketch per app for each day in the messages, and return the sketches of all stored days."""
    by_app_day = filter_valid_timestamps(messages, "id", "app").groupBy(
        "app", utc_day().alias("day")
    )
    sketches = by_app_day.agg(distinct_sketch("id").alias("users"))
    overwrite_folders(sketches, path, ["day"])
    return messages.sparkSession.read.schema(sketches.schema).parquet(path)


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate each app's daily and trailing seven-day active users, using only the sketches."""
    daily_estimate = when(col("age") == 0, distinct_estimate("users"))
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy("app", date_add("day", "age").alias("day"))
        .agg(
            F.max(daily_estimate).alias("daily_users"),
            distinct_estimate(hll_union_agg("users")).alias("weekly_users"),
        )
        .where(col("daily_users").isNotNull())
    )


def estimate_message_size_quantiles(
    messages: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each app's p50, p95 and p99 message size, with a normalized rank error below `rank_error`.

    A KLL sketch stores 64-bit values losslessly, so each estimate is a value observed for that app. With
    k = 8 / `rank_error`, the error is within half that bound with 99% confidence.
    """
    summaries = (
        messages.where(col("bytes").isNotNull())
        .groupBy("app")
        .agg(
            F.count("*").alias("messages"),
            F.min("bytes").alias("min_bytes"),
            kll_sketch_agg_bigint("bytes", int(8 / rank_error)).alias("sketch"),
            F.max("bytes").alias("max_bytes"),
        )
    )
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = (
        kll_sketch_get_quantile_bigint("sketch", lit(q)).alias(name)
        for name, q in quantiles.items()
    )
    return summaries.select("app", "messages", "min_bytes", *estimates, "max_bytes")


def find_heavy_senders(messages: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all users who sent more than `share` of a day's messages, and none who sent less than half that share.

    A frequent-items sketch with 20 / share counters has an error below a fifth of the share, so a cutoff at three
    quarters of the share satisfies both guarantees.
    """
    top_senders = expr(f"approx_top_k(id, {int(2 / share)}, {int(20 / share)})")
    return (
        filter_valid_timestamps(messages, "id")
        .groupBy(utc_day().alias("day"))
        .agg(top_senders.alias("top"), F.count("*").alias("day_messages"))
        .select("day", inline("top").alias("id", "messages"), "day_messages")
        .where(col("messages") > col("day_messages") * (0.75 * share))
    )


def draw_weighted_sample(
    messages: DataFrame, threshold: int = SAMPLE_THRESHOLD, seed: int = 0
) -> DataFrame:
    """Sample each message with probability min(1, bytes / threshold), adding a `weight` that makes sums unbiased.

    Sampling hashes the row's content, its index among identical rows and the seed. Duplicates are therefore sampled
    independently, and the result is deterministic regardless of row order or task retries.
    """
    # The hash ignores nulls, so include a null indicator for each column.
    hash_cols = [*messages.columns, *map(isnull, messages.columns)]

    def is_sampled(index: Column) -> Column:
        return pmod(
            xxhash64(lit(seed), index.cast("long"), *hash_cols), lit(threshold)
        ) < col("bytes")

    candidates = _prefilter_sample_candidates(
        messages.where(col("bytes") > 0), xxhash64(*hash_cols), is_sampled
    )
    sampled = _with_duplicate_index(candidates).where(is_sampled(col("copy")))
    return sampled.select(
        *messages.columns, greatest("bytes", lit(threshold)).alias("weight")
    )


def _prefilter_sample_candidates(
    df: DataFrame, row_hash: Column, is_sampled: Callable[[Column], Column]
) -> DataFrame:
    """Drop rows for which no duplicate can be sampled, so that only their hashes are shuffled.

    Counting hashes gives an upper bound on the duplicate count of all but the most frequent rows. Each duplicate index
    below that bound is then tested map-side. Hash collisions can only raise the bound.
    """
    counts = dict(
        df.groupBy(row_hash.alias("digest"))
        .count()
        .orderBy(desc("count"))
        .take(_MAX_HOT_ROWS)
    )
    max_copies = min(counts.values(), default=0)
    if max_copies > _MAX_PREFILTER_DRAWS:
        return df
    is_candidate = row_hash.isin(
        sorted(value for value, count in counts.items() if count > max_copies)
    )
    for duplicate_index in range(max_copies):
        is_candidate |= is_sampled(lit(duplicate_index))
    return df.where(is_candidate)


def _with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add `copy`, a zero-based index among identical rows. Large groups are split across tasks to avoid skew."""
    copies, start = col("count"), col("start")
    groups = df.groupBy(df.columns).count()
    chunks = (
        groups.where(copies > _DUPLICATE_SKEW_THRESHOLD)
        .withColumn(
            "start", explode(sequence(lit(0), copies - 1, sqrt(copies).cast("long")))
        )
        .withColumn("end", least(start + sqrt(copies).cast("long"), copies))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "start")
    )
    small_groups = groups.where(copies <= _DUPLICATE_SKEW_THRESHOLD).withColumns(
        {"start": lit(0), "end": copies}
    )
    return small_groups.unionByName(chunks).select(
        *df.columns, explode(sequence(start, col("end") - 1)).alias("copy")
    )


def evaluate_sample_accuracy(
    messages: DataFrame, sample: DataFrame, threshold: int = SAMPLE_THRESHOLD
) -> DataFrame:
    """Compare each app's exact byte total with the estimate from a sample produced by `draw_weighted_sample`."""
    exact = (
        messages.where(col("bytes") > 0)
        .groupBy("app")
        .agg(
            F.sum("bytes").alias("bytes"),
            count_if(col("bytes") >= threshold).alias("large_rows"),
        )
    )
    estimated = sample.groupBy("app").agg(
        F.count("*").alias("sampled_rows"), F.sum("weight").alias("estimated_bytes")
    )
    return null_safe_join(exact, estimated, ["app"], "left").fillna(
        {"sampled_rows": 0, "estimated_bytes": 0}
    )
