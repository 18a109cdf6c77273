"""Split rows into contiguous shards of roughly equal size using a global prefix sum of row sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    greatest,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
)

from mastmeter.llm.documents import text_or_empty
from mastmeter.schemas import INT, LONG, columns
from mastmeter.session import get_shuffle_partitions
from mastmeter.sources.scratch import materialize

_PARTITION_OFFSETS_SCHEMA = columns(part=INT, rows_before=LONG, bytes_before=LONG)


def stored_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 for null) plus one byte for the trailing separator."""
    return octet_length(text_or_empty()).cast(LONG) + 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add `shard` (0 to `num_shards` - 1) and `slot`, the row's zero-based position within its shard.

    Rows are sorted by `order_by` and occupy consecutive ranges of length `size` (default: `stored_size`). Each goes to
    the shard containing its midpoint, so no shard deviates from the target size by more than the largest row.

    Nulls sort first, and ties and duplicate rows get consecutive slots. A size that is null or below 1 counts as 1.
    A row larger than the target shard size can leave shards empty, and empty input produces empty output. Existing
    `shard` and `slot` columns are replaced; all other columns are preserved.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    partitioned = _range_partition_with_offsets(
        df.drop("shard", "slot"), stored_size() if size is None else size, order_by
    )

    # Safe to collect: the totals and the offsets derived from them have only one row per partition.
    offsets, total_rows, total_size = [], 0, 0
    for partition_id, count, subtotal in sorted(
        partitioned.groupBy("part").agg(F.count("*"), F.sum("size")).collect()
    ):
        offsets.append((partition_id, total_rows, total_size))
        total_rows = total_rows + count
        total_size = total_size + subtotal

    twice_midpoint = (2 * (col("bytes_before") + col("end")) - col("size")).cast(
        "decimal(20, 0)"
    )
    assigned = partitioned.join(
        broadcast(spark.createDataFrame(offsets, _PARTITION_OFFSETS_SCHEMA)), "part"
    ).select(
        "row",
        call_function("div", twice_midpoint * num_shards, lit(2 * max(total_size, 1)))
        .cast(INT)
        .alias("shard"),
        (col("rows_before") + col("place")).alias("place"),
    )
    shard_starts = assigned.groupBy("shard").agg(F.min("place").alias("first"))
    slot = col("place") - col("first")
    return assigned.join(broadcast(shard_starts), "shard").select(
        "row.*", "shard", slot.alias("slot")
    )


def _range_partition_with_offsets(
    df: DataFrame, size: Column, order_by: Sequence[str]
) -> DataFrame:
    """Return each `row` with its range partition `part` and its row number `place` and cumulative size `end` within it.

    Range bounds are sampled and may differ between runs, so the result is materialized before it is used downstream.
    """
    sized = df.select(
        struct("*").alias("row"),
        greatest(size.cast(LONG), lit(1)).alias("size"),
        struct(*order_by).alias("rank"),
        # Salt with the source partition id so that a skewed sort key is split across several partitions.
        spark_partition_id().alias("origin"),
    )
    partitioned = sized.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), "rank", "origin"
    )
    window = (
        Window.partitionBy("part")
        .orderBy("rank", "origin")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = partitioned.withColumn("part", spark_partition_id()).select(
        "row",
        "size",
        "part",
        row_number().over(window).alias("place"),
        F.sum("size").over(window).alias("end"),
    )
    return materialize(with_offsets, "shards")


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents to a new directory partitioned by `shard`. Reading a shard's files by name gives slot order."""
    assigned = (
        assign_shards(docs, num_shards)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    assigned.write.partitionBy("shard").parquet(path)
