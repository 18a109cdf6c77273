"""Skew-resistant operators on ordered groups.

A plain window sorts each group in a single task, which fails for a hot key that holds a third of the data. Here the
caller splits the sort order into blocks, such as hourly buckets of a timestamp. Blocks are processed independently,
and only one or two rows per block are shuffled again to combine the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, row_number, struct

from mastmeter.operators.joins import null_safe_join


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1 in `place`. Each task keeps only its top `n` before shuffling."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(col("place") <= n)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group, as sorted by the `order` columns."""
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    last_rows = df.groupBy(*keys).agg(F.max(struct(*order, *value_cols)).alias("_last"))
    return last_rows.select(*keys, "_last.*").select(df.columns)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    blocks: Sequence[Column],
    carried: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of the `carried` columns from the group's preceding row, or null for its first row.

    `blocks` must be listed from finest to coarsest. `order` must have no ties within a group.
    """
    if not blocks:
        return df.withColumn(
            "previous",
            lag(struct(*carried)).over(Window.partitionBy(*keys).orderBy(*order)),
        )
    is_first_col = f"_begins_{len(blocks)}"
    is_last_col = f"_ends_{len(blocks)}"
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    lagged = (
        df.withColumn("_block", blocks[0])
        .withColumns(
            {
                "previous": lag(struct(*carried)).over(block_window),
                is_last_col: lead(lit(0)).over(block_window).isNull(),
            }
        )
        .withColumn(is_first_col, col("previous").isNull())
    )
    boundary_rows = lagged.where(col(is_first_col) | col(is_last_col)).select(
        *df.columns, is_first_col
    )
    first_rows = with_previous(boundary_rows, keys, order, blocks[1:], carried).where(
        col(is_first_col)
    )
    return (
        lagged.where(~col(is_first_col))
        .select(*df.columns, "previous")
        .unionByName(first_rows.drop(is_first_col))
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: str, block: Column, value_col: str
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `value_col` within the group, including the current row.

    `block` must be non-decreasing when rows are sorted by `order`.
    """
    bucketed = df.withColumn("_block", block)
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        bucketed.groupBy(*keys, "_block")
        .agg(F.sum(value_col).alias("_subtotal"))
        .select(
            *keys,
            "_block",
            coalesce(F.sum("_subtotal").over(preceding_blocks_window), lit(0)).alias(
                "_carried"
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return null_safe_join(bucketed, block_offsets, [*keys, "_block"]).select(
        *df.columns,
        (col("_carried") + F.sum(value_col).over(running_window)).alias(
            "running_total"
        ),
    )
