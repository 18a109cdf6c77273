"""Approximate distinct counts in bounded memory using HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    when,
    xxhash64,
)

# 2^15 registers: at most 32 kB per sketch, with a standard error near 0.6%. Small sets use less memory and are exact.
_HLL_LG_CONFIG_K = 15


def distinct_sketch(value_col: str) -> Column:
    """Aggregate non-null values into a sketch. Values are hashed first because sketches ignore empty strings."""
    return hll_sketch_agg(
        when(col(value_col).isNotNull(), xxhash64(value_col)), _HLL_LG_CONFIG_K
    )


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate the number of distinct values in a sketch.

    An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself makes the estimate
    depend only on the set of values, so duplicates and partitioning don't affect it.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))
