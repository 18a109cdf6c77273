"""Sums, ratios and exact percentiles."""

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, when


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def reaches_percentile(rank: Column, count: Column, percent: int) -> Column:
    """Check whether `rank` is at least `percent` percent of `count`, using exact integer arithmetic."""
    return rank.cast("long") * 100 >= count * percent


def percentile_by_group(keys: list[str], value_col: str, percent: int) -> Column:
    """Return the exact nearest-rank percentile of each row's group as a window expression.

    Each group is sorted in a single task, so use this on pre-aggregated data, such as one row per hour.
    """
    window = Window.partitionBy(*keys)
    meets_percentile = reaches_percentile(
        row_number().over(window.orderBy(value_col)), F.count("*").over(window), percent
    )
    return F.min(when(meets_percentile, col(value_col))).over(window)


def rank_with_implicit_zeros(
    keys: list[str], value_col: str, group_size: int
) -> Column:
    """Rank each row in ascending order among its group's `group_size` values, treating missing rows as zeros.

    Unassigned ranks belong to the implicit zeros, so idle periods are counted without generating rows for them.
    """
    window = Window.partitionBy(*keys)
    zeros_before = when(
        col(value_col) > 0, group_size - F.count("*").over(window)
    ).otherwise(0)
    return row_number().over(window.orderBy(value_col)) + zeros_before


def percentile_from_ranks(
    value_col: str, rank_col: str, group_size: int, percent: int
) -> Column:
    """Return an aggregate expression for the percentile of a group ranked by `rank_with_implicit_zeros`."""
    return coalesce(
        F.max(
            when(col(rank_col) == math.ceil(group_size * percent / 100), col(value_col))
        ),
        lit(0),
    )
