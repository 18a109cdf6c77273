"""Document spans, represented as zero-based, half-open intervals [`start`, `end`)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    zip_with,
)
from pyspark.sql.types import ArrayType

from mastmeter.llm.expressions import let
from mastmeter.schemas import LONG, columns

SPANS_TYPE = ArrayType(columns(start=LONG, end=LONG))


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def build_span_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build an Arrow list array in which row i holds the spans from `offsets[i]` to `offsets[i + 1]`."""
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    With starts and ends sorted independently, a merged span ends exactly where an end is less than the next start.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    return let(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge_sorted_bounds,
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return aggregate(
        spans, lit(0).cast(LONG), lambda acc, s: acc + s["end"] - s["start"]
    )
