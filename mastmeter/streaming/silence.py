"""Alarms for antennas that stop reporting.

Both UDFs are closures, which Spark serializes by value, so executors don't need this package installed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mastmeter.functions.clock import HOUR, floor_to_window
from mastmeter.schemas import TIMESTAMP, STRING, TableSpec, columns
from mastmeter.sources.tables import Table
from mastmeter.streaming.intake import StreamSource, with_watermark
from mastmeter.streaming.runner import StreamRunConfig

# An alarm for an ongoing silence has a null resumed_at. If the antenna recovers, a second row records when.
SILENCE_ALARMS = TableSpec(
    columns(antenna_id=STRING, silent_since=TIMESTAMP, resumed_at=TIMESTAMP),
    key=("antenna_id", "silent_since", "resumed_at"),
    time_column="silent_since",
)


def start_silence_alarms(
    intake: StreamSource,
    table: Table,
    run: StreamRunConfig,
    patience: int = HOUR,
    is_complete: bool = False,
) -> StreamingQuery:
    """Append an alarm whenever an antenna has no metered messages for more than `patience` seconds.

    An alarm is held until the watermark passes that timeout, as a late message could still fill the gap. If the topic
    `is_complete` (a single backlog with no further data), gaps between messages are emitted immediately.
    """
    event_times = intake.known_messages().select(
        "antenna_id", "timestamp", floor_to_window("timestamp", patience).alias("slot")
    )
    intervals = event_times.mapInArrow(
        _make_pre_aggregator(), "antenna_id string, first long, last long"
    )
    alarms = (
        with_watermark(intervals, "last")
        .groupBy("antenna_id")
        .applyInPandasWithState(
            _make_silence_tracker(patience, is_complete),
            outputStructType="antenna_id string, silent_since long, resumed_at long",
            stateStructType="firsts array<long>, lasts array<long>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )
    timestamp_columns = {
        name: timestamp_seconds(name) for name in ("silent_since", "resumed_at")
    }
    return run.append_once(alarms.withColumns(timestamp_columns), table)


def get_silence_periods(alarms: DataFrame) -> DataFrame:
    """Collapse alarms to one row per silence period, with a null `resumed_at` if it is ongoing."""
    return alarms.groupBy("antenna_id", "silent_since").agg(
        F.max("resumed_at").alias("resumed_at")
    )


def _make_pre_aggregator() -> Callable:
    """Build a UDF that reduces timestamps to their min and max per antenna and slot before the shuffle.

    A slot is too short to contain a silence period, so none are missed.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(
                ["antenna_id", "slot"], use_threads=False
            )
            bounds = grouped.aggregate([("timestamp", "min"), ("timestamp", "max")])
            intervals = {
                "antenna_id": bounds["antenna_id"],
                "first": bounds["timestamp_min"],
                "last": bounds["timestamp_max"],
            }
            yield from pa.table(intervals).to_batches()

    return pre_aggregate


def _make_silence_tracker(patience: int, is_complete: bool) -> Callable:
    """Build the stateful UDF that emits an antenna's silence alarms.

    The state holds the activity intervals since the last confirmed silence. An event-time timeout detects the next one.
    """

    def update_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        (antenna_id,) = key
        new_intervals = [
            [batch["first"].to_numpy(), batch["last"].to_numpy()]
            for batch in batches
            if not state.hasTimedOut
        ]
        if antenna_id is None:
            # Messages with a null antenna are kept until here only to advance the watermark.
            return
        intervals = np.hstack(
            [*new_intervals, state.get] if state.exists else new_intervals
        )
        if state.exists:
            # Clamp to the start of the first stored interval, as everything before it is finalized.
            intervals = np.maximum(intervals, state.get[0][0])
        starts, ends = intervals[:, intervals[0].argsort()]
        last_seen = np.maximum.accumulate(ends)
        (gap_indices,) = np.nonzero(starts[1:] - last_seen[:-1] > patience)
        starts, ends = (
            starts[np.append(0, gap_indices + 1)].tolist(),
            last_seen[np.append(gap_indices, -1)].tolist(),
        )

        watermark_ms = state.getCurrentWatermarkMs()
        num_expired = (
            sum((end + patience) * 1000 < watermark_ms for end in ends)
            if watermark_ms
            else 0
        )
        num_confirmed = (
            len(gap_indices) if is_complete else min(num_expired, len(gap_indices))
        )
        state.update((starts[num_confirmed:], ends[num_confirmed:]))
        if num_expired < len(ends):
            state.setTimeoutTimestamp(
                max((ends[num_confirmed] + patience) * 1000, watermark_ms, 1)
            )
        if num_alarms := max(num_confirmed, num_expired):
            resumed_at = pd.array([*starts[1:], None][:num_alarms], "Int64")
            yield pd.DataFrame(
                {
                    "antenna_id": antenna_id,
                    "silent_since": ends[:num_alarms],
                    "resumed_at": resumed_at,
                }
            )

    return update_state
