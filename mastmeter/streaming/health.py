"""Log health metrics for running streaming queries to a table."""

from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.listener import StreamingQueryProgress

from mastmeter.functions.numbers import sum_or_zero
from mastmeter.schemas import DOUBLE, TIMESTAMP, LONG, STRING, TableSpec, columns
from mastmeter.sources.tables import Table
from mastmeter.sources.topic import Topic
from mastmeter.streaming.speed_layer import batch_counts

HEALTH = TableSpec(
    columns(
        stream=STRING,
        batch_id=LONG,
        reported_at=TIMESTAMP,
        records=LONG,
        records_per_second=DOUBLE,
        duration_ms=LONG,
        backlog=LONG,
        watermark=TIMESTAMP,
        state_rows=LONG,
        late=LONG,
        unreadable=LONG,
        unknown_user=LONG,
        impossible_time=LONG,
        error=STRING,
    ),
    time_column="reported_at",
)


class HealthLog:
    """A stream listener that appends a row to a `HEALTH` table on each micro-batch and each failure."""

    def __init__(self, table: Table, topic: Topic):
        self._table = table
        self._topic = topic
        self._consumed: dict[str, int] = {}

    def on_batch(self, stream_name: str, progress: StreamingQueryProgress) -> None:
        # Spark counts a record once per plan branch that reads it, so the stream's own count takes precedence.
        counts = {"records": progress.numInputRows} | batch_counts(progress)
        self._consumed[stream_name] = (
            self._consumed_so_far(stream_name) + counts["records"]
        )
        watermark = progress.eventTime.get("watermark")
        self._append(
            {
                **counts,
                "stream": stream_name,
                "batch_id": progress.batchId,
                "reported_at": datetime.fromisoformat(progress.timestamp),
                "records_per_second": 1000
                * counts["records"]
                / max(progress.batchDuration, 1),
                "duration_ms": progress.batchDuration,
                "backlog": self._topic.backlog(
                    self._table.spark, progress.sources[0], self._consumed[stream_name]
                ),
                "watermark": watermark and datetime.fromisoformat(watermark),
                "state_rows": sum(
                    operator.numRowsTotal for operator in progress.stateOperators
                ),
            }
        )

    def on_failure(self, stream_name: str, error: Exception) -> None:
        # Strip the query plan from Spark's error message, as it can expose connection details.
        cause = str(error).partition("=== Streaming Query ===")[0].strip()
        self._append(
            {"stream": stream_name, "reported_at": datetime.now(UTC), "error": cause}
        )

    def _consumed_so_far(self, stream_name: str) -> int:
        if stream_name in self._consumed:
            return self._consumed[stream_name]
        return (
            self._table.read()
            .where(col("stream") == stream_name)
            .agg(sum_or_zero("records"))
            .first()[0]
        )

    def _append(self, row: dict) -> None:
        arrow_table = pa.Table.from_pylist([row], to_arrow_schema(HEALTH.schema))
        self._table.append(
            self._table.spark.createDataFrame(arrow_table, HEALTH.schema)
        )
