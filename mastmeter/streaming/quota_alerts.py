"""Streaming alerts, emitted once when an email address exceeds its hourly quota."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    min_by,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from mastmeter.functions.clock import HOUR, MINUTE, floor_to_window, window_start
from mastmeter.operators.joins import lookup
from mastmeter.operators.merge import KEY_COLUMN, append_missing, with_key
from mastmeter.operators.metering import (
    get_quota_accounts,
    filter_valid_timestamps,
    scale_bytes_by_copies,
)
from mastmeter.schemas import TIMESTAMP, LONG, STRING, TableSpec, columns
from mastmeter.sources.scratch import cached
from mastmeter.sources.tables import Period, Table
from mastmeter.streaming.intake import StreamSource
from mastmeter.streaming.runner import StreamRunConfig
from mastmeter.streaming.running_totals import RunningTotals

_ACCOUNT_HOUR_KEY = ("email", "quota", "timestamp")
_ACCOUNT_MINUTE_KEY = (*_ACCOUNT_HOUR_KEY, "minute")

QUOTA_ALERTS = TableSpec(
    columns(
        email=STRING, quota=LONG, timestamp=TIMESTAMP, alerted_at=TIMESTAMP, usage=LONG
    ),
    key=_ACCOUNT_HOUR_KEY,
    time_column="timestamp",
)

_RUNNING_TOTALS = TableSpec(
    columns(email=STRING, quota=LONG, timestamp=TIMESTAMP, bytes=LONG, batch_id=LONG),
    key=_ACCOUNT_HOUR_KEY,
    time_column="timestamp",
)


def start_quota_alerts(
    intake: StreamSource, table: Table, run: StreamRunConfig
) -> StreamingQuery:
    """Append an alert for each email, quota and hour whose running total strictly exceeds the quota.

    Totals are stored in a `RunningTotals` side table, so late messages are never dropped. Totals from previous
    micro-batches are combined with the current charges to find the exact arrival that breached the quota. Alerts are
    deduplicated against the output table.
    """
    messages = filter_valid_timestamps(intake.messages("arrived_at"), "id", "bytes")
    metered = scale_bytes_by_copies(
        lookup(
            messages,
            get_quota_accounts(intake.users),
            "id",
            find_hot=intake.hot_senders,
        )
    )
    hour = window_start("timestamp", HOUR)
    minute = floor_to_window(unix_seconds("arrived_at"), MINUTE)
    running_totals = RunningTotals(
        table.ledger("sums", _RUNNING_TOTALS), {"bytes": F.sum}
    )

    def write_batch(charges: DataFrame, batch_id: int) -> None:
        aggregations = F.sum("bytes").alias("net"), F.sum(
            greatest("bytes", lit(0))
        ).alias("rise")
        with cached(charges), cached(
            charges.groupBy(*_ACCOUNT_MINUTE_KEY).agg(*aggregations)
        ) as minute_totals:
            prior_totals = running_totals.table.read(
                Period.of(minute_totals, "timestamp")
            ).where(col("batch_id") < batch_id)
            with cached(
                _find_candidate_breach_minutes(minute_totals, prior_totals)
            ) as candidates:
                append_missing(
                    table,
                    _first_quota_breaches(
                        lookup(
                            with_key(charges, _ACCOUNT_MINUTE_KEY),
                            candidates,
                            KEY_COLUMN,
                        )
                    ),
                )
            running_totals.add(
                minute_totals.groupBy(*_ACCOUNT_HOUR_KEY).agg(
                    F.sum("net").alias("bytes")
                ),
                batch_id,
            )

    charge_stream = metered.select(
        "email",
        "quota",
        hour.alias("timestamp"),
        minute.alias("minute"),
        "arrived_at",
        "bytes",
    )
    return run.each_batch(charge_stream, write_batch)


def _find_candidate_breach_minutes(
    minute_totals: DataFrame, prior_totals: DataFrame
) -> DataFrame:
    """Return the arrival minutes that may contain the first quota breach, each with its `opening` total.

    Only the charges in these minutes need sorting. Rows from `prior_totals` have a null minute, so they sort first.
    """
    minute, net, opening, quota = map(col, ("minute", "net", "opening", "quota"))
    account_window = Window.partitionBy(*_ACCOUNT_HOUR_KEY)
    candidates = (
        minute_totals.unionByName(
            prior_totals.select(*_ACCOUNT_HOUR_KEY, col("bytes").alias("net")),
            allowMissingColumns=True,
        )
        .withColumn("opening", F.sum(net).over(account_window.orderBy(minute)) - net)
        .withColumn(
            "ends_over", F.min(when(opening + net > quota, minute)).over(account_window)
        )
        .where(
            (minute <= coalesce("ends_over", minute)) & (opening + col("rise") > quota)
        )
    )
    return with_key(candidates, _ACCOUNT_MINUTE_KEY).select(KEY_COLUMN, "opening")


def _first_quota_breaches(charges: DataFrame) -> DataFrame:
    """Return the first over-quota arrival per account and hour, given the charges in the candidate minutes."""
    cumulative_bytes = F.sum("bytes").over(
        Window.partitionBy(*_ACCOUNT_MINUTE_KEY).orderBy("arrived_at")
    )
    return (
        charges.groupBy(*_ACCOUNT_MINUTE_KEY, "opening", "arrived_at")
        .agg(F.sum("bytes").alias("bytes"))
        .withColumn("usage", col("opening") + cumulative_bytes)
        .where(col("usage") > col("quota"))
        .groupBy(*_ACCOUNT_HOUR_KEY)
        .agg(
            F.min("arrived_at").alias("alerted_at"),
            min_by("usage", "arrived_at").alias("usage"),
        )
    )
