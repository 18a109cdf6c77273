"""Time arithmetic on epoch seconds.

Everything here is UTC by construction: no expression consults the time zone of the session or of the machine.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofmonth,
    lit,
    month,
    pmod,
    timestamp_seconds,
    try_make_timestamp_ntz,
    unix_date,
    when,
    year,
)

MINUTE = 60
FIVE_MINUTES = 300
HOUR = 3600
DAY = 86400

# A timestamp can be any 64-bit number of seconds, but an instant is one of microseconds. On either side of 1970, these
# seconds are the whole days that instants can hold.
MAX_EPOCH_SECONDS = 2**63 // 10**6 // DAY * DAY


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_valid_epoch(seconds: Column | str = "timestamp") -> Column:
    """Whether the value is present and can be an instant at all."""
    return _to_column(seconds).between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS - 1)


def valid_epoch_or_null(seconds: Column | str = "timestamp") -> Column:
    """The value itself, or null where it can't be an instant."""
    return when(is_valid_epoch(seconds), _to_column(seconds))


def floor_to_window(seconds: Column | str, width: int) -> Column:
    """First epoch second of the epoch-aligned window of `width` seconds that holds the value."""
    return _to_column(seconds) - pmod(_to_column(seconds), lit(width))


def window_start(seconds: Column | str, width: int) -> Column:
    """`floor_to` as an instant."""
    return timestamp_seconds(floor_to_window(seconds, width))


def utc_day(seconds: Column | str = "timestamp") -> Column:
    return date_from_unix_date((floor_to_window(seconds, DAY) / DAY).cast("int"))


def hour_of_day(seconds: Column | str = "timestamp") -> Column:
    return (pmod(_to_column(seconds), lit(DAY)) / HOUR).cast("int")


def hour_partition_columns(seconds: Column | str = "timestamp") -> dict[str, Column]:
    """The year, month, day and hour under which a message of this time is filed; all null without a time."""
    moment = valid_epoch_or_null(seconds)
    day = utc_day(moment)
    return {
        "year": year(day),
        "month": month(day),
        "day": dayofmonth(day),
        "hour": hour_of_day(moment),
    }


def partition_start_seconds() -> Column:
    """First epoch second of the hour that a row's folder columns name; null if they name none."""
    wall_clock = try_make_timestamp_ntz("year", "month", "day", "hour", lit(0), lit(0))
    return (unix_date(wall_clock.cast("date")).cast("long") * 24 + col("hour")) * HOUR


def epoch_seconds(instant: datetime) -> int:
    if instant.utcoffset() is None:
        raise ValueError(
            f"{instant.isoformat()} has no UTC offset, so it names no instant"
        )
    return int(instant.replace(microsecond=0).timestamp())


def parse_hour(text: str) -> datetime:
    """Start of the UTC hour that holds an ISO 8601 time with any offset, such as 2021-02-20T21:00:00+01:00."""
    seconds = epoch_seconds(datetime.fromisoformat(text))
    return datetime.fromtimestamp(seconds - seconds % HOUR, UTC)


def parse_day(text: str) -> datetime:
    """Start of a UTC day that is written as 2021-02-20."""
    return datetime.combine(date.fromisoformat(text), time(), UTC)
