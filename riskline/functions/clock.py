"""UTC time arithmetic that is independent of the session time zone.

Durations are integer microseconds, matching the precision of Spark timestamps.
"""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    nullif,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime.combine(day, time.min, timezone.utc)


def round_down(micros: Column, interval_micros: int) -> Column:
    """Floor `micros` to a multiple of `interval_micros`, including for values before the Unix epoch."""
    return micros - pmod(micros, lit(interval_micros))


def period_start(timestamp: Column | str, interval_micros: int) -> Column:
    """Truncate the timestamp to the start of its UTC-aligned period of length `interval_micros`."""
    return timestamp_micros(round_down(unix_micros(timestamp), interval_micros))


def shift_timestamp(timestamp: Column | str, offset_micros: Column | int) -> Column:
    """Shift the timestamp by `offset_micros`, which may be negative."""
    return timestamp_micros(unix_micros(timestamp) + offset_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        (round_down(unix_micros(timestamp), DAY) / DAY).cast("int")
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format as ISO 8601 in UTC, e.g. 2025-02-17T08:05:09.120000+00:00, omitting fractional seconds if zero."""
    micros_of_day = pmod(unix_micros(timestamp), lit(DAY))

    def format_part(unit: int, parent_unit: int, width: int) -> Column:
        return lpad(
            floor(micros_of_day % parent_unit / unit).cast("string"), width, "0"
        )

    time_of_day = concat_ws(
        ":",
        format_part(HOUR, DAY, 2),
        format_part(MINUTE, HOUR, 2),
        format_part(SECOND, MINUTE, 2),
    )
    fraction = nullif(format_part(1, SECOND, 6), lit("000000"))
    date_str = utc_date(timestamp).cast("string")
    return concat(
        date_str, lit("T"), concat_ws(".", time_of_day, fraction), lit("+00:00")
    )
