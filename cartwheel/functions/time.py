"""Time-zone independent helpers for local wall-clock and UTC timestamps.

`event_time` and `updated_at` are TIMESTAMP_NTZ (local wall clock, no zone);
`ingested_at` and `received_at` are instants (TIMESTAMP). The jobs must give
the same answer whatever `spark.sql.session.timeZone` is, so conversions
between the two go through epoch microseconds instead of casts, which would
apply the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


MICROS_PER_DAY = 86_400_000_000


def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp, read as UTC.

    Built from the date and clock fields, which Spark reads from a
    TIMESTAMP_NTZ without any zone; `timestamp_diff` and casts would go through
    the session zone and shift across daylight-saving changes.
    """
    return (
        F.unix_date(F.to_date(col)).cast("long") * MICROS_PER_DAY
        + F.hour(col).cast("long") * 3_600_000_000
        + F.minute(col).cast("long") * 60_000_000
        + (F.extract(F.lit("SECOND"), col) * 1_000_000).cast("long")
    )


def ntz_as_utc_instant(col: Column) -> Column:
    """The instant whose UTC wall clock equals the given TIMESTAMP_NTZ."""
    return F.timestamp_micros(ntz_micros(col))


def instant_as_utc_ntz(col: Column) -> Column:
    """The UTC wall clock of an instant, as TIMESTAMP_NTZ (adding to an NTZ value uses no zone)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), _ntz_epoch())


def lateness_micros(ingested: Column, event_time: Column) -> Column:
    """How long after its (UTC-read) event time a row was ingested, in microseconds."""
    return F.unix_micros(ingested) - ntz_micros(event_time)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from `start` to `end` (wall-clock timestamps), truncated toward zero."""
    diff = ntz_micros(end) - ntz_micros(start)
    secs = F.call_function("div", F.abs(diff), F.lit(1_000_000))
    return F.when(diff < 0, -secs).otherwise(secs).cast("bigint")


def day_text(col: Column, pattern: str) -> Column:
    """Format the calendar date of a timestamp (month or weekday names, 'yyyy-MM', ...).

    Formatting the date rather than the timestamp keeps the result independent
    of the session time zone.
    """
    return F.date_format(F.to_date(col), pattern)


def month_start(col: Column) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(col), "month")


def week_start(col: Column) -> Column:
    """The Monday on or before the date of a timestamp or date."""
    return F.date_trunc("week", F.to_date(col).cast("timestamp_ntz")).cast("date")


def months_index(col: Column) -> Column:
    """year * 12 + month, for whole-month differences."""
    return F.year(col) * 12 + F.month(col)
