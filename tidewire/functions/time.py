"""Time helpers: event-time parsing and window bucketing.

All bucketing works on epoch seconds or microseconds, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time: date, 'T' (or a space), hours and minutes, optional
# seconds with an optional fraction, and an optional 'Z', +hh:mm or +hh offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

DEFAULT_WINDOW_SECONDS = 1800


def parse_event_time(ts: Column) -> Column:
    """ISO-8601 text to a UTC instant; text without an offset is read as UTC.

    Anything else (junk, a bare date, an impossible date, null) gives null,
    never an error, whatever the session's ANSI setting.
    """
    has_zone = ts.endswith("Z") | ts.contains("+") | F.substring(ts, 12, 40).contains("-")
    zoned = F.when(has_zone, ts).otherwise(F.concat(ts, F.lit("Z")))
    return F.when(ts.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def epoch_seconds(t: Column) -> Column:
    """Whole epoch seconds of an instant, fraction dropped (rounded down)."""
    return F.unix_seconds(t)


def bucket_floor(t: Column, width: int = DEFAULT_WINDOW_SECONDS) -> Column:
    """Epoch second at which the ``width``-second window holding ``t`` starts."""
    sec = F.unix_seconds(t)
    return sec - F.pmod(sec, F.lit(width).cast("long"))


def bucket_nearest(t: Column, width: int = DEFAULT_WINDOW_SECONDS) -> Column:
    """Epoch second of the window boundary nearest to ``t``.

    Uses the microsecond instant; an exact half goes to the even multiple of
    ``width`` (so 12:15:00 gives 12:00 and 12:15:00.5 gives 12:30).
    """
    micros = F.unix_micros(t)
    w = F.lit(width * 1_000_000).cast("long")
    rem = F.pmod(micros, w)
    q = (micros - rem) / w
    q = q.cast("long")
    twice = rem * 2
    rounded = (
        F.when(twice > w, q + 1)
        .when(twice < w, q)
        .otherwise(q + F.pmod(q, F.lit(2).cast("long")))
    )
    return rounded * F.lit(width).cast("long")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a UTC instant."""
    return F.timestamp_seconds(seconds)


def utc_date(t: Column) -> Column:
    """Calendar date of an instant in UTC."""
    sec = F.unix_seconds(t)
    days = ((sec - F.pmod(sec, F.lit(86400).cast("long"))) / 86400).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(t: Column) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(bucket_floor(t, 3600))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
