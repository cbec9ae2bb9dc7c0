"""Which published feed file the daily job fetches on a given day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

from pricefold.config import DEFAULT_FEED_DAY_BY_WEEKDAY, FEED_TIME_ZONE


def local_date(ts: Column | str, time_zone: str = FEED_TIME_ZONE) -> Column:
    """Calendar date of a UTC instant in the given time zone.

    from_utc_timestamp shifts the instant by the zone's offset at that moment;
    the day is then taken from epoch microseconds, so the session time zone
    does not matter.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    shifted = F.from_utc_timestamp(c.cast("timestamp"), time_zone)
    return F.date_from_unix_date(F.floor(F.unix_micros(shifted) / F.lit(86_400_000_000)).cast("int"))


def feed_day(day: Column | str, mapping: Sequence[str] = DEFAULT_FEED_DAY_BY_WEEKDAY) -> Column:
    """Feed file name for a local date, by weekday with Monday first."""
    if len(mapping) != 7:
        raise ValueError("mapping needs one feed name per weekday, Monday first")
    c = F.col(day) if isinstance(day, str) else day
    return F.element_at(F.array(*[F.lit(v) for v in mapping]), F.weekday(c) + 1)
