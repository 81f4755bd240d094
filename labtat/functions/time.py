"""Time expressions on instants, computed on the UTC epoch.

Hours, dates and weekdays are taken from microseconds since the epoch, so
they are UTC whatever the session time zone, and differences are exact to
the microsecond (no truncation to seconds, no daylight-saving jumps).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE
US_PER_DAY = 24 * US_PER_HOUR

# Work shifts by UTC hour of receipt: 7-14 Day, 15-22 Evening, otherwise Night.
DAY_SHIFT_HOURS = (7, 14)
EVENING_SHIFT_HOURS = (15, 22)
SHIFTS = ("Day", "Evening", "Night")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    """Microseconds since the epoch of an instant."""
    return F.unix_micros(_col(ts))


def elapsed_us(start, end) -> Column:
    """``end - start`` in microseconds (signed, exact)."""
    return micros(end) - micros(start)


def minutes_from_us(us: Column) -> Column:
    return us.cast("double") / F.lit(float(US_PER_MINUTE))


def _idiv(a: Column, b: int) -> Column:
    """Floor division of a long by a positive constant, exact."""
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return _idiv(F.pmod(micros(ts), F.lit(US_PER_DAY)), US_PER_HOUR).cast("int")


def utc_minute(ts) -> Column:
    """Minute of hour (0-59) of an instant in UTC."""
    return _idiv(F.pmod(micros(ts), F.lit(US_PER_HOUR)), US_PER_MINUTE).cast("int")


def hour_start(ts) -> Column:
    """The instant truncated to the start of its UTC hour."""
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(US_PER_HOUR)))


def day_start(ts) -> Column:
    """The instant truncated to 00:00 UTC of its day."""
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(US_PER_DAY)))


def unix_day(ts) -> Column:
    """Days since 1970-01-01 of the instant's UTC date."""
    return _idiv(micros(ts), US_PER_DAY)


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(unix_day(ts).cast("int"))


def iso_weekday(ts) -> Column:
    """UTC weekday, Monday 1 to Sunday 7 (1970-01-01 was a Thursday)."""
    return (F.pmod(unix_day(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def is_weekend(ts) -> Column:
    return iso_weekday(ts) >= 6


def shift_of(ts, day=DAY_SHIFT_HOURS, evening=EVENING_SHIFT_HOURS) -> Column:
    """Work shift of an instant by its UTC hour; the bands are policy arguments."""
    h = utc_hour(ts)
    return (F.when(h.between(*day), F.lit("Day"))
            .when(h.between(*evening), F.lit("Evening"))
            .otherwise(F.lit("Night")))


def add_minutes(ts, minutes) -> Column:
    """Instant plus a (possibly fractional) number of minutes, rounded half away
    from zero to whole microseconds."""
    m = minutes if isinstance(minutes, Column) else F.lit(minutes)
    return F.timestamp_micros(micros(ts) + F.round(m.cast("double") * F.lit(float(US_PER_MINUTE)), 0).cast("long"))
