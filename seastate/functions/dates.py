"""Date and season expressions.

All conversions from instants to calendar dates are done on epoch
seconds, so the result is the UTC date whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Days from 1900-01-01 to 1970-01-01: the model cube counts seconds from 1900.
DAYS_1900_TO_1970 = 25567
DECEMBER = 12
SEPTEMBER = 9


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp column."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def epoch_seconds_date(seconds) -> Column:
    """UTC date of a count of seconds since 1970-01-01."""
    return F.date_from_unix_date(F.floor(_col(seconds) / SECONDS_PER_DAY).cast("int"))


def ocean_time_date(seconds) -> Column:
    """UTC date of a count of seconds since 1900-01-01 00:00 UTC."""
    days = F.floor(_col(seconds) / SECONDS_PER_DAY) - DAYS_1900_TO_1970
    return F.date_from_unix_date(days.cast("int"))


def ocean_time_of(date_iso: str) -> float:
    """Seconds since 1900-01-01 of a UTC midnight, for pushed-down filters."""
    import datetime as _dt

    d = _dt.date.fromisoformat(date_iso)
    return float((d - _dt.date(1900, 1, 1)).days * SECONDS_PER_DAY)


def epoch_seconds_of(date_iso: str) -> int:
    """Seconds since 1970-01-01 of a UTC midnight."""
    import datetime as _dt

    d = _dt.date.fromisoformat(date_iso)
    return (d - _dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def parse_mdy_strict(s) -> Column:
    """Parse ``MM/dd/yyyy`` with two-digit month and day and a four-digit
    year; anything else (other layouts, empty strings, impossible dates)
    gives null."""
    c = _col(s)
    return F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(c, "MM/dd/yyyy"))


def parse_iso_timestamp(s) -> Column:
    """ISO-8601 timestamp text to a timestamp; null when it does not parse."""
    return F.try_to_timestamp(_col(s))


def season_year(d, start_month: int = DECEMBER) -> Column:
    """Season year of a date: seasons start on the 1st of ``start_month``
    and carry the number of the calendar year in which they end."""
    c = _col(d)
    if start_month == 1:
        return F.year(c)
    return (F.year(c) + F.when(F.month(c) >= start_month, 1).otherwise(0)).cast("int")


def overlay_date(d, start_month: int = DECEMBER) -> Column:
    """Map a date onto one dummy season that ends in leap year 2000, so
    that every season lines up on one axis and 29 February survives."""
    c = _col(d)
    year = F.when(F.month(c) >= start_month, F.lit(1999)).otherwise(F.lit(2000))
    if start_month == 1:
        year = F.lit(2000)
    return F.make_date(year, F.month(c), F.dayofmonth(c))


def season_day(d, start_month: int = DECEMBER) -> Column:
    """1-based day within the season (1..366)."""
    first = F.make_date(F.lit(1999 if start_month > 1 else 2000), F.lit(start_month), F.lit(1))
    return (F.datediff(overlay_date(d, start_month), first) + 1).cast("int")


def is_leap_year(year) -> Column:
    y = _col(year)
    return ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)


def day_index_366(d) -> Column:
    """Day of year on a 366-day axis: 29 February is 60 and 1 March is
    always 61, so the same calendar day has the same index every year."""
    c = _col(d)
    doy = F.dayofyear(c)
    return F.when(~is_leap_year(F.year(c)) & (doy >= 60), doy + 1).otherwise(doy).cast("int")
