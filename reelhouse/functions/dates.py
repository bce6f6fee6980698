"""Date parts and epoch conversions as built-in Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating times outside these calendar years are treated as bad clock values
# (milliseconds written as seconds, zero, far future).
RATING_YEARS = (1995, 2019)

# Largest |epoch seconds| whose instant stays inside years 1..9999 UTC.
_MIN_EPOCH_SECONDS = -62135596800  # 0001-01-01T00:00:00Z
_MAX_EPOCH_SECONDS = 253402300799  # 9999-12-31T23:59:59Z


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_to_timestamp(c: Column | str) -> Column:
    """The instant ``c`` seconds after 1970-01-01T00:00:00Z, or null.

    Null when the input is null or the instant falls outside years 1..9999,
    which is how millisecond values written as seconds show up. The result is
    an absolute instant (``timestamp``), so it does not depend on the session
    or host time zone.
    """
    c = _col(c)
    in_range = c.between(F.lit(_MIN_EPOCH_SECONDS), F.lit(_MAX_EPOCH_SECONDS))
    return F.when(in_range, F.timestamp_seconds(c))


def epoch_millis_to_timestamp(c: Column | str) -> Column:
    """The instant ``c`` milliseconds after the epoch (null stays null)."""
    return F.timestamp_millis(_col(c))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_year(ts: Column | str) -> Column:
    return F.year(utc_date(ts))


def rating_instant(epoch_seconds: Column | str) -> Column:
    """Epoch seconds as an instant, kept only inside the plausible rating years."""
    ts = epoch_seconds_to_timestamp(epoch_seconds)
    lo, hi = RATING_YEARS
    return F.when(utc_year(ts).between(lo, hi), ts)


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Day of month, ISO-8601 week, month, quarter and calendar year.

    The year is the calendar year, not the ISO week-year, so 2021-01-01 is
    week 53 of year 2021.
    """
    d = _col(date_col)
    return {
        "day": F.dayofmonth(d),
        "week": F.weekofyear(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "year": F.year(d),
    }
