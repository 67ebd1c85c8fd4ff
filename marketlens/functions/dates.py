"""Date expressions.  Every trade date is a UTC calendar date.

``trade_date`` accepts the date texts a bar file carries: a bare ISO date
(``2024-01-02``) or an ISO date-time with an optional ``Z`` or ``+hh:mm``
offset (``2023-12-31 19:00:00-05:00`` is 2024-01-01 in UTC).  Anything else
(junk, impossible dates, empty text) gives null rather than an error.

The result does not depend on the session time zone: date-times are turned
into an instant first and the UTC day is taken from the epoch value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATETIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
# Within a date-time text, a trailing Z or +hh[:mm] / -hh[:mm] is its offset.
ZONE_SUFFIX_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """A ``YYYY-MM-DD`` text as a date; any other text, or an impossible date, is null."""
    s = _col(c)
    return F.when((F.length(s) == 10) & s.rlike(ISO_DATE_PATTERN), s.try_cast("date"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(float(MICROS_PER_DAY))).cast("int"))


def trade_date(c: Column | str) -> Column:
    """UTC trade date of a date or date-time text; null for anything unparseable."""
    s = _col(c)
    zoned = s.rlike(ZONE_SUFFIX_PATTERN)
    instant = F.when(zoned, s).otherwise(F.concat(s, F.lit("Z"))).try_cast("timestamp")
    # A length test first keeps each row to one or two regex matches.
    n = F.length(s)
    return (F.when((n == 10) & s.rlike(ISO_DATE_PATTERN), s.try_cast("date"))
             .when((n > 10) & s.rlike(ISO_DATETIME_PATTERN), utc_day(instant)))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(c), "month")


def trailing_window_start(newest: Column, oldest: Column, days: int = 7) -> Column:
    """Start of the default range: ``days`` before the newest date, not before the oldest."""
    return F.greatest(F.date_sub(newest, days), oldest)


def trade_year(c: Column | str) -> Column:
    """Calendar year of a trade date."""
    return F.year(_col(c))


def iso_date_text(c: Column | str) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def year_range(c: Column | str, first: int, last: int) -> Column:
    """Dates in calendar years ``first`` to ``last``, written as a date range so it
    stays a plain comparison (and can reach a file scan)."""
    d = _col(c)
    return (d >= F.lit(_dt.date(first, 1, 1))) & (d < F.lit(_dt.date(last + 1, 1, 1)))
