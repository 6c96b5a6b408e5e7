"""Calendar keys: UTC dates of instants, month keys and month starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    # Whole days since the epoch, rounded down; the division is exact.
    days = ((seconds - F.pmod(seconds, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def yyyymm(year: Column | str, month: Column | str) -> Column:
    """``year * 100 + month`` as an int, e.g. 202501."""
    return (_col(year) * 100 + _col(month)).cast("int")


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0; consecutive calendar months differ by one."""
    return (_col(year) * 12 + _col(month) - 1).cast("int")


def month_start(year: Column | str, month: Column | str) -> Column:
    """Midnight of the month's first day as a zoneless timestamp."""
    return F.make_timestamp_ntz(
        _col(year).cast("int"), _col(month).cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )


def month_start_from_index(index: Column | str) -> Column:
    """Inverse of :func:`month_index`, as a month start."""
    index = _col(index)
    return month_start(F.floor(index / 12), F.pmod(index, F.lit(12)) + 1)
