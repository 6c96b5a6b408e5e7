"""Numbers sent as text, and exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Optional sign, digits with an optional fractional part, optional exponent.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Money is stored as doubles with two decimals; sums run on this decimal so
# they are exact and do not depend on how rows are partitioned.  A value
# beyond 26 whole digits is an error rather than a missing amount.
MONEY = DecimalType(28, 2)
PRICE = DecimalType(28, 10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_text_to_double(text: Column | str) -> Column:
    """The value of a decimal-number text as a double; NULL for anything else.

    Empty text, ``n/a``, ``two``, ``1,5``, ``NaN``, ``Infinity``, surrounding
    white space and NULL all give NULL.
    """
    text = _col(text)
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_TEXT) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def whole_number_text_to_long(text: Column | str) -> Column:
    """Read like :func:`decimal_text_to_double`, kept only when it is whole.

    ``'2'`` and ``'2.0'`` give 2, ``'2.5'`` gives NULL.
    """
    value = decimal_text_to_double(text)
    return F.when(value == F.floor(value), value.try_cast("bigint"))


def money(c: Column | str) -> Column:
    """A money double as an exact two-decimal number; NaN and infinities give NULL."""
    value = _col(c).cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value.cast(MONEY))


def exact_money_sum(c: Column | str) -> Column:
    """Exact decimal sum of a two-decimal money column; NULL when all are NULL."""
    return F.sum(money(c))


def exact_price_sum(c: Column | str) -> Column:
    """Sum of unit prices, which may have up to ten decimals; the same in any order of
    addition, unlike a sum of doubles.  NaN and infinities are left out."""
    value = _col(c).cast("double")
    return F.sum(F.when(F.abs(value) < F.lit(float("inf")), value.cast(PRICE)))


def exact_money_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values of a money column, as a double."""
    return F.try_divide(F.sum(money(c)).cast("double"), F.count(_col(c)).cast("double"))


def to_double(c: Column) -> Column:
    return c.cast("double")
