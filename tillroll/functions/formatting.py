"""Text formats of the report layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def comma_whole_number(value: Column) -> Column:
    """A number rounded to a whole number, halves away from zero, as
    ``'1,234,567'`` or ``'-1,234'``; NULL gives the empty text."""
    whole = F.round(value.cast(DecimalType(38, 2)), 0).cast("long")
    return F.when(value.isNull(), F.lit("")).otherwise(F.format_string("%,d", whole))


def millions_label(value: Column) -> Column:
    """A money amount in millions with two decimals and ``M``: ``'25.50M'``.

    Rounds halves away from zero; NULL stays NULL."""
    # One rounding only, to whole ten thousands, before the exact division.
    millions = F.round(value.cast(DecimalType(38, 2)), -4) / F.lit(1_000_000)
    return F.when(value.isNotNull(), F.format_string("%.2fM", millions.cast("double")))
