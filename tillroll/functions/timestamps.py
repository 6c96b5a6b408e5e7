"""Order timestamps sent in mixed encodings, turned into UTC instants.

Accepted encodings:

* ASCII digits only: epoch milliseconds below 10**15, otherwise epoch
  nanoseconds (truncated to microseconds).  Epoch seconds therefore read as
  milliseconds and land in January 1970, which is the intended behaviour.
* ISO 8601 text: ``yyyy-MM-dd``, optionally ``T`` or one space and
  ``HH:mm:ss``, an optional 1-9 digit fraction (truncated to microseconds)
  and an optional ``Z`` or ``+hh:mm``/``-hh:mm`` offset; no offset means UTC.

Anything else, impossible dates or times, and instants after the last
instant that 64-bit nanoseconds can hold (2262-04-11T23:47:16.854775807Z)
give NULL.  The expression never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_DIGITS = r"^[0-9]+\z"
ISO_8601 = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,9}))?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
# Epoch values below this are milliseconds, the rest nanoseconds.
MILLIS_LIMIT = 10**15
# Largest instant, in microseconds, that 64-bit nanoseconds can represent.
MAX_MICROS = 9223372036854775


# Text that already ends in an offset; other ISO text is UTC.
ENDS_WITH_OFFSET = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
# Spark datetime pattern with optional sections for every accepted shape;
# the shape itself is enforced by ISO_8601 first.
ISO_PARSE_PATTERN = "yyyy-MM-dd[['T'][' ']HH:mm:ss[.SSSSSSSSS]]XXX"


def _iso_instant(text: Column) -> Column:
    zoned = F.when(text.rlike(ENDS_WITH_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.try_to_timestamp(zoned, F.lit(ISO_PARSE_PATTERN))


def _epoch_instant(digits: Column) -> Column:
    # try_cast is NULL beyond 64 bits, so overlong digit strings give NULL.
    value = digits.try_cast("bigint")
    # Nanoseconds become microseconds by dropping the last three digits,
    # which keeps all 19 significant digits exact.
    micros = digits.substr(F.lit(1), F.length(digits) - 3).try_cast("bigint")
    return F.when(value < MILLIS_LIMIT, F.timestamp_millis(value)).when(
        value.isNotNull(), F.timestamp_micros(micros)
    )


def parse_order_timestamp(text: Column | str) -> Column:
    """UTC ``TimestampType`` instant for a raw order timestamp, or NULL."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.when(text.rlike(ALL_DIGITS), _epoch_instant(text)).when(
        text.rlike(ISO_8601), _iso_instant(text)
    )
    return F.when(F.unix_micros(parsed) <= MAX_MICROS, parsed)
