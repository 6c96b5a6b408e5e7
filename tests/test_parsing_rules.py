"""Timestamp and number rules, case by case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.functions.numbers import decimal_text_to_double, whole_number_text_to_long
from tillroll.functions.timestamps import parse_order_timestamp

UTC = dt.timezone.utc

# Timestamp texts made up for the test, good and deliberately malformed.
TIMESTAMP_CASES = [
    ("2025-01-01T12:00:00Z", dt.datetime(2025, 1, 1, 12, 0, 0)),
    ("2025-01-31T23:30:00-02:00", dt.datetime(2025, 2, 1, 1, 30, 0)),
    ("1735735513000", dt.datetime(2025, 1, 1, 12, 45, 13)),
    ("1735735513000000000", dt.datetime(2025, 1, 1, 12, 45, 13)),
    ("1735735513123456789", dt.datetime(2025, 1, 1, 12, 45, 13, 123456)),
    ("1735735513", dt.datetime(1970, 1, 21, 2, 8, 55, 513000)),
    ("1735735513000000", dt.datetime(1970, 1, 21, 2, 8, 55, 513000)),
    ("20250101", dt.datetime(1970, 1, 1, 5, 37, 30, 101000)),
    ("2025-01-03", dt.datetime(2025, 1, 3)),
    ("2025-01-06 10:34:22", dt.datetime(2025, 1, 6, 10, 34, 22)),
    ("2023-01-26T02:52:04.123456789Z", dt.datetime(2023, 1, 26, 2, 52, 4, 123456)),
    ("2025-01-01T12:00:00+05:30", dt.datetime(2025, 1, 1, 6, 30)),
    ("9223372036854", dt.datetime(2262, 4, 11, 23, 47, 16, 854000)),
    ("junk", None), ("", None), ("  ", None), (None, None), ("N/A", None), ("not a date", None),
    ("2025-02-30T00:00:00Z", None), ("999999999999999", None), ("12:30:00", None), ("-1000", None),
    ("01/02/2025", None), (" 2025-01-01", None), ("2025-01-01T24:00:00Z", None), ("9223372036855", None),
    ("99999999999999999999", None), ("2262-04-11T23:47:16.854776Z", None),
]


def test_timestamp_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMESTAMP_CASES], "t string")
    got = [r["ts"] for r in df.select(parse_order_timestamp("t").alias("ts")).collect()]
    for (text, want), value in zip(TIMESTAMP_CASES, got):
        assert value == want, (text, value, want)


def test_timestamps_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("2025-01-01T01:00:00Z",)], "t string")
        micros = df.select(F.unix_micros(parse_order_timestamp("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert micros == int(dt.datetime(2025, 1, 1, 1, tzinfo=UTC).timestamp()) * 1_000_000


@pytest.mark.parametrize(
    "text, as_double, as_whole",
    [
        ("12.5", 12.5, None), ("2", 2.0, 2), ("2.0", 2.0, 2), ("2.5", 2.5, None), ("-3", -3.0, -3),
        ("1e2", 100.0, 100), ("+4.25", 4.25, None), ("n/a", None, None), ("", None, None), ("two", None, None),
        ("1,5", None, None), ("NaN", None, None), ("Infinity", None, None), (" 1", None, None), (None, None, None),
    ],
)
def test_number_cases(spark, text, as_double, as_whole):
    row = spark.createDataFrame([(text,)], "t string").select(
        decimal_text_to_double("t").alias("d"), whole_number_text_to_long("t").alias("w")
    ).first()
    assert row["d"] == as_double and row["w"] == as_whole
