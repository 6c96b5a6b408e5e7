"""Generated timestamp and number texts against a plain-Python statement of the rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.functions.timestamps import parse_order_timestamp

EPOCH = dt.datetime(1970, 1, 1)
MAX_MICROS = 9223372036854775


def expected(text):
    """The rules, one by one, in plain Python."""
    if text.isascii() and text.isdigit():
        value = int(text)
        if value >= 2**63:
            return None
        micros = value * 1000 if value < 10**15 else value // 1000
    else:
        return None
    return EPOCH + dt.timedelta(microseconds=micros) if micros <= MAX_MICROS else None


instants = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2262, 4, 10))
offsets = st.one_of(st.none(), st.just("Z"), st.tuples(st.sampled_from("+-"), st.integers(0, 14), st.sampled_from([0, 30, 45])))


@st.composite
def iso_case(draw):
    # Timestamp texts made up for the test.
    instant = draw(instants)
    date_only = draw(st.booleans())
    separator = draw(st.sampled_from(["T", " "]))
    digits = draw(st.integers(0, 9))
    fraction_text = f"{instant.microsecond:06d}{draw(st.integers(0, 999)):03d}"[:digits]
    offset = draw(offsets)
    if date_only:
        text, local = instant.strftime("%Y-%m-%d"), dt.datetime(instant.year, instant.month, instant.day)
    else:
        text = instant.strftime(f"%Y-%m-%d{separator}%H:%M:%S") + (f".{fraction_text}" if digits else "")
        micros = int(fraction_text[:6].ljust(6, "0")) if digits else 0
        local = instant.replace(microsecond=micros)
    if offset is None:
        shift = dt.timedelta(0)
    elif offset == "Z":
        text, shift = text + "Z", dt.timedelta(0)
    else:
        sign, hours, minutes = offset
        text += f"{sign}{hours:02d}:{minutes:02d}"
        shift = dt.timedelta(hours=hours, minutes=minutes) * (1 if sign == "+" else -1)
    return text, local - shift


digit_texts = st.one_of(
    st.integers(0, 10**15 - 1).map(str),
    st.integers(10**15, 2**63 - 1).map(str),
    st.integers(2**63, 10**20).map(str),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture, HealthCheck.large_base_example, HealthCheck.data_too_large])
@given(st.lists(iso_case(), min_size=200, max_size=200), st.lists(digit_texts, min_size=100, max_size=100))
def test_generated_timestamps(spark, iso_cases, digit_cases):
    cases = [(t, want) for t, want in iso_cases] + [(t, expected(t)) for t in digit_cases]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_order_timestamp("t")).collect()]
    for (text, want), value in zip(cases, got):
        assert value == want, (text, value, want)


NUMBER = __import__("re").compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def expected_number(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    value = float(text)
    return value if value not in (float("inf"), float("-inf")) else None


number_texts = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.decimals(allow_nan=False, allow_infinity=False, places=2).map(str),
    st.integers(-(10**12), 10**12).map(str),
    st.text(alphabet="0123456789.,eE+- na", max_size=8),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture, HealthCheck.large_base_example, HealthCheck.data_too_large])
@given(st.lists(number_texts, min_size=300, max_size=300))
def test_generated_numbers(spark, texts):
    from tillroll.functions.numbers import decimal_text_to_double, whole_number_text_to_long

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(decimal_text_to_double("t"), whole_number_text_to_long("t")).collect()
    for text, (as_double, as_whole) in zip(texts, got):
        want = expected_number(text)
        assert as_double == want, (text, as_double, want)
        whole = int(want) if want is not None and want == int(want) and abs(want) < 2**63 else None
        assert as_whole == whole, (text, as_whole, whole)
