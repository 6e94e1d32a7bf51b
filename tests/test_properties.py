"""Property tests against plain-Python versions of the same rules.

Each example runs one Spark job over a generated batch of rows, so the
number of examples is kept small.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstream.functions import money_sum, parse_timestamp
from shopstream.operators import messages
from shopstream.schemas import MESSAGE_FIELDS, MESSAGE_SCHEMA

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

ISO = re.compile(r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?")


def python_parse(text):
    """The strict ISO rule in plain Python, as a UTC datetime or None."""
    if text is None or not ISO.fullmatch(text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if value.tzinfo is None:
        return value
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


pieces = st.tuples(
    st.integers(1, 9999),
    st.integers(0, 13),
    st.integers(0, 32),
    st.integers(0, 24),
    st.integers(0, 60),
    st.integers(0, 59),
    st.integers(0, 999999),
    st.sampled_from(["", "T", " ", "x"]),
    st.sampled_from(["", ".%f", ".%3", "Z", "+02:00", "-11:00", "+14:00", "junk"]),
)


def render(p):
    year, month, day, hour, minute, second, micro, sep, tail = p
    date = f"{year:04d}-{month:02d}-{day:02d}"
    if sep == "":
        return date
    text = f"{date}{sep}{hour:02d}:{minute:02d}:{second:02d}"
    if tail == ".%f":
        return text + f".{micro:06d}"
    if tail == ".%3":
        return text + f".{micro // 1000:03d}"
    return text + tail


@SETTINGS
@given(st.lists(pieces, min_size=1, max_size=60))
def test_timestamp_parse_matches_python(spark, parts):
    texts = [render(p) for p in parts]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got == [python_parse(t) for t in texts]


cents = st.integers(-10**9, 10**9)


@SETTINGS
@given(st.lists(st.one_of(st.none(), cents), min_size=1, max_size=200), st.integers(1, 9))
def test_money_sum_equals_decimal_sum(spark, amounts, parts):
    values = [None if c is None else c / 100 for c in amounts]
    df = spark.createDataFrame([(v,) for v in values], "a double").repartition(parts)
    got = df.agg(money_sum("a")).first()[0]
    present = [Decimal(c) / 100 for c in amounts if c is not None]
    assert got == (float(sum(present)) if present else None)


text = st.one_of(st.none(), st.text(max_size=12))
payload_row = st.tuples(
    text, text, text,
    st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
    st.one_of(st.none(), st.floats(allow_infinity=False, width=64)),
    st.one_of(st.none(), st.floats(allow_infinity=False, width=64)),
    text, text, text, text, text, text, text,
    st.one_of(st.none(), st.booleans()),
    text,
)


def key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@SETTINGS
@given(st.lists(payload_row, min_size=1, max_size=40))
def test_encode_decode_round_trip(spark, rows):
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn(
        "sent", F.lit(dt.datetime(2024, 3, 31, 6, 0, 0, 1))
    )
    decoded = messages.decode_messages(messages.encode_messages(df, F.col("sent")))
    want = sorted((key(r) for r in df.select(*MESSAGE_FIELDS, F.col("sent")).collect()), key=repr)
    assert sorted((key(r) for r in decoded.collect()), key=repr) == want
