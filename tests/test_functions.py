"""Column functions: time parsing, calendar features, bands and exact money sums."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shopstream.functions import (
    amount_category,
    customer_segment,
    day_of_week,
    hour_of_day,
    is_weekend,
    money_average,
    money_sum,
    parse_timestamp,
    transaction_day,
)

UTC = dt.timezone.utc


def parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(parse_timestamp("t")).collect()]


def as_utc(value):
    # collect() gives naive datetimes in the session zone, which is UTC here.
    return value.replace(tzinfo=UTC) if value is not None else None


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-15T10:30:00", dt.datetime(2024, 1, 15, 10, 30, tzinfo=UTC)),
        ("2024-01-15 10:30:00", dt.datetime(2024, 1, 15, 10, 30, tzinfo=UTC)),
        ("2024-01-15T10:30:00.123456", dt.datetime(2024, 1, 15, 10, 30, 0, 123456, tzinfo=UTC)),
        ("2024-01-15T23:30:00-02:00", dt.datetime(2024, 1, 16, 1, 30, tzinfo=UTC)),
        ("2024-01-01T01:19:06.379Z", dt.datetime(2024, 1, 1, 1, 19, 6, 379000, tzinfo=UTC)),
        ("2024-03-31T06:11:20+11:00", dt.datetime(2024, 3, 30, 19, 11, 20, tzinfo=UTC)),
        ("2024-01-15", dt.datetime(2024, 1, 15, tzinfo=UTC)),
        ("1970-01-01T00:00:00", dt.datetime(1970, 1, 1, tzinfo=UTC)),
        ("2031-07-04T12:00:00", dt.datetime(2031, 7, 4, 12, tzinfo=UTC)),
    ],
)
def test_parse_timestamp_valid(spark, text, expected):
    assert as_utc(parse(spark, [text])[0]) == expected


@pytest.mark.parametrize(
    "text",
    [
        "junk",
        "not-a-date",
        "",
        "15/01/2024",
        "2024-02-30T00:00:00",
        "0000-00-00T00:00:00",
        "2024-13-01",
        "2024",
        "2024-01",
        "T12:00:00",
        " 2024-01-15",
        "2024-01-15T10:30:00.1234567",
        None,
    ],
)
def test_parse_timestamp_invalid_is_null(spark, text):
    assert parse(spark, [text]) == [None]


def test_calendar_features(spark):
    df = spark.createDataFrame(
        [("2024-01-13T08:00:00",), ("2024-01-14T23:59:59",), ("2024-01-15T00:00:00",), (None,)],
        "t string",
    ).select(parse_timestamp("t").alias("ts"))
    rows = df.select(
        day_of_week("ts"), is_weekend(day_of_week("ts")), hour_of_day("ts"), transaction_day("ts")
    ).collect()
    assert [tuple(r) for r in rows] == [
        (7, True, 8, dt.date(2024, 1, 13)),
        (1, True, 23, dt.date(2024, 1, 14)),
        (2, False, 0, dt.date(2024, 1, 15)),
        (None, False, None, None),
    ]


def test_amount_bands(spark):
    amounts = [49.99, 50.0, 199.99, 200.0, -5.0, None, float("nan")]
    df = spark.createDataFrame([(a,) for a in amounts], "a double")
    got = [r[0] for r in df.select(amount_category("a")).collect()]
    assert got == ["Small", "Medium", "Medium", "Large", "Small", "Large", "Large"]


def test_customer_segments(spark):
    spends = [100.0, 100.01, 500.0, 500.01, 1000.0, 1000.01, None]
    df = spark.createDataFrame([(s,) for s in spends], "s double")
    got = [r[0] for r in df.select(customer_segment("s")).collect()]
    assert got == ["Occasional", "Regular", "Regular", "Premium", "Premium", "VIP", "Occasional"]


def test_money_sum_is_exact_and_order_independent(spark):
    # 0.1 + 0.2 is not 0.3 in binary; summed as cents it is.
    values = [0.1, 0.2] * 500 + [None]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    for parts in (1, 7):
        total, avg = df.repartition(parts).agg(money_sum("a"), money_average("a")).first()
        assert total == 150.0
        assert avg == 0.15


def test_money_sum_nan_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),)], "a double")
    assert math.isnan(df.agg(money_sum("a")).first()[0])
    empty = spark.createDataFrame([(None,)], "a double")
    assert tuple(empty.agg(money_sum("a"), money_average("a")).first()) == (None, None)
    assert empty.where(F.lit(False)).agg(money_sum("a")).first()[0] is None
