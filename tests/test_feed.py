"""Reading the JSON Lines feed permissively, and writing it back."""

from __future__ import annotations

import math
import os

from rows import THREE_ROWS, transactions

from shopstream.sources.feed import parse_feed_lines, read_transactions, write_transactions_json
from shopstream.schemas import TRANSACTION_SCHEMA

# Made-up feed lines covering the dirty cases of a real feed.
LINES = [
    '{"transaction_id": "TXN_a", "quantity": "2", "total_amount": 1.5, "status": "completed"}',
    '{"transaction_id": "TXN_b", "quantity": 2.5, "total_amount": NaN}',
    '{"transaction_id": "TXN_c", "quantity": 3000000000, "total_amount": "12.50"}',
    '{"customer_country": "T\\u00fcrkiye", "transaction_id": "TXN_d", "quantity": -1, "coupon_code": "X"}',
    '{"customer_country": "Türkiye", "transaction_id": "TXN_e", "quantity": 3}',
    "{}",
    '{"transaction_id": "TXN_f", "custo',
    "<html><body>oops</body></html>",
    "ERROR upstream timeout",
    "",
    "   ",
    "\t",
    '[{"transaction_id": "TXN_g"}, {"transaction_id": "TXN_h"}]',
]


def parsed(spark):
    lines = spark.createDataFrame([(line,) for line in LINES], "line string")
    return parse_feed_lines(lines)


def test_one_row_per_non_blank_line(spark):
    df = parsed(spark)
    assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in TRANSACTION_SCHEMA]
    assert df.count() == len(LINES) - 3


def test_mistyped_fields_null_only_themselves(spark):
    rows = {r.transaction_id: r for r in parsed(spark).collect() if r.transaction_id}
    assert rows["TXN_a"].quantity is None and rows["TXN_a"].total_amount == 1.5
    assert rows["TXN_b"].quantity is None and math.isnan(rows["TXN_b"].total_amount)
    assert rows["TXN_c"].quantity is None and rows["TXN_c"].total_amount is None
    assert rows["TXN_d"].quantity == -1
    assert rows["TXN_d"].customer_country == rows["TXN_e"].customer_country == "Türkiye"


def test_non_objects_are_all_null_rows(spark):
    nulls = [r for r in parsed(spark).collect() if all(v is None for v in r)]
    # {}, truncated JSON, HTML, plain text and a top-level array.
    assert len(nulls) == 5


def test_json_round_trip_and_overwrite(spark, scratch):
    rows = THREE_ROWS + [{"transaction_id": "TXN_nan", "total_amount": float("nan")}, {}]
    df = transactions(spark, rows)
    path = os.path.join(scratch, "feed")
    write_transactions_json(df, path)
    write_transactions_json(df, path)
    back = read_transactions(spark, path)

    def key(row):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)

    assert sorted(map(key, back.collect()), key=repr) == sorted(map(key, df.collect()), key=repr)
