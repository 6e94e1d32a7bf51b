"""Assembling transactions from order lines, flash sales, event fields and message codecs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from shopstream.operators import enrichment, messages
from shopstream.schemas import MESSAGE_FIELDS

UTC = dt.timezone.utc


def dimension_tables(spark):
    # Invented products and customers for the test.
    products = spark.createDataFrame(
        [
            ("PROD_007", "Lamp", "Home", 0.15, "B1"),
            ("PROD_1234", "Desk", None, 10.0, "B2"),
            ("PROD_050", "Mug", "Kitchen", None, "B3"),
        ],
        "product_id string, product_name string, category string, price double, brand string",
    )
    customers = spark.createDataFrame(
        [("CUST_007", "A", "a@example.invalid", "USA", "2024-01-01"), ("CUST_1000", "B", None, "UK", None)],
        "customer_id string, name string, email string, country string, signup_date string",
    )
    return products, customers


def order_lines(spark, rows):
    return spark.createDataFrame(
        rows,
        "line_id long, customer_no long, product_no long, quantity int, ordered_at timestamp, "
        "payment_method string, status string",
    )


T0 = dt.datetime(2024, 3, 31, 6, 0, 1, 558410)


def test_assemble_formats_ids_joins_and_rounds(spark):
    products, customers = dimension_tables(spark)
    lines = order_lines(
        spark,
        [
            (255, 7, 7, 3, T0, "Gift Card", "completed"),
            (255, 7, 7, 3, T0, "Gift Card", "completed"),
            (2**33, 1000, 1234, 2, None, None, "pending"),
            (3, 7, 50, 1, T0, "Credit Card", "failed"),
            (4, None, 7, 1, T0, "Credit Card", "failed"),
            (5, 8, 7, 1, T0, "Credit Card", "failed"),
            (6, 7, 999, 1, T0, "Credit Card", "failed"),
        ],
    )
    got = sorted(
        map(tuple, enrichment.assemble_transactions(lines, products, customers).collect()),
        key=repr,
    )
    assert got == sorted(
        [
            ("TXN_000000ff", "CUST_007", "PROD_007", 3, 0.15, 0.45, "2024-03-31T06:00:01.558410",
             "Gift Card", "completed", "USA", "Home"),
            ("TXN_000000ff", "CUST_007", "PROD_007", 3, 0.15, 0.45, "2024-03-31T06:00:01.558410",
             "Gift Card", "completed", "USA", "Home"),
            ("TXN_200000000", "CUST_1000", "PROD_1234", 2, 10.0, 20.0, None, None, "pending", "UK", None),
            ("TXN_00000003", "CUST_007", "PROD_050", 1, None, None, "2024-03-31T06:00:01.558410",
             "Credit Card", "failed", "USA", "Kitchen"),
        ],
        key=repr,
    )


def test_flash_sale_rounds_half_up_and_keeps_price(spark):
    df = spark.createDataFrame(
        [(50.0, 5, 10.0), (0.15, 4, 0.15), (None, 4, 1.0), (99.99, 1, 99.99), (10.0, None, 10.0)],
        "total_amount double, quantity int, unit_price double",
    )
    out = enrichment.apply_flash_sale(df, F.col("quantity") >= 4).collect()
    assert [(r.total_amount, r.is_flash_sale, r.unit_price) for r in out] == [
        (35.0, True, 10.0),
        (0.11, True, 0.15),
        (None, True, 1.0),
        (99.99, False, 99.99),
        (10.0, False, 10.0),
    ]


def live_rows(spark):
    products, customers = dimension_tables(spark)
    lines = order_lines(spark, [(255, 7, 7, 4, T0, "Gift Card", "completed"), (9, 1000, 1234, 1, None, None, None)])
    sold = enrichment.apply_flash_sale(
        enrichment.assemble_transactions(lines, products, customers, carry=("ordered_at",)),
        F.col("quantity") >= 4,
    )
    return enrichment.add_event_metadata(
        sold, F.col("ordered_at"), F.lit("web"), carry=("ordered_at",)
    )


def test_event_metadata_fields(spark):
    rows = live_rows(spark)
    assert rows.columns == MESSAGE_FIELDS + ["ordered_at"]
    first = rows.where("quantity = 4").first()
    assert first.event_timestamp == first.transaction_date == "2024-03-31T06:00:01.558410"
    assert (first.source, first.platform, first.is_flash_sale, first.total_amount) == (
        "real-time", "web", True, 0.42,
    )
    other = rows.where("quantity = 1").first()
    assert other.event_timestamp is None and other.is_flash_sale is False


def test_encode_then_decode_is_identity(spark):
    rows = live_rows(spark).union(
        live_rows(spark).withColumn("total_amount", F.lit(float("nan")))
    )
    encoded = messages.encode_messages(rows, F.col("ordered_at"))
    assert [f.name for f in encoded.schema] == ["value", "timestamp"]
    decoded = messages.decode_messages(encoded)

    def key(row):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)

    want = sorted((key(r) for r in rows.select(*MESSAGE_FIELDS, F.col("ordered_at").alias("timestamp")).collect()), key=repr)
    assert sorted((key(r) for r in decoded.collect()), key=repr) == want


def test_decode_bad_payloads(spark):
    # Made-up payloads: valid, truncated, empty, NULL, not UTF-8, wrong types.
    payloads = [
        b'{"transaction_id": "TXN_1", "status": "completed", "is_flash_sale": true, "schema_version": 2}',
        b'{"transaction_id": "TXN_2", "stat',
        b"",
        None,
        b'{"transaction_id": "TXN_\xff\xfe", "status": "completed"}',
        b'{"transaction_id": "TXN_3", "is_flash_sale": "true", "quantity": "2"}',
    ]
    records = spark.createDataFrame(
        [(p, T0) for p in payloads], "value binary, timestamp timestamp"
    )
    got = messages.decode_messages(records).collect()
    assert len(got) == len(payloads)
    assert (got[0].transaction_id, got[0].status, got[0].is_flash_sale) == ("TXN_1", "completed", True)
    for row in got[1:5]:
        assert all(row[name] is None for name in MESSAGE_FIELDS)
        assert row.timestamp == T0
    assert (got[5].transaction_id, got[5].is_flash_sale, got[5].quantity) == ("TXN_3", None, None)
