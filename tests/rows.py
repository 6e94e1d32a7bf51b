"""Small hand-built inputs shared by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.schemas import TRANSACTION_FIELDS, TRANSACTION_SCHEMA


def transactions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw transactions with the eleven-field schema; missing fields are NULL."""
    return spark.createDataFrame(
        [tuple(row.get(name) for name in TRANSACTION_FIELDS) for row in rows], TRANSACTION_SCHEMA
    )


def valid(**changes) -> dict:
    """A completed transaction made up for the tests, with some fields changed."""
    row = {
        "transaction_id": "TXN_7c1e",
        "customer_id": "CUST_410",
        "product_id": "PROD_088",
        "quantity": 4,
        "unit_price": 31.5,
        "total_amount": 126.0,
        "transaction_date": "2023-11-04T18:05:12",
        "payment_method": "Gift Card",
        "status": "completed",
        "customer_country": "Portugal",
        "product_category": "Garden",
    }
    row.update(changes)
    return row


# Made up for the tests: two customers, a Saturday and the Monday after.
THREE_ROWS = [
    valid(),
    valid(
        transaction_id="TXN_90ab",
        customer_id="CUST_733",
        product_id="PROD_019",
        quantity=7,
        unit_price=2.25,
        total_amount=15.75,
        transaction_date="2023-11-04T06:40:00",
        payment_method="Bank Transfer",
        customer_country="Chile",
    ),
    valid(
        transaction_id="TXN_e412",
        product_id="PROD_301",
        quantity=1,
        unit_price=640.0,
        total_amount=640.0,
        transaction_date="2023-11-06T22:59:59",
    ),
]
