"""Cleaning, features and data-quality counts over hand-built transactions."""

from __future__ import annotations

import datetime as dt

from rows import THREE_ROWS, transactions, valid

from shopstream.operators import cleaning
from shopstream.schemas import CLEAN_SCHEMA, PROCESSED_SCHEMA


def types(schema):
    return [(f.name, f.dataType) for f in schema]


def test_three_rows_features(spark):
    processed = cleaning.prepare(transactions(spark, THREE_ROWS))
    assert types(processed.schema) == types(PROCESSED_SCHEMA)
    got = processed.select("hour_of_day", "day_of_week", "is_weekend", "amount_category").collect()
    assert [tuple(r) for r in got] == [
        (18, 7, True, "Medium"),
        (6, 7, True, "Small"),
        (22, 2, False, "Large"),
    ]


def test_clean_schema_and_date_replaced_in_place(spark):
    clean = cleaning.clean_transactions(transactions(spark, THREE_ROWS))
    assert types(clean.schema) == types(CLEAN_SCHEMA)
    assert [r.transaction_date for r in clean.collect()] == [
        dt.date(2023, 11, 4),
        dt.date(2023, 11, 4),
        dt.date(2023, 11, 6),
    ]


def test_works_without_product_category(spark):
    df = transactions(spark, THREE_ROWS).drop("product_category")
    assert cleaning.clean_transactions(df).count() == 3


def kept(spark, **changes) -> int:
    return cleaning.clean_transactions(transactions(spark, [valid(**changes)])).count()


def test_status_must_be_exactly_completed(spark):
    for status in ["pending", "failed", "Completed", "COMPLETED", " completed", "completed ", None]:
        assert kept(spark, status=status) == 0, status
    assert kept(spark) == 1


def test_amount_quantity_and_id_rules(spark):
    for changes in [
        {"total_amount": 0.0},
        {"total_amount": -1.0},
        {"total_amount": None},
        {"total_amount": float("nan")},
        {"quantity": 0},
        {"quantity": None},
        {"customer_id": None},
        {"product_id": None},
    ]:
        assert kept(spark, **changes) == 0, changes
    assert kept(spark, customer_id="") == 1
    assert kept(spark, product_id="") == 1


def test_bad_dates_are_kept_with_null_dates(spark):
    for text in ["junk", "", "2024-02-30T00:00:00", "15/01/2024"]:
        row = cleaning.prepare(transactions(spark, [valid(transaction_date=text)])).first()
        assert row.transaction_timestamp is None and row.transaction_date is None
        assert row.hour_of_day is None and row.day_of_week is None
        assert row.is_weekend is False


def test_repeats_stay_and_null_id_counts(spark):
    rows = [valid(), valid(), valid(transaction_id=None)]
    assert cleaning.clean_transactions(transactions(spark, rows)).count() == 3


def test_individual_filters(spark):
    rows = [
        valid(),
        valid(status="pending"),
        valid(total_amount=float("nan")),
        valid(total_amount=-2.0),
        valid(quantity=0),
        valid(customer_id=None),
    ]
    df = transactions(spark, rows)
    assert cleaning.filter_completed(df).count() == 5
    # NaN is greater than every number, so it passes the amount filter.
    assert cleaning.filter_positive_amount(df).count() == 5
    assert cleaning.filter_positive_quantity(df).count() == 5
    assert cleaning.drop_incomplete(df).count() == 4


def test_project_summary_columns(spark):
    summary = cleaning.project_summary(cleaning.prepare(transactions(spark, THREE_ROWS)))
    assert summary.columns == [
        "transaction_id",
        "customer_id",
        "product_id",
        "total_amount",
        "transaction_date",
        "product_category",
        "amount_category",
    ]
