"""The six reports, their order, the top-N views and the cross-report invariants."""

from __future__ import annotations

import datetime as dt

from rows import THREE_ROWS, transactions, valid

from shopstream.functions.money import money_sum
from shopstream.operators import cleaning, reports


def processed(spark, rows):
    return cleaning.prepare(transactions(spark, rows))


def test_daily_sales_on_three_rows(spark):
    got = [tuple(r) for r in reports.sales_performance(processed(spark, THREE_ROWS)).collect()]
    assert got == [
        (dt.date(2023, 11, 4), 141.75, 2, 70.875, 2),
        (dt.date(2023, 11, 6), 640.0, 1, 640.0, 1),
    ]


def test_customer_behavior_on_three_rows(spark):
    got = sorted(tuple(r) for r in reports.customer_behavior(processed(spark, THREE_ROWS)).collect())
    assert got == [
        ("CUST_410", 2, 766.0, 383.0, dt.date(2023, 11, 4), dt.date(2023, 11, 6), 0, "Premium"),
        ("CUST_733", 1, 15.75, 15.75, dt.date(2023, 11, 4), dt.date(2023, 11, 4), 2, "Occasional"),
    ]


def test_hourly_and_country_on_three_rows(spark):
    df = processed(spark, THREE_ROWS)
    assert [tuple(r) for r in reports.hourly_patterns(df).collect()] == [
        (6, 15.75, 1, 15.75),
        (18, 126.0, 1, 126.0),
        (22, 640.0, 1, 640.0),
    ]
    assert [tuple(r) for r in reports.country_analysis(df).collect()] == [
        ("Portugal", 766.0, 2, 1, 383.0),
        ("Chile", 15.75, 1, 1, 15.75),
    ]


def test_null_groups_sort_first_and_ties_break_on_key(spark):
    rows = [
        valid(transaction_date="junk", total_amount=10.0),
        valid(transaction_date="2024-01-02T00:00:00", total_amount=10.0, customer_country="b"),
        valid(transaction_date="2024-01-01T00:00:00", total_amount=10.0, customer_country="a"),
        valid(total_amount=10.0, customer_country=None),
    ]
    df = processed(spark, rows)
    dates = [r.transaction_date for r in reports.sales_performance(df).collect()]
    assert dates == [None, dt.date(2023, 11, 4), dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    countries = [r.customer_country for r in reports.country_analysis(df).collect()]
    # Every country has the same revenue, so the key decides, NULL first.
    assert countries == [None, "Portugal", "a", "b"]
    hours = [r.hour_of_day for r in reports.hourly_patterns(df).collect()]
    assert hours[0] is None


def test_product_twice_with_two_categories_and_exact_distincts(spark):
    rows = [
        valid(product_category="Books"),
        valid(product_category="Books "),
        valid(product_category="Books", customer_id="CUST_002"),
        valid(product_category="Books", transaction_id=None),
    ]
    got = {
        (r.product_id, r.product_category): (r.times_purchased, r.unique_customers, r.total_quantity_sold)
        for r in reports.product_performance(processed(spark, rows)).collect()
    }
    assert got == {("PROD_088", "Books"): (2, 2, 12), ("PROD_088", "Books "): (1, 1, 4)}


def test_average_divides_by_rows_not_orders(spark):
    rows = [valid(total_amount=10.0), valid(total_amount=20.0, transaction_id=None)]
    row = reports.sales_performance(processed(spark, rows)).first()
    assert (row.daily_revenue, row.daily_orders, row.avg_order_value) == (30.0, 1, 15.0)


def test_recency_uses_latest_date_in_data(spark):
    rows = [
        valid(customer_id="a", transaction_date="2024-01-01T00:00:00"),
        valid(customer_id="b", transaction_date="2031-07-04T12:00:00"),
        valid(customer_id="c", transaction_date="junk"),
    ]
    got = {r.customer_id: r.days_since_last_purchase for r in reports.customer_recency(
        cleaning.clean_transactions(transactions(spark, rows))).collect()}
    assert got == {"a": (dt.date(2031, 7, 4) - dt.date(2024, 1, 1)).days, "b": 0, "c": None}


def test_all_reports_sum_to_the_same_revenue(spark, small_dir):
    from shopstream.plans.batch import processed_transactions

    df = processed_transactions(spark, small_dir)
    expected = df.agg(money_sum("total_amount")).first()[0]
    for name, report in reports.build_reports(df).items():
        column = reports.REPORT_REVENUE_COLUMNS[name]
        assert report.agg(money_sum(column)).first()[0] == expected, name


def test_reports_do_not_depend_on_partitioning(spark, small_dir):
    from shopstream.plans.batch import processed_transactions

    df = processed_transactions(spark, small_dir)
    for name, build in reports.REPORTS.items():
        one = sorted(map(tuple, build(df.repartition(1)).collect()), key=repr)
        many = sorted(map(tuple, build(df.repartition(13)).collect()), key=repr)
        assert one == many, name


def test_empty_input_gives_empty_reports_with_schemas(spark):
    df = processed(spark, THREE_ROWS).limit(0)
    for name, report in reports.build_reports(df).items():
        assert report.count() == 0, name
        assert report.columns, name


def test_parts_of_a_cent_are_summed_exactly(spark):
    rows = [valid(total_amount=0.004) for _ in range(1000)]
    daily = reports.sales_performance(processed(spark, rows)).first()
    assert daily[1] == 4.0
