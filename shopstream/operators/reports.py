"""The six sales reports and the customer measures they are built from.

All reports are single ``groupBy().agg()`` plans. Sums, counts and averages are
algebraic, so Spark combines them map-side before the shuffle and a hot key
(one busy customer, one popular product) costs one partial row per task, not a
third of the data in one task. Exact distinct counts are planned by Spark as a
shuffle on (group, value) followed by a shuffle on the group, both pre-aggregated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.bands import customer_segment as segment_of
from shopstream.functions.money import money_average, money_sum


def _rows() -> Column:
    return F.count(F.lit(1))


def _orders() -> Column:
    # Orders are non-NULL transaction ids; repeated ids count each time.
    return F.count("transaction_id")


def latest_date_column(df: DataFrame) -> Column:
    """Scalar subquery: the latest transaction_date of ``df`` (NULL dates ignored).

    Spark runs it once as its own small aggregate and inlines the value; no
    join and no value passes through Python.
    """
    return df.agg(F.max("transaction_date")).scalar()


def latest_transaction_date(df: DataFrame) -> DataFrame:
    """One row: the latest transaction date of cleaned rows, NULL if there is none."""
    return df.agg(F.max("transaction_date").alias("latest_transaction_date"))


def sales_performance(df: DataFrame) -> DataFrame:
    """Daily revenue, orders, average order value and distinct customers, by date."""
    return (
        df.groupBy("transaction_date")
        .agg(
            money_sum("total_amount").alias("daily_revenue"),
            _orders().alias("daily_orders"),
            money_average("total_amount", _rows()).alias("avg_order_value"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .orderBy(F.col("transaction_date").asc_nulls_first())
    )


def customer_totals(df: DataFrame) -> DataFrame:
    """Per customer: orders, spend, average order value, first and last purchase date."""
    return df.groupBy("customer_id").agg(
        _orders().alias("total_orders"),
        money_sum("total_amount").alias("total_spent"),
        money_average("total_amount", _rows()).alias("avg_order_value"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
    )


def days_since(last_purchase: Column, latest: Column) -> Column:
    """Days from a last purchase to the reference date (NULL if either is NULL)."""
    return F.datediff(latest, last_purchase)


def customer_behavior(df: DataFrame) -> DataFrame:
    """Customer totals with recency in days and a spend segment; unordered."""
    latest = latest_date_column(df)
    return customer_totals(df).withColumns(
        {
            "days_since_last_purchase": days_since(F.col("last_purchase"), latest),
            "customer_segment": segment_of("total_spent"),
        }
    )


def customer_behavior_from_totals(totals: DataFrame) -> DataFrame:
    """Customer totals with recency and segment, the latest date taken from the totals.

    The latest transaction date equals the greatest ``last_purchase``, so a
    saved totals table answers both without going back to the transactions.
    """
    latest = totals.agg(F.max("last_purchase")).scalar()
    return totals.withColumns(
        {
            "days_since_last_purchase": days_since(F.col("last_purchase"), latest),
            "customer_segment": segment_of("total_spent"),
        }
    )


def customer_segments(df: DataFrame) -> DataFrame:
    """Per customer: total spend and its segment."""
    return (
        df.groupBy("customer_id")
        .agg(money_sum("total_amount").alias("total_spent"))
        .withColumn("customer_segment", segment_of("total_spent"))
    )


def last_purchases(df: DataFrame) -> DataFrame:
    """Per customer: the latest transaction date (NULL dates ignored)."""
    return df.groupBy("customer_id").agg(F.max("transaction_date").alias("last_purchase"))


def recency_from_last_purchases(last: DataFrame) -> DataFrame:
    """Days from each last purchase to the greatest last purchase of all customers."""
    latest = last.agg(F.max("last_purchase")).scalar()
    return last.withColumn("days_since_last_purchase", days_since(F.col("last_purchase"), latest))


def customer_recency(df: DataFrame) -> DataFrame:
    """Per customer: last purchase date and days from it to the latest date in ``df``."""
    latest = latest_date_column(df)
    return last_purchases(df).withColumn(
        "days_since_last_purchase", days_since(F.col("last_purchase"), latest)
    )


def product_performance(df: DataFrame) -> DataFrame:
    """Per (product, category): quantity, revenue, purchases and distinct buyers."""
    return (
        df.groupBy("product_id", "product_category")
        .agg(
            F.sum("quantity").alias("total_quantity_sold"),
            money_sum("total_amount").alias("total_revenue"),
            _orders().alias("times_purchased"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .orderBy(
            F.col("total_revenue").desc(),
            F.col("product_id").asc_nulls_first(),
            F.col("product_category").asc_nulls_first(),
        )
    )


def hourly_patterns(df: DataFrame) -> DataFrame:
    """Per hour of day over all dates: revenue, orders and average order value."""
    return (
        df.groupBy("hour_of_day")
        .agg(
            money_sum("total_amount").alias("hourly_revenue"),
            _orders().alias("hourly_orders"),
            money_average("total_amount", _rows()).alias("avg_order_value"),
        )
        .orderBy(F.col("hour_of_day").asc_nulls_first())
    )


def country_analysis(df: DataFrame) -> DataFrame:
    """Per customer country: revenue, orders, distinct customers, average order value."""
    return (
        df.groupBy("customer_country")
        .agg(
            money_sum("total_amount").alias("total_revenue"),
            _orders().alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
            money_average("total_amount", _rows()).alias("avg_order_value"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("customer_country").asc_nulls_first())
    )


def category_analysis(df: DataFrame) -> DataFrame:
    """Per product category: revenue, orders, average order value, distinct products."""
    return (
        df.groupBy("product_category")
        .agg(
            money_sum("total_amount").alias("category_revenue"),
            _orders().alias("category_orders"),
            money_average("total_amount", _rows()).alias("avg_category_order_value"),
            F.count_distinct("product_id").alias("unique_products"),
        )
        .orderBy(F.col("category_revenue").desc(), F.col("product_category").asc_nulls_first())
    )


# The six saved reports: folder name -> builder over processed transactions.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sales_performance": sales_performance,
    "customer_behavior": customer_behavior,
    "product_performance": product_performance,
    "hourly_patterns": hourly_patterns,
    "country_analysis": country_analysis,
    "category_analysis": category_analysis,
}

# The money column of each report; each sums to the revenue of its input.
REPORT_REVENUE_COLUMNS: dict[str, str] = {
    "sales_performance": "daily_revenue",
    "customer_behavior": "total_spent",
    "product_performance": "total_revenue",
    "hourly_patterns": "hourly_revenue",
    "country_analysis": "total_revenue",
    "category_analysis": "category_revenue",
}

REPORT_NAMES = tuple(REPORTS)


def build_reports(processed: DataFrame) -> dict[str, DataFrame]:
    """All six reports over one processed table, keyed by folder name."""
    return {name: build(processed) for name, build in REPORTS.items()}
