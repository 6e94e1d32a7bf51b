"""Daily summaries of cleaned transactions that add up to longer periods, and the reports made of them.

Sums are kept as exact parts, distinct customers as HyperLogLog sketches and order values as KLL quantile
sketches. Sketches of different days or updates can be united, so no report reads a purchase again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.money import merged_money_sum, money_parts

# Size of the customer sketches: 2^14 buckets, 0.8% relative standard error.
CUSTOMER_SKETCH = 14
# Size of the order-value sketches: the rank of a percentile is off by less than 0.15% in 99 of 100 cases.
VALUE_SKETCH = 2000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Days that a customer counts as active in: the day itself, a week, a month.
ACTIVE_DAYS = {"day_customers": 1, "week_customers": 7, "month_customers": 30}


def daily_purchases(clean: DataFrame) -> DataFrame:
    """Per feed file, date and customer: orders, rows and money of the cleaned transactions."""
    return clean.groupBy("src_file", "transaction_date", "customer_id").agg(
        money_parts("total_amount").alias("money"),
        F.count("transaction_id").alias("orders"),
        F.count(F.lit(1)).alias("purchases"),
    )


def daily_sales_updates(purchases: DataFrame) -> DataFrame:
    """Per feed file and date: that date's sales over this file and all files before it, by name.

    A customer is new on a date in the first file that has a purchase of theirs for it. The running sums
    go over one row per file and date.
    """
    first = purchases.groupBy("transaction_date", "customer_id").agg(F.min("src_file").alias("src_file"))
    new = first.groupBy("src_file", "transaction_date").agg(F.count(F.lit(1)).alias("new_customers"))
    files = purchases.groupBy("src_file", "transaction_date").agg(
        *(F.sum(f"money.{part}").alias(part) for part in ("exact", "plain", "without_decimal_form", "amounts")),
        F.sum("orders").alias("orders"),
        F.sum("purchases").alias("purchases"),
    )
    same = (files.src_file == new.src_file) & files.transaction_date.eqNullSafe(new.transaction_date)
    money = F.struct("exact", "plain", "without_decimal_form", "amounts").alias("money")
    steps = files.join(new, same, "left").select(
        files.src_file, files.transaction_date, money, "orders", "purchases", "new_customers"
    )
    so_far = Window.partitionBy("transaction_date").orderBy("src_file")

    def running(name: str):
        return F.sum(name).over(so_far)

    exact, plain = running("money.exact").cast("double"), running("money.plain")
    revenue = F.when(running("money.without_decimal_form") > 0, plain).otherwise(exact)
    return steps.select(
        "src_file",
        "transaction_date",
        revenue.alias("daily_revenue"),
        running("orders").alias("daily_orders"),
        (revenue / running("purchases")).alias("avg_order_value"),
        F.coalesce(running("new_customers"), F.lit(0)).alias("unique_customers"),
    )


def daily_customers(clean: DataFrame) -> DataFrame:
    """Per date: a sketch of its different customers."""
    dated = clean.where("transaction_date is not null")
    return dated.groupBy("transaction_date").agg(F.hll_sketch_agg("customer_id", CUSTOMER_SKETCH).alias("customers"))


def active_customers(daily: DataFrame) -> DataFrame:
    """Different customers of each day, and of the week and the month that end with it.

    Each day's sketch is handed on to the days that still count it, where the sketches are united.
    """
    ages = F.sequence(F.lit(0), F.lit(max(ACTIVE_DAYS.values()) - 1))
    handed_on = daily.select("customers", "transaction_date", F.explode(ages).alias("age"))
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("customers")))).alias(name)
        for name, days in ACTIVE_DAYS.items()
    ]
    return (
        handed_on.withColumn("transaction_date", F.date_add("transaction_date", F.col("age")))
        .groupBy("transaction_date")
        .agg(*counts, F.min("age").alias("age"))
        .where("age = 0")  # dates with purchases of their own
        .drop("age")
    )


def daily_order_values(clean: DataFrame) -> DataFrame:
    """Per category and date: the number of purchases and a sketch of their amounts."""
    dated = clean.where("transaction_date is not null")
    return dated.groupBy("product_category", "transaction_date").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.kll_sketch_agg_double("total_amount", VALUE_SKETCH).alias("order_values"),
    )


def order_value_percentiles(daily: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of the order value per category, by day and by month."""
    periods = F.inline(
        F.array(
            F.struct(F.lit("day").alias("period"), F.col("transaction_date").alias("period_start")),
            F.struct(F.lit("month").alias("period"), F.trunc("transaction_date", "month").alias("period_start")),
        )
    )
    merged = (
        daily.select("product_category", "purchases", "order_values", periods)
        .groupBy("product_category", "period", "period_start")
        .agg(F.sum("purchases").alias("purchases"), F.kll_merge_agg_double("order_values", VALUE_SKETCH).alias("values"))
    )
    found = [F.kll_sketch_get_quantile_double("values", F.lit(p)).alias(name) for name, p in PERCENTILES.items()]
    return merged.select("product_category", "period", "period_start", "purchases", *found)


def sales_cube(clean: DataFrame) -> DataFrame:
    """Revenue, orders and customers by country, category and date, with all subtotals and the total.

    Purchases are summed per customer first, so the eight copies that the subtotals need are fewer rows.
    ``*_total`` tells a subtotal from a value that is NULL.
    """
    keys = {"customer_country": "country_total", "product_category": "category_total", "transaction_date": "date_total"}
    sums = clean.groupBy(*keys, "customer_id").agg(
        money_parts("total_amount").alias("money"), F.count("transaction_id").alias("orders")
    )
    return sums.cube(*keys).agg(
        *((F.grouping(key) == 1).alias(name) for key, name in keys.items()),
        merged_money_sum("money").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
