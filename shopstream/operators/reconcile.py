"""Reconciling the batch feed with the stream archive, and the live metrics with the backfill.

The batch path (JSON Lines feed) and the live path (topic → archive) carry
overlapping transactions. Reconciling them per transaction date shows where
one path has orders or revenue the other lacks, without a join: the two sides
are unioned with a side marker and aggregated once, so Spark pre-aggregates
each side map-side and shuffles one partial row per date and task. A NULL
date (text that is not a valid time) is one group on both sides, as in the
daily sales report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.money import money_sum
from shopstream.operators.windows import sliding_window

FEED = "feed"
ARCHIVE = "archive"


def _side(df: DataFrame, name: str) -> DataFrame:
    return df.select("transaction_date", "transaction_id", "total_amount", F.lit(name).alias("side"))


def _orders_of(name: str) -> Column:
    return F.count(F.when(F.col("side") == name, F.col("transaction_id")))


def _revenue_of(name: str) -> Column:
    return F.coalesce(money_sum(F.when(F.col("side") == name, F.col("total_amount"))), F.lit(0.0))


def daily_reconciliation(feed: DataFrame, archive: DataFrame) -> DataFrame:
    """Per transaction date: orders and revenue of each path, and archive minus feed.

    Both inputs are cleaned transactions (``transaction_date`` a DATE). Orders
    are non-NULL transaction ids; revenue is the exact money sum, 0.0 for a
    path with no rows that day. Ordered by date, NULL first.
    """
    both = _side(feed, FEED).unionByName(_side(archive, ARCHIVE))
    return (
        both.groupBy("transaction_date")
        .agg(
            _orders_of(FEED).alias("feed_orders"),
            _revenue_of(FEED).alias("feed_revenue"),
            _orders_of(ARCHIVE).alias("archive_orders"),
            _revenue_of(ARCHIVE).alias("archive_revenue"),
        )
        .withColumns(
            {
                "orders_difference": F.col("archive_orders") - F.col("feed_orders"),
                "revenue_difference": F.col("archive_revenue") - F.col("feed_revenue"),
            }
        )
        .orderBy(F.col("transaction_date").asc_nulls_first())
    )


WINDOW_KEYS = ["window_start", "window_end", "product_category"]


def _window_side(df: DataFrame, name: str) -> DataFrame:
    return df.select(*WINDOW_KEYS, "order_count", "revenue", "total_items_sold", F.lit(name).alias("side"))


def _value_of(name: str, column: str) -> Column:
    # Each side has at most one row per window and category.
    return F.max(F.when(F.col("side") == name, F.col(column)))


def late_contributions(live: DataFrame, backfill: DataFrame) -> DataFrame:
    """Per window and category: what the live metrics lack against the exact backfill.

    ``live`` is the final output of the watermarked metrics stream and
    ``backfill`` the same metrics recomputed in batch over the whole history.
    A window and category is listed when the live run has no row for it, or
    other orders, items or revenue: contributions the watermark dropped as
    late (revenue can rise when a dropped amount was negative). ``dropped_*`` is backfill minus live; a missing live row counts as
    zero. Like the reconciliation, this is one union and one aggregate, so a
    NULL category is matched like any other. Ordered by window, then
    category (NULL first).
    """
    both = _window_side(backfill, "backfill").unionByName(_window_side(live, "live"))
    compared = both.groupBy(*WINDOW_KEYS).agg(
        _value_of("backfill", "order_count").alias("_backfill_orders"),
        _value_of("live", "order_count").alias("_live_orders"),
        _value_of("backfill", "revenue").alias("_backfill_revenue"),
        _value_of("live", "revenue").alias("_live_revenue"),
        _value_of("backfill", "total_items_sold").alias("_backfill_items"),
        _value_of("live", "total_items_sold").alias("_live_items"),
        F.count_if(F.col("side") == "live").alias("_live_rows"),
    )
    complete = (
        (F.col("_live_rows") > 0)
        & F.col("_live_orders").eqNullSafe(F.col("_backfill_orders"))
        & F.col("_live_items").eqNullSafe(F.col("_backfill_items"))
        & F.col("_live_revenue").eqNullSafe(F.col("_backfill_revenue"))
    )
    orders = {side: F.coalesce(F.col(f"_{side}_orders"), F.lit(0)) for side in ("backfill", "live")}
    revenue = {side: F.coalesce(F.col(f"_{side}_revenue"), F.lit(0.0)) for side in ("backfill", "live")}
    items = {side: F.coalesce(F.col(f"_{side}_items"), F.lit(0)) for side in ("backfill", "live")}
    return (
        compared.where(~complete)
        .select(
            *WINDOW_KEYS,
            orders["backfill"].alias("backfill_orders"),
            orders["live"].alias("live_orders"),
            (orders["backfill"] - orders["live"]).alias("dropped_orders"),
            revenue["backfill"].alias("backfill_revenue"),
            revenue["live"].alias("live_revenue"),
            (revenue["backfill"] - revenue["live"]).alias("dropped_revenue"),
            (items["backfill"] - items["live"]).alias("dropped_items"),
        )
        .orderBy("window_start", F.col("product_category").asc_nulls_first())
    )


def retry_inflation(flagged: DataFrame) -> DataFrame:
    """Per window and category: how much producer retries inflate the window metrics.

    ``flagged`` holds every completed record, as the live view counts them,
    with ``is_retry`` (``retries.flag_repeats``). Both counts come from one
    aggregate. Only windows where retries change something are listed, ordered
    by window, then category (NULL first).
    """
    first = ~F.col("is_retry")

    def once(name: str) -> Column:
        return F.when(first, F.col(name))

    sums = flagged.groupBy(sliding_window("timestamp").alias("window"), "product_category").agg(
        F.count("transaction_id").alias("orders"),
        F.count(once("transaction_id")).alias("orders_without_retries"),
        money_sum("total_amount").alias("_revenue"),
        money_sum(once("total_amount")).alias("_once_revenue"),
        F.sum("quantity").alias("_items"),
        F.sum(once("quantity")).alias("_once_items"),
    )
    same = (
        (F.col("orders") == F.col("orders_without_retries"))
        & F.col("_items").eqNullSafe(F.col("_once_items"))
        & F.col("_revenue").eqNullSafe(F.col("_once_revenue"))
    )
    revenue, once_revenue = (F.coalesce(x, F.lit(0.0)) for x in ("_revenue", "_once_revenue"))
    items, once_items = (F.coalesce(x, F.lit(0)) for x in ("_items", "_once_items"))
    return (
        sums.where(~same)
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "product_category",
            "orders",
            "orders_without_retries",
            (F.col("orders") - F.col("orders_without_retries")).alias("repeated_orders"),
            revenue.alias("revenue"),
            once_revenue.alias("revenue_without_retries"),
            (revenue - once_revenue).alias("repeated_revenue"),
            (items - once_items).alias("repeated_items"),
        )
        .orderBy("window_start", F.col("product_category").asc_nulls_first())
    )
