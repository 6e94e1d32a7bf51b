"""Reports from saved daily summaries, which are brought up to date from new feed files only.

``store`` is the folder of the summaries. With the store of an earlier run, a job parses only the lines of
files that came since; without one, it starts a new store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import summaries
from shopstream.operators.cleaning import clean_transactions
from shopstream.plans.batch import FEED_TABLE
from shopstream.plans.batch import clean_transactions as clean_feed
from shopstream.session import run_folder, use_utc
from shopstream.sources.feed import parse_feed_lines_with_flags
from shopstream.sources.summaries import add_new_files, read_summary
from shopstream.sources.tables import read_table, spread


def _summary(spark: SparkSession, data_dir: str, store: str | None, name: str, summarise) -> DataFrame:
    """The named summary, made by ``summarise`` from cleaned rows, with all files of the feed in it."""
    use_utc(spark)
    store = store or run_folder(spark, name)
    lines = read_table(spark, data_dir, FEED_TABLE).select("src_file", "line")

    def from_lines(new: DataFrame) -> DataFrame:
        return summarise(clean_transactions(parse_feed_lines_with_flags(spread(new))))

    add_new_files(lines, store, {name: from_lines})
    return read_summary(spark, store, name)


def daily_sales_updates(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """How each feed file revised the sales of each date."""
    purchases = _summary(spark, data_dir, store, "daily_purchases", summaries.daily_purchases)
    return summaries.daily_sales_updates(purchases)


def active_customers(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Different customers per day, week and month up to each date with purchases."""
    return summaries.active_customers(_summary(spark, data_dir, store, "daily_customers", summaries.daily_customers))


def order_value_percentiles(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Order-value percentiles per category, by day and by month."""
    daily = _summary(spark, data_dir, store, "daily_order_values", summaries.daily_order_values)
    return summaries.order_value_percentiles(daily)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by country, category and date with every subtotal, in one table."""
    return summaries.sales_cube(clean_feed(spark, data_dir))
