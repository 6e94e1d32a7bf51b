"""Batch jobs over the transaction feed.

Every job takes a session and the folder holding the input tables
(``<data_dir>/txn_json.parquet``: one feed line per row, in column ``line``)
and returns a DataFrame. Jobs that write put their output in a new folder
under the shared checkpoint folder (``shopstream.session.run_folder``) unless
an output path is given, and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.bands import amount_category as amount_band
from shopstream.functions.money import money_sum
from shopstream.functions.time import day_of_week as weekday
from shopstream.functions.time import hour_of_day as hour
from shopstream.functions.time import is_weekend as weekend
from shopstream.functions.time import transaction_day as calendar_day
from shopstream.operators import cleaning, quality, reports, views
from shopstream.session import run_folder, saved_copy, use_utc
from shopstream.sources.feed import parse_feed_lines, parse_feed_lines_with_flags
from shopstream.sources.feed import read_transactions as read_feed_files
from shopstream.sources.feed import write_transactions_json as write_feed
from shopstream.sources.store import read_processed, read_report as read_saved_report
from shopstream.sources.store import write_processed as write_processed_table
from shopstream.sources.store import write_reports as write_report_folders
from shopstream.sources.tables import read_table, spread

FEED_TABLE = "txn_json"


# --- reading and cleaning -------------------------------------------------


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines parsed with the fixed eleven-field schema; bad lines become NULL fields."""
    use_utc(spark)
    return parse_feed_lines(spread(read_table(spark, data_dir, FEED_TABLE).select("line")))


def filter_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose status is exactly 'completed'."""
    return read_transactions(spark, data_dir).transform(cleaning.filter_completed)


def filter_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with a total amount above 0."""
    return read_transactions(spark, data_dir).transform(cleaning.filter_positive_amount)


def filter_positive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with a quantity above 0."""
    return read_transactions(spark, data_dir).transform(cleaning.filter_positive_quantity)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with a customer id, a product id and a usable amount."""
    return read_transactions(spark, data_dir).transform(cleaning.drop_incomplete)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned feed rows with the date parsed."""
    return read_transactions(spark, data_dir).transform(cleaning.clean_transactions)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row's date text and its parsed timestamp."""
    return (
        read_transactions(spark, data_dir)
        .transform(cleaning.with_parsed_timestamp)
        .select("transaction_date", "transaction_timestamp")
    )


def transaction_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed timestamp and its UTC calendar date."""
    return parse_timestamp(spark, data_dir).select(
        "transaction_timestamp",
        calendar_day("transaction_timestamp").alias("transaction_date"),
    )


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed timestamp and its UTC hour."""
    return parse_timestamp(spark, data_dir).select(
        "transaction_timestamp", hour("transaction_timestamp").alias("hour_of_day")
    )


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed timestamp and its day of the week (1 Sunday to 7 Saturday)."""
    return parse_timestamp(spark, data_dir).select(
        "transaction_timestamp", weekday("transaction_timestamp").alias("day_of_week")
    )


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day of the week and whether it is a weekend day."""
    return day_of_week(spark, data_dir).select(
        "day_of_week", weekend("day_of_week").alias("is_weekend")
    )


def amount_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed amount and its band."""
    return read_transactions(spark, data_dir).select(
        "total_amount", amount_band("total_amount").alias("amount_category")
    )


def add_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with hour, weekday, weekend flag and amount band."""
    return clean_transactions(spark, data_dir).transform(cleaning.add_features)


def processed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed table as a plan (clean, then features), not yet written."""
    return read_transactions(spark, data_dir).transform(cleaning.prepare)


def project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven summary columns of the processed rows."""
    return processed_transactions(spark, data_dir).transform(cleaning.project_summary)


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A few processed rows for a quick look."""
    return views.preview(processed_transactions(spark, data_dir), n)


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day of the feed files: lines, blank and empty records, cleaning and late arrivals."""
    use_utc(spark)
    lines = spread(read_table(spark, data_dir, FEED_TABLE).select("src_file", "line"))
    return quality.feed_quality(parse_feed_lines_with_flags(lines))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction date: cleaned rows and revenue, and how much of them repeats a record."""
    return quality.duplicate_transactions(clean_transactions(spark, data_dir))


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows before and after cleaning, in one row."""
    return quality.record_counts(read_transactions(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows per exact status value."""
    return quality.status_distribution(read_transactions(spark, data_dir))


# --- writing the processed table and the feed -----------------------------


def prepare_transactions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Batch entry job: parse, clean, add features, write the processed table, return it as written."""
    out = out or run_folder(spark, "processed")
    write_processed_table(processed_transactions(spark, data_dir), out)
    return read_processed(spark, out)


def write_processed(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The processed rows written to a Parquet folder (replacing it) and read back."""
    return prepare_transactions(spark, data_dir, out)


def write_transactions_json(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The parsed feed written as JSON Lines (replacing the folder) and read back."""
    out = out or run_folder(spark, "feed-json")
    write_feed(read_transactions(spark, data_dir), out)
    return read_feed_files(spark, out)


# --- reports ---------------------------------------------------------------


def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return reports.REPORTS[name](processed_transactions(spark, data_dir))


def sales_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales report."""
    return _report(spark, data_dir, "sales_performance")


def customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer report with recency and segment.

    The per-customer totals are saved to the shared folder first, so the
    latest date (a scalar over the totals) does not parse the feed again.
    """
    totals = saved_copy(reports.customer_totals(processed_transactions(spark, data_dir)), "customer-totals")
    return reports.customer_behavior_from_totals(totals)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product report."""
    return _report(spark, data_dir, "product_performance")


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sales report."""
    return _report(spark, data_dir, "hourly_patterns")


def country_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country report."""
    return _report(spark, data_dir, "country_analysis")


def category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category report."""
    return _report(spark, data_dir, "category_analysis")


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer purchase totals."""
    return reports.customer_totals(processed_transactions(spark, data_dir))


def customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer spend and segment over cleaned rows."""
    return reports.customer_segments(clean_transactions(spark, data_dir))


def days_since_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer last purchase and days from it to the latest date in the data.

    The per-customer dates are saved first, so the latest date is a scalar
    over them rather than a second pass over the feed.
    """
    last = saved_copy(reports.last_purchases(clean_transactions(spark, data_dir)), "last-purchases")
    return reports.recency_from_last_purchases(last)


def latest_transaction_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest date of the cleaned rows, in one row."""
    return reports.latest_transaction_date(clean_transactions(spark, data_dir))


def report_summary(spark: SparkSession, root: str, with_revenue: bool = True) -> DataFrame:
    """Per saved report under ``root``: its name, row count and (optionally) money total."""
    parts = []
    for name, money in reports.REPORT_REVENUE_COLUMNS.items():
        saved = read_saved_report(spark, root, name)
        measures = [F.count(F.lit(1)).alias("row_count")]
        if with_revenue:
            measures.append(money_sum(money).alias("revenue"))
        parts.append(saved.agg(*measures).select(F.lit(name).alias("report"), "*"))
    summary = parts[0]
    for part in parts[1:]:
        summary = summary.unionByName(part)
    return summary


def batch_reports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Batch entry job: write the processed table and the six reports computed from it.

    The processed table is written once and read back, so the six reports
    scan only the Parquet columns they need instead of parsing the feed again.
    Output: ``<out>/processed`` and ``<out>/reports/<name>``. Returns one row
    per report with its row count and money total.
    """
    out = out or run_folder(spark, "batch")
    processed = prepare_transactions(spark, data_dir, f"{out}/processed")
    root = f"{out}/reports"
    write_report_folders(reports.build_reports(processed), root)
    return report_summary(spark, root)


def write_reports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The six reports written under one root; one row per report with its read-back row count.

    The feed is parsed once: the reports are built from a saved copy of the processed table.
    """
    root = out or run_folder(spark, "reports")
    processed = saved_copy(processed_transactions(spark, data_dir), "processed")
    write_report_folders(reports.build_reports(processed), root)
    return report_summary(spark, root, with_revenue=False)


def saved_report(spark: SparkSession, data_dir: str, name: str, root: str | None = None) -> DataFrame:
    """Report ``name`` saved under ``root``; without ``root`` it is computed and saved first."""
    if root is None:
        root = run_folder(spark, "reports")
        if name in reports.REPORTS:
            if name == "customer_behavior":
                report = customer_behavior(spark, data_dir)
            else:
                report = _report(spark, data_dir, name)
            write_report_folders({name: report}, root)
    return read_saved_report(spark, root, name)


def read_report(
    spark: SparkSession, data_dir: str, name: str = "sales_performance", root: str | None = None
) -> DataFrame:
    """One report read back from the folder it was saved to, by default a new one."""
    return saved_report(spark, data_dir, name, root)


def first_sales_days(
    spark: SparkSession, data_dir: str, n: int = 20, root: str | None = None
) -> DataFrame:
    """Earliest days of the saved daily sales report."""
    return views.first_sales_days(saved_report(spark, data_dir, "sales_performance", root), n)


def top_customers(
    spark: SparkSession, data_dir: str, n: int = 15, root: str | None = None
) -> DataFrame:
    """Top spenders of the saved customer report."""
    return views.top_customers(saved_report(spark, data_dir, "customer_behavior", root), n)


def top_products(
    spark: SparkSession, data_dir: str, n: int = 15, root: str | None = None
) -> DataFrame:
    """Highest-revenue rows of the saved product report."""
    return views.top_products(saved_report(spark, data_dir, "product_performance", root), n)


def hourly_profile(
    spark: SparkSession, data_dir: str, n: int = 24, root: str | None = None
) -> DataFrame:
    """The saved hourly report in hour order."""
    return views.hourly_profile(saved_report(spark, data_dir, "hourly_patterns", root), n)


def top_countries(
    spark: SparkSession, data_dir: str, n: int = 20, root: str | None = None
) -> DataFrame:
    """Highest-revenue countries of the saved country report."""
    return views.top_countries(saved_report(spark, data_dir, "country_analysis", root), n)


def top_categories(
    spark: SparkSession, data_dir: str, n: int = 20, root: str | None = None
) -> DataFrame:
    """Highest-revenue categories of the saved category report."""
    return views.top_categories(saved_report(spark, data_dir, "category_analysis", root), n)


def report_views(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Viewer job: the sorted top-N view of each report saved under ``root``."""
    return {
        name: view(read_saved_report(spark, root, name), n)
        for name, (view, n) in views.REPORT_VIEWS.items()
    }


def report_readback(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Viewer job: the batch reports and the stream archive written, then read back and shown.

    One row per shown line: ``view`` (the report name, or 'archive' for the
    archived transaction count), ``position`` in the view's order and ``row``
    as JSON text.
    """
    from shopstream.plans.live import run_archive
    from shopstream.sources.archive import read_archive

    out = out or run_folder(spark, "readback")
    batch_reports(spark, data_dir, out)
    archived = read_archive(spark, run_archive(spark, data_dir, out=f"{out}/archive"))
    count = archived.agg(F.count("transaction_id").alias("total_transaction"))
    parts = [
        count.select(
            F.lit("archive").alias("view"),
            F.lit(1).alias("position"),
            F.to_json(F.struct("total_transaction")).alias("row"),
        )
    ]
    for name, view in report_views(spark, f"{out}/reports").items():
        parts.append(views.numbered_view(name, view))
    shown = parts[0]
    for part in parts[1:]:
        shown = shown.unionByName(part)
    return shown
