"""Reference SQL for DuckDB, used to check the jobs against an independent engine.

Each statement runs over the input tables registered as DuckDB views under
their own names (``txn_json``, ``txn_messages``, ``order_lines``, ``catalog``,
``shoppers``). The shared steps are named subqueries kept in ``.sql`` files
beside the jobs: ``feed_lines`` (every line with its file and a blank flag),
``feed`` (the parsed feed), ``parsed`` (date text and its
timestamp), ``clean``, ``processed``, ``messages`` (decoded records) and
``live`` (completed records) and ``archive_clean`` (completed records
after the batch cleaning rules). Queries whose result is open (sampled rows,
JSON bytes, sketched distinct counts) have no statement here; their tests
use round trips and error bounds instead.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

# Shared steps, in dependency order: name -> file.
SHARED_STEPS = {
    "feed_lines": "feed_lines.sql",
    "feed": "feed_rows.sql",
    "parsed": "parsed_timestamps.sql",
    "clean": "clean_rows.sql",
    "clean_lines": "clean_lines.sql",
    "processed": "processed_rows.sql",
    "messages": "message_rows.sql",
    "live": "live_transactions.sql",
    "archive_clean": "archive_clean_rows.sql",
    "assembled": "assembled_transactions.sql",
}

# Calendar features of every parsed feed timestamp (UTC).
TRANSACTION_DAY_SQL = """
SELECT transaction_timestamp, CAST(timezone('UTC', transaction_timestamp) AS DATE) AS transaction_date
FROM parsed
"""
HOUR_OF_DAY_SQL = """
SELECT transaction_timestamp, CAST(hour(timezone('UTC', transaction_timestamp)) AS INTEGER) AS hour_of_day
FROM parsed
"""
DAY_OF_WEEK_SQL = """
SELECT transaction_timestamp, CAST(dayofweek(timezone('UTC', transaction_timestamp)) + 1 AS INTEGER) AS day_of_week
FROM parsed
"""
IS_WEEKEND_SQL = """
SELECT day_of_week, coalesce(day_of_week IN (1, 7), false) AS is_weekend
FROM (
    SELECT CAST(dayofweek(timezone('UTC', transaction_timestamp)) + 1 AS INTEGER) AS day_of_week
    FROM parsed
) AS days
"""

# Flash sale on assembled transactions: four or more items, 30% off, rounded half up.
FLASH_SALE_SQL = """
SELECT transaction_id, customer_id, product_id, quantity, unit_price,
    CASE WHEN coalesce(quantity >= 4, false)
         THEN CAST(round(CAST(total_amount AS DECIMAL(24,8)) * 0.70, 2) AS DOUBLE)
         ELSE total_amount END AS total_amount,
    transaction_date, payment_method, status, customer_country, product_category,
    coalesce(quantity >= 4, false) AS is_flash_sale
FROM assembled
"""

# The event fields of a message sent at the order time from the web.
EVENT_METADATA_SQL = f"""
SELECT transaction_id, customer_id, product_id, quantity, unit_price, total_amount,
    transaction_date, payment_method, status, customer_country, product_category,
    transaction_date AS event_timestamp, 'real-time' AS source, is_flash_sale, 'web' AS platform
FROM ({FLASH_SALE_SQL}) AS sold
"""

# Revenue, orders and items per window and category over a source of completed records.
WINDOW_SUMS_TEMPLATE = """
SELECT window_start, product_category,
    CASE WHEN count_if(isnan(total_amount) OR isinf(total_amount)) > 0 THEN sum(total_amount)
         ELSE CAST(sum(try_cast(total_amount AS DECIMAL(18,2))) AS DOUBLE) END AS revenue,
    count(transaction_id) AS order_count,
    CAST(sum(quantity) AS BIGINT) AS items
FROM (
    SELECT *, time_bucket(INTERVAL '30 seconds', "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') - i * INTERVAL '30 seconds' AS window_start
    FROM ({source}) AS source, (VALUES (0), (1)) AS shifts(i)
) AS expanded
GROUP BY window_start, product_category
"""

# Windows whose metrics over every completed record differ from those over one
# record per (payload, record time): what producer retries add.
WINDOW_RETRY_INFLATION_SQL = f"""
SELECT e.window_start, e.window_start + INTERVAL '1 minute' AS window_end, e.product_category,
    e.order_count AS orders,
    coalesce(o.order_count, 0) AS orders_without_retries,
    e.order_count - coalesce(o.order_count, 0) AS repeated_orders,
    coalesce(e.revenue, 0.0) AS revenue,
    coalesce(o.revenue, 0.0) AS revenue_without_retries,
    coalesce(e.revenue, 0.0) - coalesce(o.revenue, 0.0) AS repeated_revenue,
    coalesce(e.items, 0) - coalesce(o.items, 0) AS repeated_items
FROM ({WINDOW_SUMS_TEMPLATE.format(source="SELECT * FROM live")}) AS e
LEFT JOIN ({WINDOW_SUMS_TEMPLATE.format(source="{once}")}) AS o
    ON o.window_start = e.window_start AND o.product_category IS NOT DISTINCT FROM e.product_category
WHERE o.window_start IS NULL
   OR o.order_count <> e.order_count
   OR o.items IS DISTINCT FROM e.items
   OR o.revenue IS DISTINCT FROM e.revenue
ORDER BY e.window_start, e.product_category NULLS FIRST
"""

# Report row counts only.
REPORT_COUNTS_SQL_TEMPLATE = "SELECT report, row_count FROM ({summary}) AS summary"

# Top-N views of the reports: (report file, order, default n).
REPORT_VIEW_SQL = {
    "top_customers": ("customer_behavior.sql", "total_spent DESC, customer_id NULLS FIRST", 15),
    "top_products": (
        "product_performance.sql",
        "total_revenue DESC, product_id NULLS FIRST, product_category NULLS FIRST",
        15,
    ),
    "hourly_profile": ("hourly_patterns.sql", "hour_of_day NULLS FIRST", 24),
    "top_countries": ("country_analysis.sql", "total_revenue DESC, customer_country NULLS FIRST", 20),
    "top_categories": ("category_analysis.sql", "category_revenue DESC, product_category NULLS FIRST", 20),
}

# Query name -> file of its final statement.
QUERY_FILES = {
    "read_transactions": "read_transactions.sql",
    "write_transactions_json": "read_transactions.sql",
    "filter_positive_amount": "filter_positive_amount.sql",
    "filter_positive_quantity": "filter_positive_quantity.sql",
    "drop_incomplete": "drop_incomplete.sql",
    "clean_transactions": "clean_transactions.sql",
    "parse_timestamp": "parsed_timestamps.sql",
    "amount_category": "amount_category.sql",
    "add_features": "add_features.sql",
    "project_summary": "project_summary.sql",
    "record_counts": "record_counts.sql",
    "feed_quality": "feed_quality.sql",
    "duplicate_transactions": "duplicate_transactions.sql",
    "status_distribution": "status_distribution.sql",
    "prepare_transactions": "processed_transactions.sql",
    "write_processed": "processed_transactions.sql",
    "latest_transaction_date": "latest_transaction_date.sql",
    "days_since_last_purchase": "days_since_last_purchase.sql",
    "customer_segment": "customer_segment.sql",
    "customer_totals": "customer_totals.sql",
    "customer_behavior": "customer_behavior.sql",
    "product_performance": "product_performance.sql",
    "hourly_patterns": "hourly_patterns.sql",
    "country_analysis": "country_analysis.sql",
    "category_analysis": "category_analysis.sql",
    "batch_reports": "report_summary.sql",
    "assemble_transactions": "assembled_transactions.sql",
    "assemble_and_export": "assembled_transactions.sql",
    "decode_messages": "decoded_messages.sql",
    "sliding_windows": "record_windows.sql",
    "backfill_window_metrics": "window_metrics_exact.sql",
    "read_kafka": "topic_records.sql",
    "parse_stream": "live_transactions.sql",
    "archive_stream": "live_transactions.sql",
    "read_archive": "live_transactions.sql",
    "archive_stream_partitioned": "archive_partitioned.sql",
    "archive_count": "archive_count.sql",
    "archive_sales_performance": "archive_sales_performance.sql",
    "daily_archive_vs_feed": "daily_archive_vs_feed.sql",
    "topic_retries": "topic_retries.sql",
    "archive_without_retries": "archive_without_retries.sql",
    "daily_sales_updates": "daily_sales_updates.sql",
    "sales_cube": "sales_cube.sql",
}


@cache
def sql_file(name: str) -> str:
    """Text of one ``.sql`` file of this package, without its comment lines."""
    text = resources.files(__package__).joinpath(name).read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def with_shared_steps(statement: str) -> str:
    """Prefix a statement with the shared named subqueries."""
    steps = ",\n".join(f"{name} AS (\n{sql_file(file)}\n)" for name, file in SHARED_STEPS.items())
    return f"WITH {steps}\n{statement}"


def oracle_queries() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    statements = {name: sql_file(file) for name, file in QUERY_FILES.items()}
    statements["transaction_day"] = TRANSACTION_DAY_SQL
    statements["hour_of_day"] = HOUR_OF_DAY_SQL
    statements["day_of_week"] = DAY_OF_WEEK_SQL
    statements["is_weekend"] = IS_WEEKEND_SQL
    statements["apply_flash_sale"] = FLASH_SALE_SQL
    statements["add_event_metadata"] = EVENT_METADATA_SQL
    statements["window_retry_inflation"] = WINDOW_RETRY_INFLATION_SQL.replace(
        "{once}", sql_file("archive_without_retries.sql")
    )
    statements["write_reports"] = REPORT_COUNTS_SQL_TEMPLATE.format(
        summary=sql_file("report_summary.sql")
    )
    for name, (file, order, n) in REPORT_VIEW_SQL.items():
        statements[name] = f"SELECT * FROM ({sql_file(file)}) AS report ORDER BY {order} LIMIT {n}"
    return {name: with_shared_steps(sql) for name, sql in statements.items()}
