"""Every job with reference SQL gives the same rows as DuckDB on the same tables.

The jobs run on the small tables and on the odd tables (nulls, repeated rows
and repeated keys); rows are compared as multisets after normalising types.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from shopstream.plans import batch, live, producer
from shopstream.plans.oracles import oracle_queries

TABLES = ["txn_json", "txn_messages", "order_lines", "catalog", "shoppers"]
ORACLES = oracle_queries()


def normal(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def multiset(rows):
    return Counter(tuple(normal(v) for v in row) for row in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, test_data_dir):
    folder = os.path.join(test_data_dir, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(test_data_dir.rstrip("/")), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return folder, con


@pytest.mark.parametrize(
    "job", [live.category_window_metrics, live.metric_updates, live.realtime_dashboard]
)
def test_live_window_metrics_match_the_exact_backfill(spark, tables, job):
    folder, _ = tables
    keys = ["window_start", "product_category"]
    exact = live.backfill_window_metrics(spark, folder)
    sketched = job(spark, folder)
    assert sketched.columns == exact.columns
    rows = {tuple(r[k] for k in keys): r for r in exact.collect()}
    live_rows = sketched.collect()
    assert sorted(map(repr, rows)) == sorted(repr(tuple(r[k] for k in keys)) for r in live_rows)
    for r in live_rows:
        want = rows[(r.window_start, r.product_category)]
        assert (r.window_end, r.order_count, r.total_items_sold) == (
            want.window_end,
            want.order_count,
            want.total_items_sold,
        )
        assert normal(r.revenue) == normal(want.revenue)
        assert normal(r.avg_order_value) == normal(want.avg_order_value)
        # The sketch may be off by max(2, 20%) of the exact count.
        assert abs(r.unique_customers - want.unique_customers) <= max(2, 0.2 * want.unique_customers)


def test_window_unique_customers_within_bound(spark, tables):
    folder, _ = tables
    exact = {
        (r.window_start, r.product_category): r.unique_customers
        for r in live.backfill_window_metrics(spark, folder).collect()
    }
    got = live.window_unique_customers(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        want = exact[(r.window_start, r.product_category)]
        assert abs(r.unique_customers - want) <= max(2, 0.2 * want)


def test_metrics_parquet_sink_holds_closed_windows(spark, tables):
    folder, con = tables
    exact = {
        (r.window_start, r.product_category): r for r in live.backfill_window_metrics(spark, folder).collect()
    }
    closed = live.metrics_parquet_sink(spark, folder).collect()
    latest = con.sql(
        "SELECT max(\"timestamp\") FROM (" + ORACLES["parse_stream"] + ") AS t"
    ).fetchall()[0][0]
    cutoff = latest.replace(tzinfo=None) - dt.timedelta(minutes=1)
    want = {k for k, r in exact.items() if r.window_end <= cutoff}
    assert {(r.window_start, r.product_category) for r in closed} == want
    for r in closed:
        assert r.order_count == exact[(r.window_start, r.product_category)].order_count


def test_messages_decode_back_to_the_event_rows(spark, tables):
    from pyspark.sql import functions as F

    from shopstream.operators.messages import decode_messages
    from shopstream.schemas import MESSAGE_FIELDS

    folder, _ = tables
    events = producer.event_rows(spark, folder)
    want = multiset(events.select(*MESSAGE_FIELDS, F.col("ordered_at").alias("timestamp")).collect())
    for job in (producer.encode_messages, producer.transactions_to_messages):
        encoded = job(spark, folder)
        assert encoded.columns == ["value", "timestamp"]
        assert multiset(decode_messages(encoded).collect()) == want


def test_preview_rows_are_processed_rows(spark, tables):
    folder, _ = tables
    shown = multiset(batch.preview(spark, folder).collect())
    processed = multiset(batch.prepare_transactions(spark, folder).collect())
    assert sum(shown.values()) == min(5, sum(processed.values()))
    assert all(processed[row] >= n for row, n in shown.items())


SORTED_JOBS = [
    "product_performance",
    "hourly_patterns",
    "country_analysis",
    "category_analysis",
    "first_sales_days",
    "top_customers",
    "top_products",
    "hourly_profile",
    "top_countries",
    "top_categories",
    "archive_sales_performance",
    "daily_archive_vs_feed",
    "duplicate_transactions",
    "topic_retries",
    "window_retry_inflation",
]
