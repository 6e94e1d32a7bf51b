"""Saved summaries: updates from new files only, and reports from sketches within their stated errors."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shopstream.operators import prices, reports, summaries
from shopstream.plans import batch
from shopstream.plans import summaries as jobs
from shopstream.sources.summaries import counted_files, read_summary


def feed_rows(spark, data_dir, files: list[str] | None = None):
    lines = spark.read.parquet(f"{data_dir}/txn_json.parquet")
    return lines if files is None else lines.where(F.col("src_file").isin(files))


def saved_feed(spark, data_dir, folder, files):
    """A data folder whose feed has these files only."""
    feed_rows(spark, data_dir, files).write.mode("overwrite").parquet(f"{folder}/txn_json.parquet")
    return folder


def test_updates_read_new_files_only_and_equal_the_full_report(spark, small_dir, scratch, monkeypatch):
    files = [r.src_file for r in feed_rows(spark, small_dir).select("src_file").distinct().orderBy("src_file").collect()]
    parsed, parse = [], jobs.parse_feed_lines_with_flags

    def noted(lines):
        parsed.append({r.src_file for r in lines.select("src_file").distinct().collect()})
        return parse(lines)

    monkeypatch.setattr(jobs, "parse_feed_lines_with_flags", noted)
    third, store = len(files) // 3, f"{scratch}/store"
    shares = files[third:], files[:third]  # the earliest files come last
    for n, share in enumerate(shares):
        upto = sorted({f for s in shares[: n + 1] for f in s})
        folder = saved_feed(spark, small_dir, f"{scratch}/feed-{n}", upto)
        log = jobs.daily_sales_updates(spark, folder, store)
        latest = log.groupBy("transaction_date").agg(F.max_by(F.struct(*log.columns[2:]), "src_file").alias("r"))
        got = sorted(map(tuple, latest.select("transaction_date", "r.*").collect()), key=str)
        full = reports.sales_performance(batch.clean_transactions(spark, folder))
        assert got == sorted(map(tuple, full.collect()), key=str)
        assert parsed[-1] == set(share)
    whole = jobs.daily_sales_updates(spark, small_dir)
    assert sorted(map(str, log.collect())) == sorted(map(str, whole.collect()))


def test_an_update_that_stopped_halfway_is_made_again(spark, small_dir, scratch, monkeypatch):
    store = f"{scratch}/store"
    with monkeypatch.context() as m:
        m.setattr(type(spark.range(0)), "coalesce", lambda *a: 1 / 0)  # before the names of the files are written
        with pytest.raises(ZeroDivisionError):
            jobs.active_customers(spark, small_dir, store)
    assert counted_files(spark, store).count() == 0
    for _ in range(2):  # the second update finds no new file
        got = jobs.active_customers(spark, small_dir, store).collect()
        assert sorted(got) == sorted(jobs.active_customers(spark, small_dir).collect())
    days = read_summary(spark, store, "daily_customers")
    assert days.count() == days.select("transaction_date").distinct().count()


def dated(spark, data_dir):
    return batch.clean_transactions(spark, data_dir).where("transaction_date is not null")


def test_active_customers_within_their_error(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    seen: dict[dt.date, set] = {}
    for r in dated(spark, folder).select("transaction_date", "customer_id").distinct().collect():
        seen.setdefault(r.transaction_date, set()).add(r.customer_id)
    got = jobs.active_customers(spark, folder).collect()
    assert {r.transaction_date for r in got} == set(seen) and len(got) == len(seen)
    for r in got:
        for days, count in ((1, r.day_customers), (7, r.week_customers), (30, r.month_customers)):
            exact = len(set().union(*(seen.get(r.transaction_date - dt.timedelta(k), set()) for k in range(days))))
            assert abs(count - exact) <= max(2, 0.05 * exact)


def test_percentiles_within_their_rank_error(spark, test_data_dir):
    folder, groups = f"{test_data_dir}/sf0.01", {}
    for r in dated(spark, folder).select("product_category", "transaction_date", "total_amount").collect():
        for period, start in (("day", r.transaction_date), ("month", r.transaction_date.replace(day=1))):
            groups.setdefault((r.product_category, period, start), []).append(r.total_amount)
    got = {tuple(r[:3]): r for r in jobs.order_value_percentiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, amounts in groups.items():
        n = len(amounts)
        assert got[key].purchases == n
        for share, value in ((0.5, got[key].p50), (0.9, got[key].p90), (0.99, got[key].p99)):
            assert value in amounts
            assert sum(a < value for a in amounts) <= (share + 0.005) * n
            assert sum(a <= value for a in amounts) >= (share - 0.005) * n


def test_large_quantile_sketches_keep_their_rank_error(spark):
    rng = random.Random(2)
    days = [dt.date(2024, 1, 1 + k % 9) for k in range(60_000)]
    amounts = [round(rng.lognormvariate(3, 2), 2) for _ in days]
    frame = spark.createDataFrame(
        [("x", d, a) for d, a in zip(days, amounts, strict=True)],
        "product_category string, transaction_date date, total_amount double",
    )
    found = summaries.order_value_percentiles(summaries.daily_order_values(frame))
    month = found.where("period = 'month'").first()
    for share, value in ((0.5, month.p50), (0.9, month.p90), (0.99, month.p99)):
        assert abs(sum(a <= value for a in amounts) / len(amounts) - share) < 0.005


@pytest.mark.parametrize("hours", [1, 6, 100_000])
def test_last_price_is_the_latest_before_the_order(spark, hours):
    rng, start = random.Random(hours), dt.datetime(2024, 1, 1)

    def time():
        return rng.choice([start + dt.timedelta(hours=rng.randint(0, 60)), None, dt.datetime(1969, 12, 31, 23)])

    paid = [(rng.choice(["P", "Q", "R", None]), time(), rng.choice([1.0, 2.0, 3.0, None, float("nan")])) for _ in range(150)]
    orders = [(k, rng.choice(["P", "Q", "S", None]), time()) for k in range(200)]
    got = prices.last_prices(
        spark.createDataFrame(orders, "order long, product_id string, purchased_at timestamp"),
        spark.createDataFrame(paid, "product_id string, transaction_timestamp timestamp, unit_price double"),
        span_hours=hours,
    ).collect()
    for r in got:
        fits = [
            (t, p) for product, t, p in paid
            if t and p is not None and p == p and r.purchased_at and product == r.product_id is not None and t <= r.purchased_at
        ]
        assert (r.last_price_at, r.last_price) == max(fits, default=(None, None))
    assert sorted(r.order for r in got) == list(range(200))
