"""Reconciling the feed with the archive, and finding producer retries in the topic."""

from __future__ import annotations

import datetime as dt
import json
import random

from rows import transactions, valid

from shopstream.operators import cleaning, reconcile, retries
from shopstream.schemas import TOPIC_RECORD_SCHEMA


def test_daily_reconciliation_keeps_days_of_either_path_and_null_dates(spark):
    feed = cleaning.clean_transactions(
        transactions(
            spark,
            [
                valid(),
                valid(transaction_id="TXN_002", total_amount=0.1),
                valid(transaction_id=None, total_amount=0.2),
                valid(transaction_id="TXN_004", transaction_date="not-a-date", total_amount=7.0),
            ],
        )
    )
    archive = cleaning.clean_transactions(
        transactions(
            spark,
            [
                valid(total_amount=0.2),
                valid(transaction_id="TXN_009", transaction_date="2024-01-20T08:00:00", total_amount=30.0),
                valid(transaction_id="TXN_010", transaction_date="31/01/2024", total_amount=5.0),
            ],
        )
    )
    got = [tuple(r) for r in reconcile.daily_reconciliation(feed, archive).collect()]
    assert got == [
        (None, 1, 7.0, 1, 5.0, 0, -2.0),
        # NULL ids are no orders but their amount is revenue; 126 + 0.1 + 0.2 sums exactly.
        (dt.date(2023, 11, 4), 2, 126.3, 1, 0.2, -1, 0.2 - 126.3),
        (dt.date(2024, 1, 20), 0, 0.0, 1, 30.0, 1, 30.0),
    ]


def topic(spark, records):
    """Topic records (partition, offset, timestamp, value) with the other columns filled in."""
    rows = [
        (None, value, "transactions", partition, offset, time, 0)
        for partition, offset, time, value in records
    ]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).select("partition", "offset", "timestamp", "value")


def payload(n: int, status: str = "completed", amount: float = 10.0) -> bytes:
    # A made-up message payload.
    return json.dumps({"transaction_id": f"TXN_{n:08x}", "status": status, "total_amount": amount}).encode()


def brute_force_retries(records):
    by_key = {(p, o): (t, v) for p, o, t, v in records}
    flags = {}
    for p, o, t, v in records:
        before = by_key.get((p, o - 1))
        flags[(p, o)] = before is not None and before == (t, v)
    return flags


def test_retries_match_a_brute_force_check_across_chunk_boundaries(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 31, 6, 0, 0)
    records = []
    for partition, start, count in [(0, 5, 40), (1, 1000, 25), (2, 13, 9)]:
        offset, n = start, 0
        while n < count:
            time = base + dt.timedelta(seconds=rng.randrange(600))
            # Made-up payloads, some deliberately empty or not UTF-8.
            value = rng.choice([payload(rng.randrange(1000)), None, b"", b"\xff\xfe"])
            records.append((partition, offset, time, value))
            n += 1
            offset += 1
            if rng.random() < 0.4:  # a retry: same payload and time at the next offset
                records.append((partition, offset, time, value))
                n += 1
                offset += 1
            if rng.random() < 0.1:  # a gap in the offsets
                offset += 2
            elif rng.random() < 0.1:  # same payload, later time: not a retry
                records.append((partition, offset, time + dt.timedelta(seconds=1), value))
                n += 1
                offset += 1
    want = brute_force_retries(records)
    assert any(want.values()) and not all(want.values())
    df = topic(spark, records)
    for bits in (0, 1, 2, 3, 20):
        got = {(r.partition, r.offset): r.is_retry for r in retries.flag_retries(df, bits, "value").collect()}
        assert got == want, bits
        digests = retries.flag_retries(retries.retry_fingerprints(df), bits)
        assert {(r.partition, r.offset): r.is_retry for r in digests.collect()} == want, bits


def test_retry_summary_counts_repeated_completed_orders(spark):
    t = dt.datetime(2024, 3, 31, 6, 0, 0)
    records = [
        (0, 7, t, payload(1)),
        (0, 8, t, payload(1)),  # retry of a completed order
        (0, 9, t, payload(2, status="pending")),
        (0, 10, t, payload(2, status="pending")),  # retry, not an order
        (0, 11, t, None),
        (0, 12, t, None),  # retry of an empty record
        (1, 3, t, payload(3, amount=0.1)),
        (1, 4, t, payload(3, amount=0.1)),
        (1, 5, t, payload(3, amount=0.1)),  # a second retry of the same payload
        (1, 6, t + dt.timedelta(seconds=1), payload(3, amount=0.1)),  # resent later: not a retry
    ]
    flagged = retries.flag_retries(retries.retry_fingerprints(topic(spark, records)))
    got = [tuple(r) for r in retries.retry_summary(flagged).collect()]
    assert got == [(0, 6, 3, 1, 10.0, 7, 12), (1, 4, 2, 2, 0.2, 3, 6)]


def test_late_contributions_list_only_windows_the_live_run_lacks(spark):
    start = dt.datetime(2024, 3, 31, 6, 0, 0)
    half = dt.timedelta(seconds=30)
    schema = "window_start timestamp, window_end timestamp, product_category string, order_count long, revenue double, total_items_sold long"

    def w(i, category, orders, revenue, items):
        return (start + i * half, start + i * half + 2 * half, category, orders, revenue, items)

    backfill = spark.createDataFrame(
        [
            w(0, "Books", 2, 30.0, 3),  # unchanged
            w(0, None, 3, 12.5, 4),  # one order dropped, NULL category
            w(1, "Books", 1, 9.99, 2),  # missing from the live run
            w(2, "Toys", 2, 5.0, None),  # a row without id or quantity dropped: only revenue differs
        ],
        schema,
    )
    live = spark.createDataFrame(
        [w(0, "Books", 2, 30.0, 3), w(0, None, 2, 10.0, 3), w(2, "Toys", 2, 4.0, None)],
        schema,
    )
    got = [tuple(r)[2:] for r in reconcile.late_contributions(live, backfill).collect()]
    assert got == [
        (None, 3, 2, 1, 12.5, 10.0, 2.5, 1),
        ("Books", 1, 0, 1, 9.99, 0.0, 9.99, 2),
        ("Toys", 2, 2, 0, 5.0, 4.0, 1.0, 0),
    ]
