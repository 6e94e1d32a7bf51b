"""Streams over a file source: updates, late data, append mode, restarts, partitions, stopping."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from shopstream.operators.retries import drop_repeats
from shopstream.schemas import ENVELOPE_SCHEMA
from shopstream.streaming.control import await_queries, stop_queries, trigger_kwargs
from shopstream.streaming.live import parse_stream

DAY = dt.datetime(2024, 1, 15)


def at(hh, mm, ss):
    return DAY.replace(hour=hh, minute=mm, second=ss)


# Four micro-batches of one category: (record time, amount).
BATCHES = [
    [(at(10, 0, 10), 10.0), (at(10, 0, 40), 20.0)],
    [(at(10, 3, 0), 30.0)],
    [(at(10, 3, 5), 5.0)],
    [(at(10, 0, 20), 1000.0), (at(10, 1, 45), 7.0)],
]


def payload(amount, n):
    # A made-up completed order message.
    return json.dumps(
        {
            "transaction_id": f"TXN_{n:08x}",
            "customer_id": f"CUST_{n:03d}",
            "product_id": "PROD_001",
            "quantity": 1,
            "total_amount": amount,
            "status": "completed",
            "product_category": "Books",
        }
    ).encode()


def land(spark, folder, batches):
    """Write each batch as one Parquet file with increasing modification times."""
    n = 0
    for i, batch in enumerate(batches):
        rows = []
        for ts, amount in batch:
            rows.append((payload(amount, n), ts))
            n += 1
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            if os.path.getmtime(path) < 1_000_000_000 + 10 * len(batches):
                continue
            os.utime(path, (1_000_000_000 + 10 * i, 1_000_000_000 + 10 * i))


class FakeQuery:
    def __init__(self, name, fails):
        self.name, self.id, self.fails, self.stopped = name, name, fails, False

    def stop(self):
        self.stopped = True
        if self.fails:
            raise RuntimeError("cannot stop")


def test_stop_queries_stops_every_query_even_if_one_fails():
    queries = [FakeQuery("a", True), FakeQuery("b", False)]
    with pytest.raises(RuntimeError, match="a: cannot stop"):
        stop_queries(queries)
    assert all(q.stopped for q in queries)


def test_trigger_policy():
    assert trigger_kwargs("30 seconds") == {"processingTime": "30 seconds"}
    assert trigger_kwargs(None) == {"availableNow": True}


def test_console_trigger_and_stop_jobs_read_every_record(spark, small_dir):
    from shopstream.plans import live

    records = spark.read.parquet(f"{small_dir}/txn_messages.parquet").count()
    shown = live.console_sink(spark, small_dir).collect()
    assert sum(r.input_rows for r in shown) == records
    assert all(r.shown_rows == min(10, r.changed_rows) for r in shown)
    triggers = live.trigger_policy(spark, small_dir).collect()
    per_query = {}
    for r in triggers:
        per_query.setdefault((r.query, r.trigger), 0)
        per_query[(r.query, r.trigger)] += r.input_rows
    assert per_query == {
        ("archive", "30 seconds"): records,
        ("metrics", "10 seconds"): records,
        ("backfill archive", "available now"): records,
    }
    stopped = {r.query: r for r in live.stop_queries(spark, small_dir).collect()}
    assert set(stopped) == {"archive", "metrics"}
    for r in stopped.values():
        assert r.active_before_stop and not r.active_after_stop and r.error is None
        assert r.input_rows == records and r.batches >= 1
    assert not spark.streams.active


def land_records(spark, folder, batches):
    """Write each batch of (payload, record time) as one Parquet file, in batch order."""
    for i, batch in enumerate(batches):
        before = set(glob.glob(os.path.join(folder, "*.parquet")))
        spark.createDataFrame(batch, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        for path in set(glob.glob(os.path.join(folder, "*.parquet"))) - before:
            os.utime(path, (1_000_000_000 + 10 * i, 1_000_000_000 + 10 * i))


def test_a_failed_query_ends_the_wait_while_another_runs(spark, scratch):
    endless = spark.readStream.format("rate").load().writeStream.format("noop").start()

    def fail(batch, number):
        raise ValueError("made to fail")

    failing = spark.readStream.format("rate").load().writeStream.foreachBatch(fail).start()
    began = time.monotonic()
    with pytest.raises(StreamingQueryException, match="made to fail"):
        await_queries([endless, failing])
    assert time.monotonic() - began < 30
    assert not endless.isActive


def test_progress_log_keeps_every_batch(spark, scratch):
    """More batches than are held at once; the last update of a batch counts."""
    from types import SimpleNamespace

    from shopstream.streaming.control import ProgressLog

    log = ProgressLog(spark, f"{scratch}/progress", held=7)
    for batch in range(25):
        state = {"stateOperators": [{"numRowsUpdated": batch}], "eventTime": {"watermark": "2024-03-31T06:00:00.000Z"}}
        log.add({"id": "m", "batchId": batch, "numInputRows": 10 * batch, **state})
        log.add({"id": "m", "batchId": batch, "numInputRows": 10 * batch + 1, **state})
        log.add({"id": "other", "batchId": batch})
    log.add({"id": "a", "batchId": 0, "numInputRows": 3, "stateOperators": []})
    queries = [("metrics", "10 seconds", SimpleNamespace(id="m")),
               ("archive", "30 seconds", SimpleNamespace(id="a"))]
    rows = {(r.query, r.batch_id): r for r in log.table(queries).collect()}
    assert set(rows) == {("metrics", k) for k in range(25)} | {("archive", 0)}
    assert all(rows["metrics", k][3:5] == (10 * k + 1, k) for k in range(25))
    assert rows["archive", 0][3:] == (3, None, None) and rows["metrics", 3].watermark is not None


def test_unreadable_messages(spark):
    from shopstream.operators.messages import unreadable_messages

    # made-up payloads, most of them deliberately broken
    payloads = {
        b'{"quantity": "2", "status": "completed", "is_flash_sale": "true"}': ["quantity", "is_flash_sale"],
        b'{"quantity": 3000000000, "total_amount": -1, "note": []}': ["quantity"],
        b'{"unit_price": "x", "total_amount": null, "customer_id": ""}': ["unit_price"],
        b"{}": None,
        b'{"status": "failed", "transaction_date": "not-a-date"}': None,
        b'{"status": "failed': ["value"],
        b"[1]": ["value"],
        b"": ["value"],
        b'{"status": "\xff"}': ["value"],
        None: ["value"],
    }
    rows = [(0, k, None, value) for k, value in enumerate(payloads)]
    frame = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")
    got = {r.offset: (r.value and bytes(r.value), r.bad_fields) for r in unreadable_messages(frame).collect()}
    assert got == {k: (v, bad) for k, (v, bad) in enumerate(payloads.items()) if bad}
