"""The replay in arrival order against the exact backfill and the watermark rule in SQL."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from shopstream.operators.reconcile import late_contributions
from shopstream.plans import live


def tables(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in ("txn_messages", "txn_batches"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def test_an_existing_archive_is_read_and_not_written_again(spark, small_dir, monkeypatch):
    archive = live.run_archive(spark, small_dir)
    rows = live.read_archive(spark, small_dir, archive)
    monkeypatch.setattr(live, "run_archive", None)
    (counted,) = live.archive_count(spark, small_dir, archive).first()
    assert counted == rows.where("transaction_id is not null").count() > 0
    assert live.archive_sales_performance(spark, small_dir, archive).count() > 0
