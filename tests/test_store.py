"""The processed table and report folders: overwrite, read back, errors."""

from __future__ import annotations

import os

import pytest
from rows import THREE_ROWS, transactions

from shopstream.operators import cleaning, reports
from shopstream.plans import batch
from shopstream.sources.store import read_processed, write_processed, write_reports


def test_write_processed_twice_leaves_one_copy(spark, scratch):
    df = cleaning.prepare(transactions(spark, THREE_ROWS))
    path = os.path.join(scratch, "processed")
    write_processed(df, path)
    write_processed(df, path)
    back = read_processed(spark, path)
    assert back.count() == 3
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]


def test_batch_job_layout_and_summary(spark, small_dir, scratch):
    out = os.path.join(scratch, "run")
    summary = {r.report: r for r in batch.batch_reports(spark, small_dir, out).collect()}
    assert sorted(os.listdir(out)) == ["processed", "reports"]
    assert sorted(summary) == sorted(reports.REPORT_NAMES)
    revenues = {r.revenue for r in summary.values()}
    assert len(revenues) == 1
    again = {r.report: r.row_count for r in batch.batch_reports(spark, small_dir, out).collect()}
    assert again == {name: r.row_count for name, r in summary.items()}


def test_empty_feed_writes_six_empty_reports(spark, scratch):
    df = cleaning.prepare(transactions(spark, THREE_ROWS)).limit(0)
    root = os.path.join(scratch, "reports")
    write_reports(reports.build_reports(df), root)
    summary = {r.report: (r.row_count, r.revenue) for r in batch.report_summary(spark, root).collect()}
    assert summary == {name: (0, None) for name in reports.REPORT_NAMES}


def test_audits_write_one_folder_each(spark, small_dir, scratch):
    from shopstream.plans import audits

    summary = {r.audit: r.row_count for r in audits.write_audits(spark, small_dir, f"{scratch}/audit").collect()}
    assert set(summary) == set(audits.AUDITS) == set(os.listdir(f"{scratch}/audit"))
    for name, job in audits.AUDITS.items():
        assert summary[name] == job(spark, small_dir).count() > 0
