"""Audit jobs over one data folder, written together.

The audits check the data behind the reports and the live view: feed quality
per arrival day, repeated cleaned records, the stream archive against the
batch feed, and producer retries in the topic and what they add to each
live window. ``write_audits`` writes each
audit to its own Parquet folder under one root, replacing that folder only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.plans import batch, live
from shopstream.session import run_folder
from shopstream.sources.store import report_path, write_reports

AUDITS = {
    "feed_quality": batch.feed_quality,
    "duplicate_transactions": batch.duplicate_transactions,
    "daily_archive_vs_feed": live.daily_archive_vs_feed,
    "topic_retries": live.topic_retries,
    "window_retry_inflation": live.window_retry_inflation,
}


def write_audits(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every audit under ``out`` (a new run folder by default); one row per audit with its row count."""
    root = out or run_folder(spark, "audits")
    write_reports({name: job(spark, data_dir) for name, job in AUDITS.items()}, root)
    counts = [
        spark.read.parquet(report_path(root, name)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("audit"), "row_count"
        )
        for name in AUDITS
    ]
    summary = counts[0]
    for part in counts[1:]:
        summary = summary.unionByName(part)
    return summary
