"""The Parquet archive of live transactions.

Spark's file sink with a checkpoint gives exactly-once output: a micro-batch
planned but not committed before a stop is run again on restart, and the sink
log skips a batch it has already recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.streaming.control import ARCHIVE_INTERVAL, trigger_kwargs


def with_processing_date(live: DataFrame) -> DataFrame:
    """Append processing_date, the UTC date of the record timestamp, so replays file alike."""
    return live.withColumn("processing_date", F.to_date("timestamp"))


def start_archive(
    live: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = ARCHIVE_INTERVAL,
    partition_by_date: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append live transactions to a Parquet archive, one micro-batch at a time.

    With ``partition_by_date`` the archive is laid out in ``processing_date=``
    folders, so batch reads of some days prune the rest.
    """
    rows = with_processing_date(live) if partition_by_date else live
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(interval))
    )
    if partition_by_date:
        writer = writer.partitionBy("processing_date")
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
