"""Streaming jobs over the message topic, and their batch counterparts.

The topic's records are a table ``txn_messages`` under ``data_dir`` (columns
as a Kafka source delivers them). The streaming jobs replay that table through
Spark's file stream source, with ``trigger(availableNow=True)``: everything
present is processed, the final watermark is applied, and the query stops.
Each run writes to a new folder under the shared checkpoint folder and
returns its output read back in batch. Against a live broker the same
streaming functions take ``sources.topic.read_kafka`` as input instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import reconcile, reports, retries, windows
from shopstream.operators.cleaning import clean_transactions
from shopstream.operators.messages import decode_messages as decode
from shopstream.operators.messages import unreadable_messages as unreadable
from shopstream.schemas import LIVE_SCHEMA, TOPIC_RECORD_SCHEMA
from shopstream.session import run_folder, use_utc
from shopstream.sources.archive import read_archive as read_archive_folder
from shopstream.sources.tables import read_table, spread, stream_table
from shopstream.sources.topic import DEFAULT_TOPIC
from shopstream.sources.topic import read_kafka as subscribe
from shopstream.streaming.archive import start_archive
from shopstream.streaming.control import (
    ARCHIVE_INTERVAL,
    METRICS_INTERVAL,
    ProgressLog,
    await_queries,
)
from shopstream.streaming.control import stop_queries as stop_all
from shopstream.streaming.dashboard import start_realtime_dashboard
from shopstream.streaming.live import parse_stream as parse_live
from shopstream.streaming.live import parse_with_digest
from shopstream.streaming.metrics import CONSOLE_ROWS, read_update_log, start_metrics

TOPIC_TABLE = "txn_messages"


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream of the topic table's records, read file by file."""
    use_utc(spark)
    return stream_table(spark, data_dir, TOPIC_TABLE, TOPIC_RECORD_SCHEMA)


def _run_to_parquet(stream: DataFrame, label: str, spark: SparkSession, schema=None) -> DataFrame:
    """Run an append-only stream over all available input into Parquet; read it back."""
    run = run_folder(spark, label)
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{run}/data")
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    await_queries([query])
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{run}/data")


def _run_updates(metrics: DataFrame, label: str, spark: SparkSession) -> DataFrame:
    """Run a metrics stream in update mode over all available input; the last emission per group."""
    run = run_folder(spark, label)
    query = start_metrics(metrics, "updates", f"{run}/checkpoint", f"{run}/updates", None)
    await_queries([query])
    return windows.latest_updates(read_update_log(spark, f"{run}/updates"))


# --- batch views of the topic ----------------------------------------------


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's fifteen payload fields and its timestamp."""
    use_utc(spark)
    return decode(spread(read_table(spark, data_dir, TOPIC_TABLE)))


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record in each of its one-minute windows sliding every 30 seconds."""
    use_utc(spark)
    return windows.sliding_windows(
        read_table(spark, data_dir, TOPIC_TABLE), keep=["partition", "offset", "timestamp"]
    )


def backfill_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window metrics recomputed in batch over the whole history, with exact distinct customers."""
    use_utc(spark)
    records = spread(read_table(spark, data_dir, TOPIC_TABLE))
    live = decode(records).where(F.col("status") == "completed")
    return windows.category_window_metrics(live, delay=None, exact_customers=True)


# --- streams ------------------------------------------------------------------


def read_kafka(
    spark: SparkSession,
    data_dir: str,
    servers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """The topic's records as a stream, from the earliest, collected as stored.

    With ``servers``, they come from that Kafka cluster instead of the topic table.
    """
    if servers:
        use_utc(spark)
        records = subscribe(spark, servers, topic, starting_offsets)
    else:
        records = topic_records(spark, data_dir)
    return _run_to_parquet(records, "topic-copy", spark, TOPIC_RECORD_SCHEMA)


def parse_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live transactions: decoded records with status exactly 'completed'."""
    return _run_to_parquet(parse_live(topic_records(spark, data_dir)), "live", spark, LIVE_SCHEMA)


def unreadable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine table of the messages that can't be read, or not all fields of them."""
    return _run_to_parquet(unreadable(topic_records(spark, data_dir)), "unreadable-messages", spark)


def run_archive(
    spark: SparkSession, data_dir: str, partition_by_date: bool = False, out: str | None = None
) -> str:
    """Run the archive stream over all available records; returns the archive folder."""
    run = out or run_folder(spark, "archive")
    query = start_archive(
        parse_live(topic_records(spark, data_dir)),
        f"{run}/data",
        f"{run}/checkpoint",
        interval=None,
        partition_by_date=partition_by_date,
    )
    await_queries([query])
    return f"{run}/data"


def archive_without_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive without producer retries, which are dropped when it is read.

    One row per completed message, where a message is a distinct (payload,
    record time); the plain archive keeps every retry as another order. The
    stream archives a digest of each payload, so no record is too late to keep
    and no retry too late to drop.
    """
    run = run_folder(spark, "archive-without-retries")
    query = start_archive(
        parse_with_digest(topic_records(spark, data_dir)),
        f"{run}/data",
        f"{run}/checkpoint",
        interval=None,
    )
    await_queries([query])
    return retries.drop_repeats(read_archive_folder(spark, f"{run}/data", with_digest=True))


def archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Parquet archive of completed messages, read back in batch."""
    return read_archive(spark, data_dir)


def archive_stream_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive laid out by processing_date, read back with that column."""
    path = run_archive(spark, data_dir, partition_by_date=True)
    return read_archive_folder(spark, path, partitioned=True)


def read_archive(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """The committed files of the archive stream, read in batch.

    ``archive`` is the folder of an existing archive; without it, a new one is written first.
    """
    use_utc(spark)
    return read_archive_folder(spark, archive or run_archive(spark, data_dir))


def archive_count(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Archived rows carrying a transaction id, as ``total_transaction``."""
    return read_archive(spark, data_dir, archive).agg(
        F.count("transaction_id").alias("total_transaction")
    )


def archive_sales_performance(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Daily sales report over the archive after the batch cleaning rules."""
    archived = read_archive(spark, data_dir, archive)
    return reports.sales_performance(clean_transactions(archived))


def daily_archive_vs_feed(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Per transaction date: cleaned orders and revenue of the batch feed next to the stream archive.

    Both paths get the batch cleaning rules, so a difference means one path
    is missing orders (or has extra ones, such as producer retries), not that
    the rules differ.
    """
    from shopstream.plans.batch import clean_transactions as clean_feed

    archived = clean_transactions(read_archive(spark, data_dir, archive))
    return reconcile.daily_reconciliation(clean_feed(spark, data_dir), archived)


def topic_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, producer retries, and the completed orders they repeat."""
    use_utc(spark)
    records = read_table(spark, data_dir, TOPIC_TABLE).select("partition", "offset", "timestamp", "value")
    return retries.retry_summary(retries.flag_retries(retries.retry_fingerprints(records)))


def window_retry_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window and category: orders, revenue and items that producer retries add to the live view.

    Recomputed in batch over the whole topic, in one pass: records are flagged
    by the digest of their payload, and summed with and without the retries.
    """
    use_utc(spark)
    live = parse_with_digest(spread(read_table(spark, data_dir, TOPIC_TABLE)))
    needed = live.select("transaction_id", "product_category", "total_amount", "quantity", "timestamp", "payload_digest")
    return reconcile.retry_inflation(retries.flag_repeats(needed))


def category_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live window metrics per category, watermarked, in update mode; the final rows."""
    live = parse_live(topic_records(spark, data_dir))
    return _run_updates(windows.category_window_metrics(live), "window-metrics", spark)


def metric_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update-mode emissions of the window metrics, last emission per group."""
    return category_window_metrics(spark, data_dir)


def window_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per window and category, from the live stream."""
    live = parse_live(topic_records(spark, data_dir))
    return _run_updates(windows.window_unique_customers(live), "window-customers", spark)


def metrics_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed windows appended to their own Parquet folder, read back."""
    live = parse_live(topic_records(spark, data_dir))
    run = run_folder(spark, "window-metrics-parquet")
    query = start_metrics(
        windows.category_window_metrics(live), "parquet", f"{run}/checkpoint", f"{run}/data", None
    )
    await_queries([query])
    return spark.read.parquet(f"{run}/data")


def realtime_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming entry job: archive and window metrics over the topic; the final metric rows."""
    records = topic_records(spark, data_dir)
    run = run_folder(spark, "dashboard")
    dashboard = start_realtime_dashboard(
        records,
        archive_path=f"{run}/archive",
        archive_checkpoint=f"{run}/checkpoints/archive",
        metrics_checkpoint=f"{run}/checkpoints/metrics",
        metrics_sink="updates",
        metrics_path=f"{run}/metrics",
        archive_interval=None,
        metrics_interval=None,
    )
    dashboard.await_termination()
    return windows.latest_updates(read_update_log(spark, f"{run}/metrics"))


# --- console view, trigger policy and stopping ----------------------------------

AVAILABLE_NOW = "available now"


def console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live window metrics printed to the console in update mode, over all available records.

    Each micro-batch prints up to ten of the groups it changed, untruncated.
    Returns one row per micro-batch: the rows it read, the groups it changed,
    how many of them were printed, and the watermark.
    """
    live = parse_live(topic_records(spark, data_dir))
    run = run_folder(spark, "console")
    with ProgressLog(spark, f"{run}/progress") as log:
        query = start_metrics(windows.category_window_metrics(live), "console", f"{run}/checkpoint", None, None)
        await_queries([query])
        batches = log.table([("metrics", AVAILABLE_NOW, query)])
    return batches.withColumn("shown_rows", F.least(F.col("changed_rows"), F.lit(CONSOLE_ROWS)))


def _dashboard_on_live_triggers(spark: SparkSession, data_dir: str, label: str):
    run = run_folder(spark, label)
    return start_realtime_dashboard(
        topic_records(spark, data_dir),
        archive_path=f"{run}/archive",
        archive_checkpoint=f"{run}/checkpoints/archive",
        metrics_checkpoint=f"{run}/checkpoints/metrics",
        metrics_sink="updates",
        metrics_path=f"{run}/metrics",
        archive_interval=ARCHIVE_INTERVAL,
        metrics_interval=METRICS_INTERVAL,
    )


def trigger_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard on its live triggers, and a backfill run once over all records.

    The archive runs a micro-batch every 30 seconds and the metrics every 10
    seconds; both process everything present and are then stopped. The
    backfill archive uses the available-now trigger and stops by itself.
    Returns the micro-batches of the three queries, labelled with their trigger.
    """
    backfill = run_folder(spark, "backfill-archive")
    with ProgressLog(spark, f"{backfill}/progress") as log:
        dashboard = _dashboard_on_live_triggers(spark, data_dir, "triggers")
        try:
            for query in dashboard.queries:
                query.processAllAvailable()
        finally:
            dashboard.stop()
        query = start_archive(
            parse_live(topic_records(spark, data_dir)), f"{backfill}/data", f"{backfill}/checkpoint", interval=None
        )
        await_queries([query])
        return log.table(
            [
                ("archive", ARCHIVE_INTERVAL, dashboard.archive),
                ("metrics", METRICS_INTERVAL, dashboard.metrics),
                ("backfill archive", AVAILABLE_NOW, query),
            ]
        )


def stop_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the dashboard, let it process every available record, then stop both queries.

    Stopping goes on through every query even when one fails to stop. One row
    per query: whether it was active before and after the stop, its
    micro-batches and input rows, and the stop or query error (NULL if none).
    """
    with ProgressLog(spark, f"{run_folder(spark, 'stop')}/progress") as log:
        dashboard = _dashboard_on_live_triggers(spark, data_dir, "stopped")
        roles = {"archive": dashboard.archive, "metrics": dashboard.metrics}
        try:
            for query in dashboard.queries:
                query.processAllAvailable()
        finally:
            active_before = {role: query.isActive for role, query in roles.items()}
            stop_error = None
            try:
                stop_all(dashboard.queries)
            except RuntimeError as err:
                stop_error = str(err)
        batches = log.table([(role, "", query) for role, query in roles.items()])
    rows = []
    for role, query in roles.items():
        failure = query.exception()
        error = str(failure) if failure is not None else stop_error
        rows.append((role, active_before[role], query.isActive, error))
    ended = spark.createDataFrame(
        rows, "query string, active_before_stop boolean, active_after_stop boolean, error string"
    )
    done = batches.groupBy("query").agg(F.count(F.lit(1)).alias("batches"), F.sum("input_rows").alias("input_rows"))
    return ended.join(done, "query", "left").select(
        "query", "active_before_stop", "active_after_stop",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("batches", "input_rows")), "error",
    )
