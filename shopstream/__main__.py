"""Command line: ``python -m shopstream <job> ...`` (or through ``spark-submit``).

Jobs:

* ``batch DATA_DIR [--out DIR]`` -- processed table and the six reports.
* ``views REPORT_ROOT`` -- print the sorted top-N view of each saved report.
* ``audit DATA_DIR [--out DIR]`` -- feed quality, repeated records, archive
  against feed, producer retries and their effect on the live windows, one
  Parquet folder each.
* ``produce DATA_DIR [--servers HOST:PORT] [--topic T] [--landing DIR]`` --
  build messages from order lines and publish them.
* ``dashboard --archive DIR --checkpoints DIR [--servers ...] [--landing DIR]``
  -- run the archive and window-metrics streams until stopped.
"""

from __future__ import annotations

import argparse

from shopstream.plans import audits, batch, producer
from shopstream.session import build_session, use_utc
from shopstream.sources.topic import DEFAULT_SERVERS, DEFAULT_TOPIC, read_kafka, read_topic_files
from shopstream.streaming.control import ARCHIVE_INTERVAL, METRICS_INTERVAL
from shopstream.streaming.dashboard import start_realtime_dashboard
from shopstream.streaming.metrics import METRIC_SINKS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopstream")
    jobs = parser.add_subparsers(dest="job", required=True)

    run_batch = jobs.add_parser("batch", help="processed table and the six reports")
    run_batch.add_argument("data_dir")
    run_batch.add_argument("--out")

    views = jobs.add_parser("views", help="top-N views of saved reports")
    views.add_argument("report_root")

    audit = jobs.add_parser("audit", help="data-quality and reconciliation audits")
    audit.add_argument("data_dir")
    audit.add_argument("--out")

    produce = jobs.add_parser("produce", help="publish messages built from order lines")
    produce.add_argument("data_dir")
    produce.add_argument("--servers")
    produce.add_argument("--topic", default=DEFAULT_TOPIC)
    produce.add_argument("--landing")

    dash = jobs.add_parser("dashboard", help="archive and window metrics over the topic")
    dash.add_argument("--servers", default=DEFAULT_SERVERS)
    dash.add_argument("--topic", default=DEFAULT_TOPIC)
    dash.add_argument("--starting-offsets", default="latest")
    dash.add_argument(
        "--max-offsets-per-trigger", help="cap on records per micro-batch, so a backfill runs in bounded batches"
    )
    dash.add_argument(
        "--min-partitions", help="at least this many Spark tasks per batch; splits large topic partitions"
    )
    dash.add_argument("--landing", help="replay Parquet records from this folder instead of Kafka")
    dash.add_argument("--archive", required=True)
    dash.add_argument("--checkpoints", required=True)
    dash.add_argument("--metrics-sink", choices=METRIC_SINKS, default="console")
    dash.add_argument("--metrics-path")
    dash.add_argument("--archive-interval", default=ARCHIVE_INTERVAL)
    dash.add_argument("--metrics-interval", default=METRICS_INTERVAL)
    dash.add_argument("--partition-archive-by-date", action="store_true")
    dash.add_argument(
        "--rocksdb-state", action="store_true", help="keep stream state in RocksDB, off the JVM heap"
    )
    dash.add_argument(
        "--archive-digests", action="store_true", help="archive payload digests, to drop producer retries on reading"
    )

    args = parser.parse_args(argv)
    spark = build_session(large_state=getattr(args, "rocksdb_state", False))
    use_utc(spark)
    if args.job == "batch":
        batch.batch_reports(spark, args.data_dir, args.out).show(truncate=False)
    elif args.job == "views":
        for name, view in batch.report_views(spark, args.report_root).items():
            print(name)
            view.show(100, truncate=False)
    elif args.job == "audit":
        audits.write_audits(spark, args.data_dir, args.out).show(truncate=False)
    elif args.job == "produce":
        published = producer.transactions_to_messages(
            spark, args.data_dir, args.servers, args.topic, args.landing
        )
        print(f"published {published.count()} messages")
    elif args.job == "dashboard":
        if args.landing:
            records = read_topic_files(spark, args.landing)
        else:
            limits = {
                "maxOffsetsPerTrigger": args.max_offsets_per_trigger,
                "minPartitions": args.min_partitions,
            }
            records = read_kafka(
                spark,
                args.servers,
                args.topic,
                args.starting_offsets,
                **{key: value for key, value in limits.items() if value},
            )
        board = start_realtime_dashboard(
            records,
            archive_path=args.archive,
            archive_checkpoint=f"{args.checkpoints}/archive",
            metrics_checkpoint=f"{args.checkpoints}/metrics",
            metrics_sink=args.metrics_sink,
            metrics_path=args.metrics_path,
            archive_interval=args.archive_interval,
            metrics_interval=args.metrics_interval,
            partition_archive_by_date=args.partition_archive_by_date,
            archive_digests=args.archive_digests,
        )
        try:
            board.await_termination()
        finally:
            board.stop()


if __name__ == "__main__":
    main()
