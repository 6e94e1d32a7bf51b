"""Trigger policy and the lifecycle of running stream queries."""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

# Micro-batch intervals: the archive every 30 seconds, the metrics every 10.
ARCHIVE_INTERVAL = "30 seconds"
METRICS_INTERVAL = "10 seconds"
# How long each running query is waited for before the next one is looked at.
POLL_SECONDS = 0.5
# Progress updates held on the driver before they are written to the progress table, and the
# longest wait in seconds for the last ones of queries that have ended.
HELD_UPDATES, LAST_UPDATE_SECONDS = 1000, 60


def trigger_kwargs(interval: str | None) -> dict:
    """Keyword arguments for ``DataStreamWriter.trigger``.

    An interval such as '10 seconds' runs a micro-batch that often; ``None``
    processes everything available once (in as many batches as the source
    limits allow) and stops, for backfills and tests.
    """
    if interval is None:
        return {"availableNow": True}
    return {"processingTime": interval}


def stop_queries(queries: Iterable[StreamingQuery | None]) -> None:
    """Stop every query, even when stopping one of them fails; then report the failures."""
    failures = []
    for query in queries:
        if query is None:
            continue
        try:
            query.stop()
        except Exception as err:
            failures.append(f"{query.name or query.id}: {err}")
    if failures:
        raise RuntimeError("some stream queries did not stop: " + "; ".join(failures))


def await_queries(queries: Iterable[StreamingQuery], timeout: float | None = None) -> None:
    """Wait for all queries to end; if any of them fails, stop the others and raise its error.

    The queries are polled in turn, so a failure is noticed within seconds while
    others still run. ``timeout`` is the longest wait in seconds for all together.
    """
    waiting = [q for q in queries if q is not None]
    started = list(waiting)
    deadline = None if timeout is None else time.monotonic() + timeout
    try:
        while waiting and (deadline is None or time.monotonic() < deadline):
            waiting = [q for q in waiting if not q.awaitTermination(POLL_SECONDS)]
    except Exception:
        stop_queries(started)
        raise


PROGRESS_SCHEMA = (
    "query_id string, batch_id long, input_rows long, changed_rows long, watermark string, number long"
)


class ProgressLog(StreamingQueryListener):
    """The progress of all micro-batches of a session's streams, kept in a table however long they run.

    Spark itself keeps only the last updates of each query. Use it as a context around the streams::

        with ProgressLog(spark, folder) as log:
            ...
            table = log.table([("metrics", "10 seconds", query)])
    """

    def __init__(self, spark: SparkSession, folder: str, held: int = HELD_UPDATES):
        self.spark, self.folder, self.held = spark, folder, held
        self.rows: list[tuple] = []
        self.number = 0
        self.running: set[str] = set()
        self.lock = threading.RLock()

    def __enter__(self) -> ProgressLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *error) -> None:
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        self.running.add(str(event.id))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.running.discard(str(event.id))

    def onQueryProgress(self, event) -> None:
        self.add(json.loads(event.progress.json))

    def add(self, progress: dict) -> None:
        """Note one progress update; full notes are written to the table."""
        operators = progress.get("stateOperators") or []
        changed = sum(op.get("numRowsUpdated", 0) for op in operators) if operators else None
        watermark = (progress.get("eventTime") or {}).get("watermark")
        batch, rows = progress["batchId"], progress.get("numInputRows", 0)
        with self.lock:
            self.number += 1
            self.rows.append((progress["id"], batch, rows, changed, watermark, self.number))
            if len(self.rows) >= self.held:
                self.write()

    def write(self) -> None:
        """Write the updates that are still held."""
        with self.lock:
            frame = self.spark.createDataFrame(self.rows, PROGRESS_SCHEMA)
            frame.coalesce(1).write.mode("append").parquet(self.folder)
            self.rows = []

    def table(self, queries: Iterable[tuple[str, str, StreamingQuery]]) -> DataFrame:
        """One row per micro-batch of (label, trigger, query) triples; the queries have ended.

        Columns: the label, the trigger it ran on, the batch id, input rows, state rows changed (NULL for a
        stateless query) and the event-time watermark in force (NULL without one). If Spark reports a batch
        again, its last update counts.
        """
        queries, deadline = list(queries), time.monotonic() + LAST_UPDATE_SECONDS
        while self.running & {str(query.id) for _, _, query in queries} and time.monotonic() < deadline:
            time.sleep(0.1)  # the last updates arrive a moment after the query's end
        self.write()
        names = [(str(query.id), label, trigger) for label, trigger, query in queries]
        named = self.spark.createDataFrame(names, "query_id string, query string, trigger string")
        values = F.struct("input_rows", "changed_rows", "watermark")
        latest = self.spark.read.parquet(self.folder).groupBy("query_id", "batch_id").agg(F.max_by(values, "number").alias("last"))
        return latest.join(F.broadcast(named), "query_id").select(
            "query", "trigger", "batch_id", "last.input_rows", "last.changed_rows",
            F.col("last.watermark").try_cast("timestamp").alias("watermark"),
        )
