"""Session settings the jobs rely on, and where they keep their output.

Jobs that write (the processed table, reports, the stream archive, checkpoints)
put every run in a new folder under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. Only a local session without that setting gets a
folder of its own, so tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Evaluate dates and hours in UTC, the zone of the feed and the reports."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    A local session with none configured gets a new folder, which is then also
    used as the context's checkpoint folder. A cluster session with none
    configured is an error: a machine-local folder would not be visible to
    the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current.rstrip("/")
    master = (context.master or "") if context is not None else ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "the jobs keep their output and stream checkpoints there"
        )
    folder = tempfile.mkdtemp(prefix="shopstream-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def saved_copy(df, label: str):
    """Write ``df`` once as Parquet to a new run folder and return the saved table.

    This cuts the lineage after an expensive step: later reads of the result
    (including scalar subqueries over it) scan the saved files instead of
    recomputing the step. Unlike ``DataFrame.checkpoint`` it computes ``df``
    only once.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Stream state in RocksDB: off the JVM heap, with changelog checkpoints, so
# large state (such as the archive's retry fingerprints over many hours)
# neither pressures executor memory nor rewrites whole snapshots every
# micro-batch. Window metrics alone keep little state and do not need it.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "shopstream", master: str | None = None, large_state: bool = False
) -> SparkSession:
    """A session with the settings the jobs expect: UTC, adaptive execution, no UI.

    ``large_state`` keeps stream state in RocksDB (``STATE_STORE_SETTINGS``).
    The state store is fixed when a query first starts from its checkpoint.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if large_state:
        for key, value in STATE_STORE_SETTINGS.items():
            builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
