"""The processed table and the saved report folders."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shopstream.operators.reports import REPORT_NAMES


def write_processed(df: DataFrame, path: str) -> None:
    """Replace ``path`` with the processed rows as unpartitioned Parquet."""
    df.write.mode("overwrite").parquet(path)


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read the processed table back."""
    return spark.read.parquet(path)


def report_path(root: str, name: str) -> str:
    """Folder of report ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}"


def write_reports(reports: Mapping[str, DataFrame], root: str, parallel: int = 6) -> None:
    """Write each report to ``root/<name>``, replacing only that folder.

    The reports are independent jobs over the same input, so up to
    ``parallel`` of them are submitted at once; small reports then share the
    cluster instead of running one after another.
    """

    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        df.write.mode("overwrite").parquet(report_path(root, name))

    items = list(reports.items())
    if items:
        # Threads inherit the session's job tags and local properties.
        write = inheritable_thread_target(items[0][1].sparkSession)(write)
    if parallel <= 1 or len(items) <= 1:
        for item in items:
            write(item)
        return
    with ThreadPoolExecutor(max_workers=min(parallel, len(items))) as pool:
        for future in [pool.submit(write, item) for item in items]:
            future.result()


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one saved report by name; an unknown name or a missing folder is an error."""
    path = report_path(root, name)
    if name not in REPORT_NAMES:
        raise ValueError(f"unknown report {name!r} (folder {path}); reports are {REPORT_NAMES}")
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"report folder {path} cannot be read: {err}") from err
