"""Saved summaries of feed files, brought up to date from new files only.

A store is a folder with one Parquet table per summary and the table ``files``, which names the feed files
that are in them. An update reads only lines of files that ``files`` doesn't name yet. It writes its part
of each summary to a folder of its own (``batch=<id>``), and the names of its files last and in one piece.
Parts without such names come from updates that stopped halfway; they are never read, and their files are
counted by the next update. One update at a time may write to a store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def counted_files(spark: SparkSession, store: str) -> DataFrame:
    """(src_file, batch) of every feed file in the summaries; no rows for a new store."""
    try:
        return spark.read.schema("src_file string, batch string").parquet(f"{store}/files")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "src_file string, batch string")


def read_summary(spark: SparkSession, store: str, name: str) -> DataFrame:
    """One summary of the store, over all files that it counts."""
    done = counted_files(spark, store).select("batch").distinct()
    return spark.read.parquet(f"{store}/{name}").join(done, "batch", "left_semi").drop("batch")


def add_new_files(
    lines: DataFrame, store: str, summaries: dict[str, Callable[[DataFrame], DataFrame]]
) -> None:
    """Bring the summaries of a store up to date with feed lines (src_file, line).

    ``summaries`` makes each summary, by name, from the lines of new files.
    """
    spark, batch = lines.sparkSession, uuid.uuid4().hex
    known = counted_files(spark, store).select("src_file").distinct()
    new = lines.join(known, "src_file", "left_anti")
    for name, summary in summaries.items():
        summary(new).write.parquet(f"{store}/{name}/batch={batch}")
    names = new.select("src_file").distinct()
    names.coalesce(1).write.parquet(f"{store}/files/batch={batch}")
