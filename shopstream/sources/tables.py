"""Input tables kept as one Parquet dataset each under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Session setting: partitions that text inputs are dealt out to before parsing.
INPUT_PARTITIONS = "spark.shopstream.inputPartitions"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` under ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one input table as a stream of its files.

    A table kept as a folder of Parquet files is streamed from that folder;
    a table kept as a single file is streamed from the data folder with a
    file-name filter, because a file stream reads folders, not files.
    """
    path = table_path(data_dir, name)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
    return reader.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Deal a batch input out to as many partitions as ``spark.shopstream.inputPartitions`` says.

    Parsing text is CPU-bound and runs in the scan's tasks. For an input stored
    as a few large row groups, the setting keeps all cores busy at the price of
    one shuffle of the raw text. It is off by default, and the plan never
    depends on the size of the input.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    if partitions is None or df.isStreaming:
        return df
    return df.repartition(int(partitions))
