"""Results that later steps read more than once, kept where every executor finds them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in the bitmap of ids that goes to every task, in words of 64: 4 MB with their numbers.
ID_BITS = 2**24


def unused(frame: DataFrame, *names: str) -> list[str]:
    """The names, each with underscores in front until no column of the frame has it."""
    taken, found = {x.lower() for x in frame.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        found.append(name)
    return found


def stored(frame: DataFrame) -> DataFrame:
    """The frame, computed once and written as Parquet under the folder in ``spark.checkpoint.dir``.

    Lost executors take nothing of it with them, and later steps read only the columns they need.
    Without that setting, a local session gets a temporary folder, and a cluster session is an
    error. The tables stay until the folder is cleared.
    """
    spark = frame.sparkSession
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir")
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = f"file://{tempfile.gettempdir()}"
    path = f"{folder.rstrip('/')}/stored-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def with_ids_of(frame: DataFrame, column: str, others: DataFrame, other_column: str) -> DataFrame:
    """The rows whose id is among the others' ids, and few more; for use before a join with the others.

    The ids are marked in a bitmap of their hashes, which has the same size for any number of ids. So rows that
    the join would drop are mostly left out before they are shuffled.
    """

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(ID_BITS))

    part, bits, own = unused(frame, "_part", "_bits", "_own")
    ids = others.select(place(other_column).alias(own))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col(own) % 64).cast("int"))
    marked = ids.groupBy(F.floor(F.col(own) / 64).alias(part)).agg(F.bit_or(mask).alias(bits))
    found = frame.withColumn(own, place(column)).withColumn(part, F.floor(F.col(own) / 64))
    return found.join(F.broadcast(marked), part).where(F.col(bits).bitwiseAND(mask) != 0).drop(part, bits, own)
