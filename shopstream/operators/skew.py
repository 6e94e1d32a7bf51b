"""Joining a fact table with a dimension when a few keys hold much of the facts.

A shuffle join sends all rows of one key to one task, so a key that holds a
large share of the facts (one very busy customer) makes one task as large as
that share. ``salted_lookup_join`` spreads such keys:

1. Hot keys are those holding more than ``1 / max_hot_keys`` of the fact rows.
   They are counted with a map-side-combined aggregate, and there can be at
   most ``max_hot_keys`` of them, so the list has a proven size bound and is
   broadcast.
2. A hot key gets as many salts as it holds ``1 / max_hot_keys`` parts of the
   rows, rounded up, so no salted group is larger than one such part, however
   hot the key is. Its fact rows get a salt from a hash of the row, which is
   deterministic, so a task that is run again after an executor is lost gets
   the same salts. Other rows get salt 0.
3. Dimension rows of hot keys are copied once per salt. All hot keys together
   have at most ``2 * max_hot_keys`` salts, whatever the data size.

The join on (key, salt) is then planned by Spark like any other equi-join:
shuffled when the dimension is large, broadcast when Spark's size check allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 1000


def hot_keys(facts: DataFrame, key: str, max_hot_keys: int = MAX_HOT_KEYS) -> DataFrame:
    """Keys holding more than 1/``max_hot_keys`` of the rows, with their number of salts ``_salts``."""
    total = facts.agg(F.count(F.lit(1))).scalar()
    parts = F.col("_rows") * F.lit(max_hot_keys)
    return (
        facts.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(parts > total)
        .select(key, F.ceil(parts / total).cast("int").alias("_salts"))
    )


def salted_lookup_join(
    facts: DataFrame, dimension: DataFrame, key: str, hot: DataFrame | None = None
) -> DataFrame:
    """Inner equi-join of ``facts`` with ``dimension`` on ``key``, spreading hot keys.

    The result is the same as ``facts.join(dimension, key)``: ``key``, then the
    other fact columns, then the other dimension columns. ``hot`` is the output
    of ``hot_keys``; by default it is computed from ``facts``. Passing one
    computed from a cheaper frame (the raw input, before earlier joins) saves
    computing ``facts`` again. Which keys are salted changes only how the
    work is spread, never the result.
    """
    hot = F.broadcast(hot if hot is not None else hot_keys(facts, key))
    fact_columns = [c for c in facts.columns if c != key]
    dimension_columns = [c for c in dimension.columns if c != key]
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    return (
        salted_facts(facts, key, hot)
        .join(
            dimension.join(hot, key, "left")
            .withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
            .select(key, "_salt", *dimension_columns),
            [key, "_salt"],
        )
        .select(key, *fact_columns, *dimension_columns)
    )


def salted_facts(facts: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """The fact rows with ``_salt``: for hot keys a hash of the row over the key's salts, else 0."""
    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    salt = F.coalesce(F.pmod(row_hash, F.col("_salts")), F.lit(0)).cast("int")
    return facts.join(hot, key, "left").withColumn("_salt", salt).drop("_salts")
