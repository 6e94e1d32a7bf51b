"""Producer retries in the message topic.

The producer publishes at least once: after a lost acknowledgement it sends
the same payload again, which lands at the next offset of the same topic
partition with the same record time. Every consumer that does not remove such
copies (the archive, the live metrics) counts the order twice.

Finding a retry means comparing each record with the one just before it in its
partition. A window over the whole partition would put a topic partition,
which can hold a large share of all records, into one task. Instead each
partition is cut into fixed ranges of offsets ("chunks") and the last record
of every chunk is also copied into the next chunk, so the comparison runs per
(partition, chunk) in bounded tasks after a single shuffle, and no pair across
a chunk boundary is missed.

Payloads are compared by their SHA-256 digest, and the few fields the summary
needs are decoded before the shuffle. A record then crosses the network as
about 80 bytes instead of its whole payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.money import money_sum
from shopstream.operators.messages import decode_payload

# A chunk of a topic partition holds 2**CHUNK_BITS offsets; this bounds the
# rows one window task sorts.
CHUNK_BITS = 20


def retry_fingerprints(records: DataFrame) -> DataFrame:
    """Per record: partition, offset, timestamp, the payload digest and the decoded order fields.

    ``payload_digest`` is the 32-byte SHA-256 of the payload (NULL for a NULL
    payload); ``transaction_id``, ``status`` and ``total_amount`` come from the
    payload, NULL when it is not a valid UTF-8 JSON object.
    """
    return records.select(
        "partition",
        "offset",
        "timestamp",
        F.unhex(F.sha2(F.col("value"), 256)).alias("payload_digest"),
        F.inline(F.array(decode_payload(F.col("value")))),
    ).select("partition", "offset", "timestamp", "payload_digest", "transaction_id", "status", "total_amount")


def flag_retries(
    records: DataFrame, chunk_bits: int = CHUNK_BITS, payload: str = "payload_digest"
) -> DataFrame:
    """Every record with ``is_retry``: it repeats the record at the previous offset.

    A retry has the previous offset of the same partition, the same
    ``payload`` (two NULL payloads count as the same) and the same record
    time. ``payload`` is a digest column (``retry_fingerprints``) or the raw
    ``value``. Keeps all input columns.
    """
    offset = F.col("offset")
    last_position = (1 << chunk_bits) - 1
    own_chunk = F.shiftright(offset, chunk_bits)
    last_in_chunk = offset.bitwiseAND(F.lit(last_position)) == last_position
    # shift 0: the record in its own chunk; shift 1: its copy at the start of the next one.
    shifted = records.withColumn(
        "_shift",
        F.explode(F.when(last_in_chunk, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))),
    ).withColumn("_chunk", own_chunk + F.col("_shift"))
    before = Window.partitionBy("partition", "_chunk").orderBy("offset")
    previous = {name: F.lag(name).over(before) for name in ("offset", payload, "timestamp")}
    is_retry = F.coalesce(
        (previous["offset"] == offset - 1)
        & previous[payload].eqNullSafe(F.col(payload))
        & (previous["timestamp"] == F.col("timestamp")),
        F.lit(False),
    )
    return (
        shifted.withColumn("is_retry", is_retry)
        .where(F.col("_shift") == 0)
        .drop("_shift", "_chunk")
    )


def drop_repeats(archived: DataFrame) -> DataFrame:
    """Archived rows with ``payload_digest``, one per payload and record time, without the digest."""
    return archived.dropDuplicates(["payload_digest", "timestamp"]).drop("payload_digest")


def flag_repeats(archived: DataFrame) -> DataFrame:
    """Adds ``is_retry``: false for one row of each payload and record time, true for the others."""
    same = Window.partitionBy("payload_digest", "timestamp").orderBy("transaction_id")
    return archived.withColumn("is_retry", F.row_number().over(same) > 1)


def retry_summary(flagged: DataFrame) -> DataFrame:
    """Per topic partition: records, retries, and the completed orders and revenue they repeat.

    Input: ``flag_retries`` over ``retry_fingerprints``. Ordered by partition.
    """
    repeated_order = F.col("is_retry") & (F.col("status") == "completed")
    return (
        flagged.groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("is_retry")).alias("retried_records"),
            F.count(F.when(repeated_order, F.col("transaction_id"))).alias("retried_orders"),
            F.coalesce(money_sum(F.when(repeated_order, F.col("total_amount"))), F.lit(0.0)).alias(
                "retried_revenue"
            ),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .orderBy("partition")
    )
