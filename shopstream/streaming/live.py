"""Live transactions from topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.cleaning import filter_completed
from shopstream.operators.messages import decode_messages, decode_payload
from shopstream.schemas import MESSAGE_FIELDS


def parse_stream(records: DataFrame) -> DataFrame:
    """Decode every payload and keep completed orders, with no further checks.

    Amount, quantity and id checks of the batch cleaning do not apply to the
    live view: zero, negative and NULL amounts, producer retries and late
    records all stay. Broken payloads vanish because their status is NULL.
    """
    return decode_messages(records).transform(filter_completed)


def parse_with_digest(records: DataFrame) -> DataFrame:
    """Like ``parse_stream``, with ``payload_digest``: the SHA-256 of the payload.

    A producer retry repeats payload and record time, so readers can tell it by
    the digest and ``timestamp`` (``operators.retries.drop_repeats``), however
    late it came.
    """
    return (
        records.select(
            "timestamp",
            F.unhex(F.sha2(F.col("value"), 256)).alias("payload_digest"),
            F.inline(F.array(decode_payload(F.col("value")))),
        )
        .transform(filter_completed)
        .select(*MESSAGE_FIELDS, "timestamp", "payload_digest")
    )
