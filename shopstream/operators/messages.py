"""JSON message payloads: encoding transactions and decoding records.

Both directions are column expressions (``to_json`` / ``from_json``), so they
run inside the scan's code-generated stage on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.schemas import MESSAGE_FIELDS, MESSAGE_SCHEMA


def decode_payload(value: Column) -> Column:
    """Struct of the fifteen payload fields; NULL unless the bytes are valid UTF-8.

    ``from_json`` in its default permissive mode turns text that is not a JSON
    object into a struct of NULLs and a wrongly typed value into one NULL field.
    """
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), F.from_json(text, MESSAGE_SCHEMA))


def decode_messages(
    records: DataFrame, value: str = "value", timestamp: str = "timestamp"
) -> DataFrame:
    """The fifteen payload fields of every record, then the record ``timestamp``.

    The payload struct is expanded through a generator so that a later filter
    (completed orders only) runs on the parsed fields instead of being pushed
    below the parse, which would decode the payload once per field it reads.
    """
    return records.select(
        F.col(timestamp).alias("timestamp"), F.inline(F.array(decode_payload(F.col(value))))
    ).select(*MESSAGE_FIELDS, "timestamp")


def encode_messages(df: DataFrame, timestamp: Column) -> DataFrame:
    """``value``: UTF-8 JSON of the fifteen payload fields; ``timestamp``: the record time.

    NULL fields are left out of the JSON; decoding gives them back as NULL.
    """
    return df.select(
        F.to_json(F.struct(*MESSAGE_FIELDS)).cast("binary").alias("value"),
        timestamp.alias("timestamp"),
    )


def unreadable_messages(records: DataFrame) -> DataFrame:
    """The records from which decoding loses something, unchanged, with ``bad_fields``.

    That is ``value`` alone if the payload is no JSON object, and otherwise the fields whose value is of
    another type than expected. Missing fields and JSON null lose nothing. The payload is parsed a second
    time, into text, to tell a value that can't be read from one that isn't there.
    """
    text = F.col("value").cast("string")
    given = F.when(F.is_valid_utf8(text), F.from_json(text, "map<string,string>"))
    both = F.struct(given.alias("given"), decode_payload(F.col("value")).alias("decoded"))
    place = ["partition", "offset", "timestamp", "value"]
    lost = F.array_compact(
        F.array(
            *(
                F.when(F.element_at("given", F.lit(name)).isNotNull() & F.col("decoded")[name].isNull(), F.lit(name))
                for name in MESSAGE_FIELDS
            )
        )
    )
    return (
        records.select(*place, F.inline(F.array(both)))
        .select(*place, F.when(F.col("given").isNull(), F.array(F.lit("value"))).otherwise(lost).alias("bad_fields"))
        .where(F.size("bad_fields") > 0)
    )
