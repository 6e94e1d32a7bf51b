"""Producer jobs: transactions and topic messages from an order system's export.

Inputs under ``data_dir``: ``order_lines`` (numeric customer and product
numbers), ``catalog`` (products) and ``shoppers`` (customers).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import enrichment, messages
from shopstream.schemas import ENVELOPE_SCHEMA
from shopstream.session import run_folder, use_utc
from shopstream.sources.feed import read_transactions, write_transactions_json
from shopstream.sources.tables import read_table
from shopstream.sources.topic import write_kafka, write_topic_files

# Defaults of the producer job: lines of four or more items are flash-sale
# lines, every message is sent from the web platform.
FLASH_SALE_MIN_QUANTITY = 4
DEFAULT_PLATFORM = "web"


def default_flash_sale_flag() -> Column:
    return F.col("quantity") >= FLASH_SALE_MIN_QUANTITY


def _assembled(spark: SparkSession, data_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    use_utc(spark)
    return enrichment.assemble_transactions(
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "catalog"),
        read_table(spark, data_dir, "shoppers"),
        carry=carry,
    )


def assemble_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions built from order lines, product catalog and customers."""
    return _assembled(spark, data_dir)


def apply_flash_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembled transactions with flash-sale lines flagged and discounted 30%."""
    return enrichment.apply_flash_sale(_assembled(spark, data_dir), default_flash_sale_flag())


def event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen payload fields of each live message, plus ``ordered_at``.

    The order time travels along so it can become the event and record time.
    """
    sold = enrichment.apply_flash_sale(
        _assembled(spark, data_dir, carry=("ordered_at",)), default_flash_sale_flag()
    )
    return enrichment.add_event_metadata(
        sold, F.col("ordered_at"), F.lit(DEFAULT_PLATFORM), carry=("ordered_at",)
    )


def add_event_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen payload fields of each live message, sent at the order time from the web."""
    return event_rows(spark, data_dir).drop("ordered_at")


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live message as a JSON payload, with the order time as record time."""
    rows = event_rows(spark, data_dir)
    return messages.encode_messages(rows, F.col("ordered_at"))


def transactions_to_messages(
    spark: SparkSession,
    data_dir: str,
    servers: str | None = None,
    topic: str = "transactions",
    landing: str | None = None,
) -> DataFrame:
    """Producer job: assemble, discount, add event fields, encode and publish.

    With ``servers`` the messages go to the Kafka topic (at least once: all
    replicas acknowledge, three retries). Without, they are appended to a
    Parquet landing folder, in a subfolder of this run, that a file stream
    replays like the topic. Returns the messages that this run published.
    """
    encoded = encode_messages(spark, data_dir)
    if servers:
        write_kafka(encoded, servers, topic)
        return encoded
    landing = landing or run_folder(spark, f"topic-{topic}")
    published = f"{landing.rstrip('/')}/run={uuid.uuid4().hex}"
    write_topic_files(encoded, published)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(published)


def assemble_and_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Assembled transactions written as a JSON Lines feed (replacing it) and read back."""
    out = out or run_folder(spark, "assembled-feed")
    write_transactions_json(_assembled(spark, data_dir), out)
    return read_transactions(spark, out)
