"""Schemas of the transaction feed, the message payload and the derived tables.

Every field is nullable: the feed is dirty and the jobs keep bad values as NULL
instead of failing.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of one transaction, in feed order.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("customer_country", T.StringType()),
        T.StructField("product_category", T.StringType()),
    ]
)
TRANSACTION_FIELDS = TRANSACTION_SCHEMA.fieldNames()

# The four event fields a live message carries after the transaction fields.
EVENT_FIELDS_SCHEMA = T.StructType(
    [
        T.StructField("event_timestamp", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("is_flash_sale", T.BooleanType()),
        T.StructField("platform", T.StringType()),
    ]
)

# The fifteen payload fields of a message, in message order.
MESSAGE_SCHEMA = T.StructType(TRANSACTION_SCHEMA.fields + EVENT_FIELDS_SCHEMA.fields)
MESSAGE_FIELDS = MESSAGE_SCHEMA.fieldNames()

# Decoded live transactions and the stream archive: payload plus record time.
LIVE_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [T.StructField("timestamp", T.TimestampType())])
LIVE_FIELDS = LIVE_SCHEMA.fieldNames()

# The archive laid out by processing date.
PARTITIONED_ARCHIVE_SCHEMA = T.StructType(
    LIVE_SCHEMA.fields + [T.StructField("processing_date", T.DateType())]
)

# Records as a message-queue source delivers them.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The two envelope columns the stream uses.
ENVELOPE_SCHEMA = T.StructType(
    [T.StructField("value", T.BinaryType()), T.StructField("timestamp", T.TimestampType())]
)

# Cleaned transactions: the date text becomes a DATE and a parsed timestamp is appended.
CLEAN_SCHEMA = T.StructType(
    [
        f if f.name != "transaction_date" else T.StructField("transaction_date", T.DateType())
        for f in TRANSACTION_SCHEMA.fields
    ]
    + [T.StructField("transaction_timestamp", T.TimestampType())]
)

# Processed transactions: cleaned rows plus time and amount features.
PROCESSED_SCHEMA = T.StructType(
    CLEAN_SCHEMA.fields
    + [
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("amount_category", T.StringType()),
    ]
)
PROCESSED_FIELDS = PROCESSED_SCHEMA.fieldNames()

# Columns shown by the processed-table summary, in display order.
SUMMARY_FIELDS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "total_amount",
    "transaction_date",
    "product_category",
    "amount_category",
]

# Output columns of the window metrics, in order.
WINDOW_METRIC_FIELDS = [
    "window_start",
    "window_end",
    "product_category",
    "revenue",
    "order_count",
    "avg_order_value",
    "unique_customers",
    "total_items_sold",
]
