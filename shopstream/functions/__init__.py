"""Column expressions built only from Spark's built-in functions.

They stay inside the JVM and whole-stage code generation, so they cost no
Python round trip per row and work the same on batch and streaming frames.
"""

from shopstream.functions.bands import amount_category, customer_segment
from shopstream.functions.money import money_average, money_sum
from shopstream.functions.time import (
    day_of_week,
    hour_of_day,
    iso_timestamp_text,
    is_weekend,
    parse_timestamp,
    transaction_day,
)

__all__ = [
    "amount_category",
    "customer_segment",
    "day_of_week",
    "hour_of_day",
    "iso_timestamp_text",
    "is_weekend",
    "money_average",
    "money_sum",
    "parse_timestamp",
    "transaction_day",
]
