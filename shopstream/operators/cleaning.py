"""Batch cleaning and feature steps over raw transactions.

Each step is a ``DataFrame -> DataFrame`` function so jobs can chain them with
``DataFrame.transform``. Filters are plain predicates: Catalyst merges them into
one ``Filter`` and pushes what it can into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.bands import amount_category
from shopstream.functions.time import (
    day_of_week,
    hour_of_day,
    is_weekend,
    parse_timestamp,
    transaction_day,
)
from shopstream.schemas import SUMMARY_FIELDS

COMPLETED = "completed"


def completed_predicate(status: str = "status") -> Column:
    """Status equals 'completed' exactly; other spellings and NULL fail."""
    return F.col(status) == F.lit(COMPLETED)


def positive_amount_predicate(amount: str = "total_amount") -> Column:
    """Amount above 0. NaN passes, as it is greater than every number."""
    return F.col(amount) > 0


def positive_quantity_predicate(quantity: str = "quantity") -> Column:
    """Quantity above 0; NULL fails."""
    return F.col(quantity) > 0


def complete_predicate(
    customer: str = "customer_id", product: str = "product_id", amount: str = "total_amount"
) -> Column:
    """Customer id, product id and a usable (non-NULL, non-NaN) amount are present."""
    return (
        F.col(customer).isNotNull()
        & F.col(product).isNotNull()
        & F.col(amount).isNotNull()
        & ~F.isnan(F.col(amount))
    )


def clean_predicate() -> Column:
    """The whole batch cleaning rule as one predicate."""
    return (
        completed_predicate()
        & positive_amount_predicate()
        & positive_quantity_predicate()
        & complete_predicate()
    )


def filter_completed(df: DataFrame) -> DataFrame:
    """Keep rows whose status is exactly 'completed' (batch and stream)."""
    return df.where(completed_predicate())


def filter_positive_amount(df: DataFrame) -> DataFrame:
    """Keep rows with a total amount above 0 (batch only)."""
    return df.where(positive_amount_predicate())


def filter_positive_quantity(df: DataFrame) -> DataFrame:
    """Keep rows with a quantity above 0 (batch only)."""
    return df.where(positive_quantity_predicate())


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows missing a customer id, a product id or a usable amount.

    Only NULL is missing: empty or oddly spelled ids are kept. A NaN amount is
    not usable.
    """
    return df.where(complete_predicate())


def with_parsed_timestamp(
    df: DataFrame, text: str = "transaction_date", out: str = "transaction_timestamp"
) -> DataFrame:
    """Append the parsed timestamp of the date text (NULL where it does not parse)."""
    return df.withColumn(out, parse_timestamp(text))


def clean_transactions(df: DataFrame) -> DataFrame:
    """Keep completed, positive, complete rows and parse their date text.

    ``transaction_timestamp`` is appended and ``transaction_date`` is replaced,
    in place, by the calendar date of that timestamp. Rows whose date does not
    parse stay, with both NULL. Nothing is deduplicated, trimmed or case-folded.
    The input does not need ``product_category``.
    """
    return (
        df.where(clean_predicate())
        .transform(with_parsed_timestamp)
        .withColumn("transaction_date", transaction_day("transaction_timestamp"))
    )


def add_features(df: DataFrame) -> DataFrame:
    """Append hour_of_day, day_of_week, is_weekend and amount_category."""
    return df.withColumns(
        {
            "hour_of_day": hour_of_day("transaction_timestamp"),
            "day_of_week": day_of_week("transaction_timestamp"),
        }
    ).withColumns(
        {
            "is_weekend": is_weekend("day_of_week"),
            "amount_category": amount_category("total_amount"),
        }
    )


def prepare(df: DataFrame) -> DataFrame:
    """Raw transactions to processed transactions: clean, then add features."""
    return df.transform(clean_transactions).transform(add_features)


def project_summary(df: DataFrame) -> DataFrame:
    """The seven display columns of processed transactions."""
    return df.select(*SUMMARY_FIELDS)
