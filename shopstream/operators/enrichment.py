"""Building transactions and live messages from an order system's export.

Order lines carry numeric customer and product numbers; the product catalog
and the customer table carry the text ids, prices, categories and countries.
``assemble_transactions`` turns them into the denormalised transaction rows the
batch job reads, and the two other steps add what a live message carries.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.functions.time import iso_timestamp_text
from shopstream.operators.skew import hot_keys, salted_lookup_join
from shopstream.schemas import TRANSACTION_FIELDS

# Exact decimal form used for price and amount arithmetic before rounding to cents.
_EXACT = T.DecimalType(24, 8)

CUSTOMER_ID_FORMAT = "CUST_%03d"
PRODUCT_ID_FORMAT = "PROD_%03d"
TRANSACTION_ID_FORMAT = "TXN_%08x"

LIVE_SOURCE = "real-time"
FLASH_SALE_DISCOUNT = 0.30


def format_id(number: Column, pattern: str) -> Column:
    """Format a number into a text id such as CUST_007; NULL stays NULL."""
    return F.when(number.isNotNull(), F.format_string(pattern, number))


def round_cents(amount: Column) -> Column:
    """Round an exact decimal amount half up to cents, as a DOUBLE."""
    return F.round(amount, 2).cast(T.DoubleType())


def assemble_transactions(
    order_lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One transaction per order line whose customer and product both exist.

    Lines are joined on the formatted ids (inner joins, so unknown and NULL
    numbers drop out, and repeated lines stay repeated). The customer table
    grows with the orders and one customer can place a large share of them,
    so that join is a salted lookup join: a very busy customer's lines are
    spread over several tasks, its hot keys counted on the customer column
    alone. The product catalog is a lookup table: Spark broadcasts it when its
    size check allows, and otherwise adaptive execution splits a hot
    product's partition. ``carry`` names extra order-line columns to keep at
    the end.
    """
    lines = order_lines.select(
        "line_id",
        format_id(F.col("customer_no"), CUSTOMER_ID_FORMAT).alias("customer_id"),
        format_id(F.col("product_no"), PRODUCT_ID_FORMAT).alias("product_id"),
        "quantity",
        "ordered_at",
        "payment_method",
        "status",
        *[c for c in carry if c not in ("quantity", "ordered_at", "payment_method", "status")],
    )
    catalog = products.select(
        "product_id",
        F.col("price").alias("unit_price"),
        F.col("category").alias("product_category"),
    )
    shoppers = customers.select("customer_id", F.col("country").alias("customer_country"))
    with_products = lines.join(catalog, "product_id")
    joined = salted_lookup_join(
        with_products, shoppers, "customer_id", hot_keys(lines.select("customer_id"), "customer_id")
    )
    total = round_cents(F.col("unit_price").try_cast(_EXACT) * F.col("quantity"))
    return joined.select(
        F.format_string(TRANSACTION_ID_FORMAT, F.col("line_id")).alias("transaction_id"),
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        total.alias("total_amount"),
        iso_timestamp_text("ordered_at").alias("transaction_date"),
        "payment_method",
        "status",
        "customer_country",
        "product_category",
        *carry,
    )


def apply_flash_sale(
    df: DataFrame, flag: Column, discount: float = FLASH_SALE_DISCOUNT
) -> DataFrame:
    """Append is_flash_sale and discount the total of flagged rows.

    A NULL flag is false. The discounted total is the exact total times
    (1 - discount), rounded half up to cents; unit_price is unchanged.
    """
    factor = Decimal(1) - Decimal(str(discount))
    on_sale = F.coalesce(flag, F.lit(False))
    amount = F.col("total_amount")
    exact = amount.try_cast(_EXACT)
    discounted = F.when(exact.isNotNull(), round_cents(exact * F.lit(factor))).otherwise(
        F.round(amount * F.lit(float(factor)), 2)
    )
    return df.withColumns(
        {
            "total_amount": F.when(on_sale, discounted).otherwise(amount),
            "is_flash_sale": on_sale,
        }
    )


def add_event_metadata(
    df: DataFrame, time: Column, platform: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """The fifteen payload fields of a live message, in message order.

    ``event_timestamp`` is ``time`` as ISO text, ``source`` is 'real-time'.
    Rows without ``is_flash_sale`` are not on sale. ``carry`` names extra
    columns to keep at the end.
    """
    sale = F.col("is_flash_sale") if "is_flash_sale" in df.columns else F.lit(False)
    return df.select(
        *TRANSACTION_FIELDS,
        iso_timestamp_text(time).alias("event_timestamp"),
        F.lit(LIVE_SOURCE).alias("source"),
        sale.alias("is_flash_sale"),
        platform.alias("platform"),
        *carry,
    )
