"""The last known price of a product at a time: an as-of lookup without a range join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hours of one product that a task orders together.
SPAN_HOURS = 6


def last_prices(
    orders: DataFrame,
    prices: DataFrame,
    at: str = "purchased_at",
    price: str = "unit_price",
    price_at: str = "transaction_timestamp",
    product: str = "product_id",
    span_hours: int = SPAN_HOURS,
) -> DataFrame:
    """Every order with ``last_price`` and ``last_price_at``, the product's latest price at or before ``at``.

    Of several prices at that time, the highest counts. Both are NULL where there is none, or where the
    order has no product or time. Prices without product or time, and NULL and NaN prices, don't count.

    Orders and prices are put in order of time together, so each order finds the last price above it. A
    product's time is cut into spans of a few hours, which are ordered by themselves. A span starts with the
    last price of the spans before, found among one row per span. So a product with a third of all rows is
    spread over as many tasks as it has spans.
    """
    span = F.floor(F.unix_micros("at") / (span_hours * 3_600_000_000)).alias("span")
    known = (
        prices.where(F.col(product).isNotNull() & F.col(price_at).isNotNull())
        .where(F.col(price).isNotNull() & ~F.isnan(price))
        .groupBy(F.col(product).alias("product"), F.col(price_at).alias("at"))
        .agg(F.max(price).alias("price"))
    )
    found = F.struct("at", "price").alias("found")
    placed = F.col(product).isNotNull() & F.col(at).isNotNull()
    asked = orders.where(placed).select(F.col(product).alias("product"), F.col(at).alias("at"), F.struct("*").alias("order"))
    events = known.select("product", "at", span, found).unionByName(
        asked.select("product", "at", span, "order"), allowMissingColumns=True
    )

    earlier = Window.partitionBy("product").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = events.groupBy("product", "span").agg(F.max("found").alias("found"))
    before = before.select("product", "span", F.max("found").over(earlier).alias("before"))

    # at one time, prices come before orders
    order = Window.partitionBy("product", "span").orderBy("at", F.col("found").isNull())
    within = F.max("found").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    answered = events.withColumn("found", within).where("order is not null").join(before, ["product", "span"])
    last = F.coalesce("found", "before")

    def answers(price: Column, time: Column) -> list[Column]:
        return [price.alias("last_price"), time.alias("last_price_at")]

    kinds = {f.name: f.dataType for f in prices.schema.fields}
    return answered.select("order.*", *answers(last["price"], last["at"])).unionByName(
        orders.where(~placed).select(
            "*", *answers(F.lit(None).cast(kinds[price]), F.lit(None).cast(kinds[price_at]))
        )
    )
