"""Product recommendations from who buys what.

A product is recommended for its number of buyers, raised by every product the customer already has
whose buyers also buy this one more often than chance. How far such pairs are trusted is measured on
the data: where products are bought independently of each other, every customer gets the best sellers
they don't have yet; where groups of customers buy their own products, those come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.skew import salted_lookup_join

#: Scores are whole millionths, so that they don't depend on the order of a sum.
_UNIT = 1_000_000
#: Products with equally many buyers are numbered in so many parts.
_PARTS = 1024
#: Best sellers are dealt to customers so many at once.
_SHELF = 32
#: Candidates that one task takes apart, at most about.
_CANDIDATES = 500_000


def owned_products(purchases: DataFrame) -> DataFrame:
    """One row per customer and product they bought; rows without either id are left out."""
    return purchases.select("customer_id", "product_id").dropna().distinct()


def shared_buyers(owned: DataFrame, most_products: int = 500) -> DataFrame:
    """(product_id, other_id, shared, buyers, other_buyers), one row per pair of products in each order.

    Only customers with 2 to ``most_products`` different products count: who buys nearly everything, such
    as a reseller, doesn't tell which products belong together. It also bounds the pairs of a customer.
    """
    per_customer = owned.groupBy("customer_id").agg(F.count(F.lit(1)).alias("products"))
    telling = per_customer.where(F.col("products").between(2, most_products)).select("customer_id")
    known = owned.join(telling, "customer_id", "left_semi")
    buyers = known.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    return (
        known.join(known.withColumnRenamed("product_id", "other_id"), "customer_id")
        .where(F.col("product_id") != F.col("other_id"))
        .groupBy("product_id", "other_id")
        .agg(F.count(F.lit(1)).alias("shared"))
        .join(buyers, "product_id")
        .join(buyers.toDF("other_id", "other_buyers"), "other_id")
    )


def related_products(pairs: DataFrame, neighbours: int = 100) -> DataFrame:
    """(product_id, other_id, gain): up to ``neighbours`` products that buyers of a product also buy.

    Input: the rows of ``shared_buyers``, saved, since they are read three times.

    If purchases were independent, a pair would share a number of buyers in proportion to the buyers of
    both. The ratio of the real to that number varies between pairs, more than counting alone explains if
    products belong together. That excess variance (less two standard errors) is the weight of the
    counts: ``gain`` is the logarithm of the ratio, drawn towards 1 by 1 / variance pairs of either kind.
    """
    number = F.col("buyers").cast("double")
    products = pairs.select("product_id", "buyers").distinct().agg(
        *(F.coalesce(F.sum(number**power), F.lit(0.0)).alias(f"sum_{power}") for power in (1, 2, 4))
    ).first()
    chance = products.sum_1**2 - products.sum_2
    total = pairs.agg(F.coalesce(F.sum("shared"), F.lit(0))).scalar()
    rate = total / F.lit(chance or 1.0)
    expected = rate * number * F.col("other_buyers")
    squares = rate * rate * (products.sum_2**2 - products.sum_4)
    surplus = F.sum(F.col("shared") * (F.col("shared") - 2 * expected)) + F.first(squares) - F.sum("shared")
    noise = 2 * F.sqrt(2 * F.first(squares) + F.sum("shared"))
    variance = pairs.agg(F.round(F.try_divide(surplus - noise, F.first(squares)), 6).alias("variance"))
    prior = 1 / variance.where("variance > 0").select("variance").scalar()
    gain = F.round(F.log((F.col("shared") + prior) / (expected + prior)) * _UNIT).cast("long")
    best = Window.partitionBy("product_id").orderBy(F.desc("gain"), "other_id")
    return (
        pairs.select("product_id", "other_id", gain.alias("gain"))
        .where(F.col("gain") > 0)
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= neighbours)
        .drop("place")
    )


def best_sellers(owned: DataFrame) -> DataFrame:
    """(product_id, popularity, place): all products, numbered from 1 by their number of buyers.

    Products are numbered within small parts, and only the sizes of the parts are summed in order.
    """
    part = F.pmod(F.xxhash64("product_id"), F.lit(_PARTS)).alias("part")
    products = owned.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).select("*", part)
    earlier = Window.orderBy(F.desc("buyers"), "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        products.groupBy("buyers", "part")
        .agg(F.count(F.lit(1)).alias("size"))
        .select("buyers", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    )
    within = F.row_number().over(Window.partitionBy("buyers", "part").orderBy("product_id"))
    return (
        products.withColumn("within", within)
        .join(parts, ["buyers", "part"])
        .select(
            "product_id",
            F.round(F.log("buyers") * _UNIT).cast("long").alias("popularity"),
            (F.col("before") + F.col("within")).alias("place"),
        )
    )


def candidates_by_product(related: DataFrame, sellers: DataFrame) -> DataFrame:
    """(product_id, places, gains, popularities): each product, then what is related to it, in short lists.

    The product itself has no gain, which tells that its buyers have it already.
    """
    described = related.join(sellers.withColumnRenamed("product_id", "other_id"), "other_id")
    near = described.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "gain", F.col("popularity").alias("likes")))).alias("near")
    )
    own = F.array(F.struct("place", F.lit(None).cast("long").alias("gain"), F.col("popularity").alias("likes")))
    listed = F.concat(own, F.coalesce("near", F.array()))
    return sellers.join(near, "product_id", "left").withColumn("near", listed).select("product_id", *_lists("near"))


def _lists(near: str) -> list[Column]:
    """The fields of a list of candidates as lists of integers, which take little room in a shuffle."""
    fields = {"place": "places", "gain": "gains", "likes": "popularities"}
    return [F.col(f"{near}.{field}").cast("array<int>").alias(name) for field, name in fields.items()]


def ranked_places(owned: DataFrame, lists: DataFrame, sellers: DataFrame, products: int = 10) -> DataFrame:
    """(customer_id, rank, place): the best ``products`` for every customer that they don't have.

    Inputs: ``owned_products``, ``candidates_by_product`` and ``best_sellers``, all saved. A customer with fewer
    products left gets all of them. Candidates are what is related to the customer's products, and at least
    as many best sellers as can't all be owned; no other product could score higher than these.

    Candidates move to their customer as lists, and are taken apart only where all of the customer's are.
    """
    matching = salted_lookup_join(owned, lists, "product_id").drop("product_id")
    shelf = F.floor((F.col("place") - 1) / _SHELF)
    seller = F.struct("place", F.lit(0).alias("gain"), F.col("popularity").alias("likes"))
    shelves = sellers.groupBy(shelf.alias("shelf")).agg(F.sort_array(F.collect_list(seller)).alias("near"))
    last = F.floor((F.count(F.lit(1)) + products - 1) / _SHELF)
    wanted = owned.groupBy("customer_id").agg(F.sequence(F.lit(0).cast("long"), last).alias("shelves"))
    popular = salted_lookup_join(
        wanted.select("customer_id", F.explode("shelves").alias("shelf")), shelves.select("shelf", *_lists("near")), "shelf"
    ).drop("shelf")
    longest = lists.agg(F.max(F.size("places"))).first()[0] or 1
    tasks = owned.count() * longest // _CANDIDATES + 1
    entries = F.arrays_zip("places", "gains", "popularities")
    score = F.sum("gains") + F.max("popularities")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "place")
    return (
        matching.unionByName(popular)
        .repartition(tasks, "customer_id")
        .select("customer_id", F.inline(entries))
        .groupBy("customer_id", F.col("places").alias("place"))
        .agg(score.alias("score"), F.count_if(F.col("gains").isNull()).alias("bought"))
        .where("bought = 0")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= products)
        .select("customer_id", "rank", "place")
    )


def recommend(ranked: DataFrame, sellers: DataFrame) -> DataFrame:
    """(customer_id, rank, product_id) from ``ranked_places`` and ``best_sellers``, both saved."""
    names = sellers.select(F.col("place").cast("int").alias("place"), "product_id")
    return salted_lookup_join(ranked, names, "place").select("customer_id", "rank", "product_id")
