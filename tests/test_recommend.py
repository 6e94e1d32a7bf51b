"""Recommendations against held-out purchases, groups of customers, and small tables."""

from __future__ import annotations

import random

from shopstream.operators import recommend
from shopstream.session import saved_copy

COLUMNS = "customer_id string, product_id string"


def group_purchases(groups: int) -> list[tuple[str, str]]:
    """Made up: 100 customers a group, who buy 5 to 10 of the group's own 20 products."""
    rng = random.Random(groups)
    return [
        (f"{g}:c{c}", f"{g}:p{p}")
        for g in range(groups)
        for c in range(100)
        for p in rng.sample(range(20), rng.randint(5, 10))
    ]


def test_candidates_move_to_customers_as_lists(spark):
    owned = saved_copy(recommend.owned_products(spark.createDataFrame(group_purchases(5), COLUMNS)), "owned")
    related = saved_copy(recommend.related_products(saved_copy(recommend.shared_buyers(owned), "pairs")), "related")
    sellers = saved_copy(recommend.best_sellers(owned), "sellers")
    lists = recommend.candidates_by_product(related, sellers).collect()
    assert len(lists) == sellers.count() and sum(len(r.places) - 1 for r in lists) == related.count() > 0
    # one row for each purchase, and one for each shelf of best sellers
    ranked = recommend.ranked_places(owned, spark.createDataFrame(lists), sellers)
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("RepartitionByExpression [customer_id")
