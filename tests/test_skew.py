"""Salted lookup joins give the plain join's rows while spreading hot keys."""

from __future__ import annotations

import random

from shopstream.operators.skew import hot_keys, salted_facts, salted_lookup_join


def test_hot_keys_are_bounded_and_hold_their_share(spark):
    rows = [("hot",)] * 50 + [("warm",)] * 12 + [(f"k{i}",) for i in range(38)] + [(None,)] * 30
    facts = spark.createDataFrame(rows, "key string")
    # 130 rows: keys over 1/10 of them (13 rows) are hot; NULL is never a key.
    assert sorted(r.key for r in hot_keys(facts, "key", 10).collect()) == ["hot"]
    assert sorted(r.key for r in hot_keys(facts, "key", 20).collect()) == ["hot", "warm"]
    assert hot_keys(facts, "key", 1).count() == 0


def test_salted_join_equals_the_plain_join(spark):
    rng = random.Random(3)
    keys = ["CUST_007"] * 60 + [f"CUST_{i:03d}" for i in range(40)] + [None, "", "CUST_999"]
    facts = spark.createDataFrame(
        [(i, rng.choice(keys), rng.randrange(5)) for i in range(400)] + [(1, "CUST_007", 2)] * 3,
        "line_id long, customer_id string, quantity int",
    )
    dimension = spark.createDataFrame(
        [(f"CUST_{i:03d}", f"country {i % 4}") for i in range(40)] + [("", "blank")],
        "customer_id string, country string",
    )
    plain = sorted(map(tuple, facts.join(dimension, "customer_id").collect()), key=repr)
    for max_hot in (1, 5, 1000):
        hot = hot_keys(facts, "customer_id", max_hot)
        salted = salted_lookup_join(facts, dimension, "customer_id", hot)
        assert salted.columns == ["customer_id", "line_id", "quantity", "country"]
        assert sorted(map(tuple, salted.collect()), key=repr) == plain


def test_salts_follow_the_share_of_a_hot_key(spark):
    facts = spark.range(20_000).selectExpr("id", "if(id % 10 < 3, -1, id) AS key")
    hot = hot_keys(facts, "key", 100)
    assert [tuple(r) for r in hot.collect()] == [(-1, 30)]
    sizes = [r["count"] for r in salted_facts(facts, "key", hot).groupBy("key", "_salt").count().collect()]
    # A hundredth of the rows is 200; the hash spreads them nearly evenly.
    assert sum(sizes) == 20_000 and max(sizes) < 300
