"""Products bought together and suggestions, on small made-up sales."""

import itertools
import random

from basketflow.plans import baskets

SALES = "user_id long, product_id long"


def test_a_buyer_of_many_products_is_split_into_pieces(spark):
    rng = random.Random(4)
    rows = [(1, p) for p in range(400)] + [(u, rng.randrange(400)) for u in range(2, 40) for _ in range(12)] + [(None, 3), (5, None)]
    sales = spark.createDataFrame(rows + rows[:50], SALES)
    owned = {}
    for user, product in rows:
        if user is not None and product is not None:
            owned.setdefault(user, set()).add(product)
    expected = {}
    for products in owned.values():
        for pair in itertools.combinations(sorted(products), 2):
            expected[pair] = expected.get(pair, 0) + 1
    found = baskets.shared_buyer_counts(baskets.purchases(sales), at_once=16)
    assert {(r.a, r.b): r.shared_buyers for r in found.collect()} == expected


def test_products_bought_together_without_sales(spark):
    assert baskets.products_bought_together(spark.createDataFrame([], SALES)).count() == 0


def grouped_sales(spark):
    """Two groups of buyers with products of their own, and a product that all buy; made up for the test."""
    rng = random.Random(9)
    kept, held_out = [], {}
    for user in range(120):
        # The larger group's products are the best-sellers.
        first = 100 if user % 3 else 200
        products = rng.sample(range(first, first + 20), 11)
        held_out[user] = products[0]
        kept += [(user, p) for p in products[1:]] + [(user, 1)]
    return spark.createDataFrame(kept, SALES), kept, held_out


def test_recommendations_beat_best_sellers_on_held_out_purchases(spark, monkeypatch):
    sales, kept, held_out = grouped_sales(spark)
    catalog = spark.createDataFrame([(p,) for p in [1, *range(100, 120), *range(200, 220)]], "product_id long")
    owned, times = {}, {}
    for user, product in kept:
        owned.setdefault(user, set()).add(product)
        times[product] = times.get(product, 0) + 1
    popular = sorted(times, key=lambda p: (-times[p], p))
    best_sellers = sum(held_out[u] in [p for p in popular if p not in owned[u]][:5] for u in owned)

    for at_a_time in (500_000, 11):
        monkeypatch.setattr(baskets, "CANDIDATES", at_a_time)
        rows = baskets.product_recommendations(sales, catalog).collect()
        given = {}
        for r in sorted(rows, key=lambda r: (r.user_id, r.rank)):
            given.setdefault(r.user_id, []).append(r.product_id)
        assert set(given) == set(owned)
        assert all(len(set(p)) == 5 and not set(p) & owned[u] for u, p in given.items())
        hits = sum(held_out[u] in p for u, p in given.items())
        assert hits > 1.2 * best_sellers


def test_every_buyer_gets_what_the_catalog_still_offers(spark):
    # User 3 bought only what the catalog doesn't hold; nobody bought product 9.
    sales = spark.createDataFrame([(1, 7), (1, 8), (2, 7), (3, 55)], SALES)
    catalog = spark.createDataFrame([(7,), (8,), (9,), (9,), (None,)], "product_id long")
    found = {}
    for r in baskets.product_recommendations(sales, catalog, rank=2).collect():
        found.setdefault(r.user_id, set()).add(r.product_id)
    assert found == {1: {9}, 2: {8, 9}, 3: {7, 8, 9}}
