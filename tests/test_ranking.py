"""Ranks of whole groups equal those of one sort per group."""

import random
from decimal import Decimal

from basketflow.operators.ranking import rank_all_per_group


def test_ranks_over_ranges_match_a_sort(spark):
    rng = random.Random(5)
    amounts = [Decimal(rng.randrange(-(10**e), 10**e + 1)) / 100 for e in range(1, 12) for _ in range(60)]
    amounts += [Decimal(0), Decimal("0.01"), Decimal("-0.01"), Decimal("9.99"), Decimal("10.00"), Decimal("99999999999999999999999999.99")]
    rows = [(rng.choice(["a", "a", "a", "b", None]), amount, i) for i, amount in enumerate(amounts + amounts[:200])]
    ranked = rank_all_per_group(spark.createDataFrame(rows, "kind string, amount decimal(28,2), id long"), "kind", "amount", "id")
    expected = {}
    for kind in ("a", "b", None):
        ordered = sorted((r for r in rows if r[0] == kind), key=lambda r: (-r[1], r[2]))
        expected |= {r[2]: place for place, r in enumerate(ordered, 1)}
    assert {r["id"]: r["rank"] for r in ranked.collect()} == expected
