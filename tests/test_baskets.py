"""Pairs of items on common bills, with bills of more items than one block holds."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tillsync.operators import baskets


@pytest.mark.parametrize("most", [3, 100])
def test_pairs_do_not_depend_on_blocks(spark, most):
    pick, rows = random.Random(1), []
    for bill in range(30):
        for _ in range(pick.choice([1, 2, 5, 40])):
            rows.append(("2024-01-01", f"B{bill % 20}", bill % 3, f"é{pick.randrange(25)}"))
    bills = {}
    for *bill, item in rows:
        bills.setdefault(tuple(bill), set()).add(item)
    together = Counter(pair for items in bills.values() for pair in combinations(sorted(items), 2))
    sold = Counter(item for items in bills.values() for item in items)
    blocks = baskets.item_blocks(spark.createDataFrame(rows, "billdate string, billno string, admsite_code long, icode string"), most=most)
    assert (blocks.agg({"blocks": "max"}).first()[0] > 1) == (most == 3)
    found = {(r["item_a"], r["item_b"]): tuple(r)[2:] for r in baskets.items_bought_together(blocks.cache()).collect()}
    assert found == {(a, b): (n, sold[a], sold[b], pytest.approx(n * len(bills) / (sold[a] * sold[b])))
                     for (a, b), n in together.items()}
