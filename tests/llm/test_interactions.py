"""The filter audit against applying every order of filters one document at a time."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from tillsync.llm.interactions import filter_interactions, with_copies


def test_every_order_as_if_applied(spark):
    pick = random.Random(2)
    rows = [(i, pick.choice(["web", "web", "news", None]), pick.choice(["", "X", "Y", "XY", "XYZ", "Z"]), pick.choice([0, 1, None]), "clash")
            for i in range(300)]
    rows += [rows[5], (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, fails string, quality int, part string")
    filters = {f: F.col("fails").contains(f) for f in "XYZ"}
    expected, sums = {}, Counter()
    for part in ("web", "news", ""):
        mine = [(r[2] or "", r[3] == 1) for r in rows if (r[1] or "") == part]
        for order in permutations("XYZ"):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[0]], [d for d in left if f not in d[0]]
                sums[part, f] += len(gone)
                failing = [d[0] for d in mine if f in d[0]]
                expected[part, "".join(order), step] = (len(left), len(gone), len(failing) - len(gone), failing.count(f),
                                                        sum(good for _, good in gone))
    found = filter_interactions(docs, filters, F.col("source"), {"good": F.col("quality") == 1}).collect()
    assert {tuple(r[:3]): tuple(r[3:8]) for r in found} == expected and len(found) == len(expected)
    assert all(r["shapley"] == sums[r["part"], r["filter_order"][r["step"] - 1]] for r in found)
    assert not filter_interactions(docs.limit(0), filters, F.col("source"), {}).count()


def test_copies_have_a_smaller_id_before_them(spark):
    rows = [(5, "a"), (3, "a"), (9, "a"), (4, "b"), (4, "b"), (6, None), (7, None), (None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text_hash string").fillna("", ["text_hash"])
    assert sorted(r["doc_id"] for r in with_copies(docs).filter("is_copy").collect()) == [5, 7, 9]
