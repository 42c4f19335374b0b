"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

from tillsync.llm.jaccard import similar_documents


def test_near_copies_around_the_threshold(spark):
    # Made-up copies of one text with up to six changed words; some are cut short.
    pick = random.Random(4)
    base = [f"w{pick.randrange(400)}" for _ in range(150)]
    rows = []
    for doc_id in range(200):
        words = list(base)
        for _ in range(pick.choice([0, 1, 1, 2, 2, 3, 3, 4, 5, 6])):
            words[pick.randrange(150)] = f"x{pick.randrange(300)}"
        rows.append((doc_id, " ".join(words[:pick.randrange(60, 150)] if doc_id % 7 == 0 else words)))

    sets = []
    for _, text in rows:
        words = text.split()
        sets.append({tuple(words[i:i + 4]) for i in range(len(words) - 3)})
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = similar_documents(docs, words=4, percent=85).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, found)) == [(i, len(sets[i]), group[i]) for i in range(len(rows))]
