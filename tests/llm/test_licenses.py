"""Licence notices: exact places against a plain search, and misspelt ones."""

from __future__ import annotations

import random
import re

from tillsync.llm.licenses import NOTICES, license_notices


def test_exact_places_equal_a_plain_search(spark):
    pick, rows = random.Random(6), []
    parts = [n.words for n in NOTICES] + ["mit", "license", "under the", "é", "by nc", "x1"]
    for i in range(120):
        words = " ".join(pick.choices(parts, k=pick.randrange(1, 30))).split()
        rows.append((i, "".join(pick.choice([w, w.upper()]) + pick.choice([" ", "\n", " - ", ", ", "/"]) for w in words)))
    rows += [(None, None), (500, ""), (3, rows[3][1]), (501, "word " * 200_000 + "CC-BY-NC")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int")
    by_id = lambda r: -1 if r[0] is None else r[0]
    found = sorted(license_notices(docs).collect(), key=by_id)
    assert len(found) == len(rows)
    for row, (_, text) in zip(found, sorted(rows, key=by_id)):
        words = re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        places = {(n.words, i) for n in NOTICES for i in range(len(words)) if words[i:i + len(n.words.split())] == n.words.split()}
        assert row["n_words"] == len(words)
        assert {(m["notice"], m["first_word"]) for m in row["matches"] if not m["errors"]} == places


def test_misspelt_notices(spark):
    texts = {
        "Released under the MIT licence today": [("mit", 1, 4, 1)],
        "Apache Licence, Version 2.0": [("apache-2", 0, 4, 1)],
        "under the MPL license": [],  # two letters from another licence's notice
        "Apache License, Version 1.1": [],
        "sunder the mitlicense": [],
        "Redistribution and use in source or binary forms, with or without modifications, is permitted": [("bsd", 0, 14, 7)],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [(m["label"], m["first_word"], m["n_words"], m["errors"]) for m in r["matches"]]
             for r in license_notices(docs).collect()}
    assert found == dict(enumerate(texts.values()))
