"""Spelling variants against a search of all single edits."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tillsync.llm.spelling import variant_groups, vocabulary


def single_edits(word: str, alphabet: set[str]) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in alphabet}
            | {a + c + b for a, b in cuts for c in alphabet}) - {word}


def test_variants_equal_all_single_edits(spark):
    # Made-up words with runs of equal letters, each written wrongly now and then.
    pick, texts = random.Random(3), []
    words = ["".join(pick.choices("aabéz", k=pick.randrange(5, 9))) for _ in range(60)]
    for _ in range(400):
        line = []
        for word in pick.choices(words, weights=[1 / (i + 1) for i in range(60)], k=40):
            if pick.random() < 0.1:
                word = pick.choice(sorted(single_edits(word, set("abé"))))
            line.append(pick.choice([word, word.replace("a", "A")]))
        texts.append(pick.choice([" ", ", ", "\n", "ł", "1"]).join(line))
    counts = Counter(w.replace("A", "a") for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    known = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: single_edits(w, set("abéz")) & known.keys() for w in known}
    best = {w: min(near[w], key=lambda x: (-known[x], x)) for w in known if near[w]}
    form = {w: b for w, b in best.items() if known[b] >= 2 * known[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, None, None), (7, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = variant_groups(vocabulary(docs), ratio=2).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert len(form) > 50 and any(root(w) != form[w] for w in form)
    assert sorted(found) == sorted((w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items())


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, " 12 ")], "doc_id long, text string")
    assert not variant_groups(vocabulary(docs)).count()
    with pytest.raises(ValueError):
        variant_groups(vocabulary(docs), ratio=1)
