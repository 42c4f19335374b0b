"""The credential scan, by its accuracy on findings it did not learn from."""

from __future__ import annotations

import random
import string

from pyspark.sql import functions as F

from tillsync.llm.secrets import candidates, judged_findings, trained

ALPHABET = string.ascii_letters + string.digits


def made_up_text(rng: random.Random, secret: bool) -> str:
    """Made-up text around a random key, or around a digest or a name with numbers."""
    if secret:
        found = "7" + "".join(rng.choices(ALPHABET, k=rng.randint(24, 40)))
        return f"please set {rng.choice(['token', 'password', 'key'])} = {found} before the start"
    if rng.random() < 0.5:
        return f"see {rng.choice(['commit', 'checksum', 'digest'])} {'4' + ''.join(rng.choices('0123456789abcdef', k=39))} for more"
    return f"reads the {rng.choice(['file', 'table'])} sample_user_data_{rng.randint(1000, 9999)}_{rng.choice(['index', 'test'])} again"


def test_held_out_findings(spark):
    rng = random.Random(11)
    rows = [(i, made_up_text(rng, i % 2 == 0), "web") for i in range(600)] + [(None, None, None), (600, "", "web")]
    found = candidates(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    assert found.count() == 600
    held_out = F.col("doc_id") % 3 == 0
    model = trained(found.filter(~held_out).withColumn("label", (F.col("doc_id") % 2 == 0).cast("double")))
    judged = judged_findings(found.filter(held_out), model).collect()
    right = sum(r["is_secret"] == (r["doc_id"] % 2 == 0) for r in judged)
    assert len(judged) == 200 and right >= 190


def test_every_key_of_a_word_is_found(spark):
    # Made-up keys, none of them real.
    one, two, three = "a1" * 12, "Zx9" * 8, "q7W" * 7 + "=="
    texts = [f"https://example.com/services/notifications/webhook?key={one}&x=1",
             f'{{"user":"bob","password":"{one}","secret":"{two}"}}',
             f"Server=db;AccountName=bob;AccountKey={three};Token={two}", f'token = "{one}"', f"see {one}"]
    found = candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path="doc_id").collect()
    assert sorted((r["doc_id"], r["found"], r["before"]) for r in found) == sorted([
        (0, one, "key"), (1, one, "password"), (1, two, "secret"), (2, three, "accountkey"), (2, two, "token"),
        (3, one, ""), (4, one, "see")])


def test_findings_without_labels_have_no_verdict(spark):
    docs = spark.createDataFrame([(1, "token = a1b2c3d4e5f6a7b8c9d0", "web"), (2, "no keys", None)], "doc_id long, text string, source string")
    for rows, expected in ((docs, [None]), (docs.limit(0), [])):
        found = candidates(rows)
        model = trained(found.withColumn("label", F.lit(1.0)))
        assert model is None and [r["is_secret"] for r in judged_findings(found, model).collect()] == expected
