"""Passages that documents share with benchmark items, found by winnowing.

Of every ten consecutive words, documents and items both keep the smallest
hash of five consecutive ones.  A shared passage of ten words or more thus
leaves a common fingerprint, and only windows with one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsync.llm.staging import let, own_columns, staged

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: Column) -> Column:
    """ASCII letters and digits, and all characters beyond ASCII, between other characters."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SEPARATORS, -1), lambda w: w != "")


def windows(words: Column, size: int, gram: int) -> Column:
    """For each ``size`` consecutive words the smallest hash of ``gram`` consecutive ones in them."""
    grams = F.transform(F.sequence(F.lit(0), F.size(words) - gram), lambda i: F.xxhash64(
        F.lit(size), *[F.get(words, i + j) for j in range(gram)]))
    least = grams if size == gram else let(grams, lambda g: F.transform(
        F.sequence(F.lit(1), F.size(g) - (size - gram)), lambda i: F.array_min(F.slice(g, i, size - gram + 1))))
    return F.when(F.size(words) >= size, least).otherwise(F.array().cast("array<bigint>"))


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """How much of each document lies in passages of benchmark items.

    Items are cut into windows of ``window`` consecutive words; a shorter
    item is one window.  A document's word is hit if it lies in any
    occurrence of a window.  Words are compared without ASCII case.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``items``, the sorted texts
    of the distinct ids of items with occurring windows, and ``text_hash``
    (Spark's ``xxhash64`` of the text).  A null or empty text has
    no words.  Items without words match nothing, those with a null id count as hits
    but are not listed.  Each of several equal rows gets the same result.
    """
    words_of = split_words(F.translate("text", UPPER, LOWER))
    # Marks ignore the case of all letters, which only adds candidates and is much faster.
    folded = split_words(F.lower(F.replace("text", F.lit("\u03a3"), F.lit("\u03c3"))))
    items = own_columns(benchmark, ["item_id", "text"]).select(
        F.col("item_id").cast("string").alias("item_id"), words_of.alias("words"), folded.alias("folded")
    ).filter(F.size("words") > 0)
    short = [r[0] for r in items.filter(F.size("words") < window).select(F.size("words")).distinct().collect()]
    sizes = {n: n for n in sorted(short)} | {window: gram}

    def marked(words: Column, alike: Column, wanted: Column | None = None) -> Column:
        """``mark``, ``start``, ``size`` and ``said`` of all windows, or of those with a wanted mark."""
        def of_size(size: int, part: int) -> Column:
            every = F.transform(windows(alike, size, part), lambda m, i: F.struct(m.alias("mark"), i.alias("start")))
            some = every if wanted is None else F.filter(every, lambda w: F.array_contains(wanted, w["mark"]))
            return F.transform(some, lambda w: F.struct(
                w["mark"], w["start"], F.lit(size).alias("size"),
                F.array_join(F.slice(words, w["start"] + 1, size), " ").alias("said")))

        return F.concat(*[of_size(size, part) for size, part in sizes.items()])

    # An item shorter than a window is looked for as a whole, others by full windows only.
    own_size = F.least(F.size("words"), F.lit(window))
    asked = staged(items.select("item_id", F.explode(F.filter(marked(F.col("words"), F.col("folded")), lambda w: w["size"] == own_size))
                                .alias("w")).select("item_id", "w.mark", "w.said").distinct(), "benchmark")

    marks = staged(asked.select("mark").distinct(), "benchmark")

    prints = let(folded, lambda words: F.array_distinct(F.concat(
        *[windows(words, size, part) for size, part in sizes.items()])))
    named = own_columns(docs, ["doc_id", "text"]).withColumn("hash", F.xxhash64("text"))
    shared = (named.select("doc_id", "hash", F.explode(prints).alias("mark")).join(marks, "mark")
              .groupBy(F.col("doc_id").alias("__doc"), F.col("hash").alias("__hash"))
              .agg(F.collect_set("mark").alias("__marks")))

    same = lambda df: df["doc_id"].eqNullSafe(F.col("__doc")) & (df["hash"] == F.col("__hash"))
    near = let(F.struct(words_of.alias("words"), folded.alias("folded")),
               lambda x: marked(x["words"], x["folded"], F.col("__marks")))
    counted = staged(named.join(shared, same(named), "left").select(
        "doc_id", "hash", F.size(split_words(F.col("text"))).cast("long").alias("n_words"),
        F.when(F.col("__marks").isNotNull(), near).alias("near")), "decontamination")

    place = F.struct("w.start", "w.size")
    hits = (counted.select("doc_id", "hash", F.explode("near").alias("w")).withColumn("said", F.col("w.said"))
            .join(asked.select("said", "item_id").distinct(), "said")
            .groupBy(F.col("doc_id").alias("__doc"), F.col("hash").alias("__hash"))
            .agg(F.sort_array(F.collect_set(place)).alias("__places"), F.sort_array(F.collect_set("item_id")).alias("__items")))
    covered = F.aggregate("__places", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda seen, w: F.struct(
        (seen["n"] + F.greatest(F.lit(0), w["start"] + w["size"] - F.greatest(w["start"], seen["end"]))).alias("n"),
        F.greatest(seen["end"], w["start"] + w["size"]).alias("end")), lambda seen: seen["n"])
    return counted.join(hits, same(counted), "left").select(
        "doc_id", "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("__items", F.array().cast("array<string>")).alias("items"), F.col("hash").alias("text_hash"))
