"""Quality rules whose cutoffs provably reject few good documents.

Fixed rules reject texts that are very short or mostly repeat themselves.
The cutoffs of two further shares are learned from labelled documents, for
each stratum (such as a language) by itself.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsync.llm.staging import let, own_columns, staged

BLANKS = r"[\x20\x09-\x0D]+"
OUTER_BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "[#*$%&|<>]"
BINS = 1000  # steps of a share
# Share of its characters that are symbols; share of its words inside repeated phrases.
RULES = {"symbols": ("n_symbols", "word_chars"), "repeats": ("n_repeat_words", "n_words")}


def split_words(text: Column) -> Column:
    """Words between blanks; an empty array for a null or blank text."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(OUTER_BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, BLANKS, -1))


def shift(way: str, number: Column, bits: Column) -> Column:
    return F.call_function(f"shift{way}", number, bits)


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur more than once.

    If the windows' hashes are not all distinct, windows are sorted as numbers:
    the hash with the position in the low bits.  Equal neighbours are compared
    word by word, so hashes only order them.
    """
    bits = F.ceil(F.log2(F.size(words) + 1)).cast("int")

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def numbered(hashed: Column, low: Column) -> Column:
        return F.sort_array(F.transform(hashed, lambda x, i: shift("left", x, low) + i))

    def places(keys: Column, low: Column) -> Column:
        place = lambda key: key.bitwiseAND(shift("left", F.lit(1).cast("long"), low) - 1).cast("int")

        def same(a: Column, b: Column) -> Column:
            equal = reduce(Column.__and__, [F.get(words, place(a) + j) == F.get(words, place(b) + j) for j in range(3)])
            return F.when(shift("right", a, low) == shift("right", b, low), equal).otherwise(False)

        again = F.filter(keys, lambda key, i: F.when(i > 0, same(key, F.get(keys, i - 1))).otherwise(False)
                         | F.when(i + 1 < F.size(keys), same(key, F.get(keys, i + 1))).otherwise(False))
        return F.sort_array(F.transform(again, place))

    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    count = lambda found: F.aggregate(found, start, lambda seen, at: F.struct(
        (seen["n"] + at + 3 - F.greatest(at, seen["end"])).alias("n"), (at + 3).alias("end")), lambda seen: seen["n"])
    repeats = lambda hashed: let(bits, lambda low: let(numbered(hashed, low), lambda keys: count(places(keys, low))))
    return F.when(F.size(words) < 3, 0).otherwise(
        let(hashes, lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), 0).otherwise(repeats(x))))


def measured(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Counts over each whole text, beside the columns ``keep`` of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(OUTER_BLANKS)) != "")
    counted = own_columns(docs, list(dict.fromkeys([*keep, "text"]))).withColumn(
        "__counts", let(split_words(F.col("text")), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"))))
    return counted.select(
        *keep, "__counts.n_words", "__counts.word_chars", F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        "__counts.n_repeat_words").withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def log_factorial(n: Column) -> Column:
    """Exact to double precision: by table up to 20, by Stirling's series beyond."""
    x = n.cast("double")
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def at_most(k: Column, n: Column, rate: float) -> Column:
    """The binomial probability of ``k`` or fewer in ``n`` trials.

    Terms are summed from the largest down, until they no longer count: beyond
    forty standard deviations.
    """
    first = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k)
                  + k * math.log(rate) + (n - k) * math.log1p(-rate))
    last = F.greatest(F.lit(0), k - F.ceil(40 * F.sqrt(n))).cast("long")
    step = lambda s, i: F.struct((s["sum"] + s["term"]).alias("sum"), (
        s["term"] * i * ((1 - rate) / rate) / (n - i + 1)).alias("term"))
    start = F.struct(F.lit(0.0).alias("sum"), first.alias("term"))
    return F.aggregate(F.sequence(k.cast("long"), last, F.lit(-1).cast("long")), start, step, lambda s: s["sum"])


def binned(rule: str) -> Column:
    """The rule's share in steps; 0 for a document without words."""
    part, whole = RULES[rule]
    share = F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return F.coalesce(F.floor(share * BINS), F.lit(0)).cast("long")


def cutoffs(counts: DataFrame, labels: DataFrame, stratum: str, most_rejected: float = 0.05,
            error: float = 0.05) -> DataFrame:
    """For each stratum and rule the cutoff that finds most bad documents among the safe ones.

    A cutoff is safe if so few labelled good documents lie beyond it that, at
    a true false-rejection rate of ``most_rejected`` shared by the rules, the
    exact binomial probability of so few is below ``error`` shared by all
    strata and rules.  A lower cutoff is tested only after the higher ones
    have passed, which needs no further correction.  So with probability
    1 - ``error`` no stratum loses more than ``most_rejected`` of its good
    documents to these rules.  Strata with too few labels for a safe cutoff
    have none.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null unknown).
    Returns ``stratum``, ``rule`` and ``cutoff`` in steps of the share.
    """
    rate = most_rejected / len(RULES)
    known = labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality").distinct()
    shares = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), binned(n).alias("bin")) for n in RULES]))
    good, bad = F.col("quality").cast("long"), 1 - F.col("quality").cast("long")
    seen = staged(counts.filter(~F.col("base_failed")).join(known, "doc_id")
                  .select(F.col(stratum).cast("string").alias("stratum"), "quality", shares.alias("s"))
                  .groupBy("stratum", "s.rule", "s.bin").agg(F.sum(good).alias("good"), F.sum(bad).alias("bad")), "quality")

    tests = max(seen.select("stratum").distinct().count(), 1) * len(RULES)

    part = Window.partitionBy("stratum", "rule")
    beyond = part.orderBy(F.desc("bin"))
    safe = (seen.withColumns({"n": F.sum("good").over(part), "lost": F.sum("good").over(beyond),
                              "found": F.sum("bad").over(beyond), "below": F.lead("bin").over(beyond)})
            .filter((F.col("lost") < rate * F.col("n")) & (at_most(F.col("lost"), F.col("n"), rate) <= error / tests)))
    # No labelled document lies between a cutoff and the next lower share: the middle is as safe.
    middle = F.ceil((F.col("bin") + F.coalesce("below", "bin")) / 2 + F.lit(0.25))
    return (safe.filter("found > lost").groupBy("stratum", "rule")
            .agg(F.max_by(F.least("bin", middle), F.struct(F.col("found") - F.col("lost"), "bin")).alias("cutoff")))


def judged(docs: DataFrame, labels: DataFrame, stratum: str, keep: list[str] | None = None) -> DataFrame:
    """Counts of each document and whether it is ``kept`` by the fixed and the learned rules.

    Each row is judged by itself, repeated rows and null ids included.  A
    null text has no words and is rejected.  Learned cutoffs hold only in the
    stratum whose own labels show them to be safe; the others have the fixed rules.
    """
    keep = list(dict.fromkeys([*(keep or ["doc_id"]), "doc_id", stratum]))
    counts = staged(measured(docs, keep), "quality")
    found = staged(cutoffs(counts, labels, stratum).groupBy(F.col("stratum").alias("__stratum"))
                   .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("__cutoffs")), "cutoffs")
    own = counts.join(found, F.col(stratum).cast("string").eqNullSafe(F.col("__stratum")), "left")
    failed = reduce(Column.__or__, [F.coalesce(binned(n) >= F.col("__cutoffs")[n], F.lit(False)) for n in RULES])
    return own.withColumn("kept", ~F.col("base_failed") & ~failed).drop("__stratum", "__cutoffs")
