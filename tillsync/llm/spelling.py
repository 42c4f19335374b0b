"""Spelling variants: words one edit apart, found among the sorted rotations of all words.

A permuterm index holds every rotation of each word behind a terminator.  If
one letter is taken out of a word and what follows it is put first, the rest is
one string, whichever letter it was.  Words with another letter there begin
with the same string, and a word without that letter is that string.  So all
words one edit apart stand next to each other in the sorted rotations.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsync.llm.staging import staged

# Latin-1 bytes of letters, A-Z in lower case; anything else, characters beyond Latin-1 too, is a blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
END = "$"
# What a rotation's prefix leaves out: nothing, a letter, or one that its neighbour before repeats.
WHOLE, SKIPPED, REPEATED = 0, 1, 2


def letters(text: str) -> bytes:
    """``text`` in Latin-1, one byte per code point, with blanks for all that is no letter."""
    return text.encode("latin-1", "replace").translate(LETTERS)


def vocabulary(docs: DataFrame, min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """``word``, ``n``: how often each word stands in all texts, if at least ``min_count`` times.

    Words are the longest runs of ``A-Z``, ``a-z`` and ``U+00C0`` to
    ``U+00FF``; only ``A-Z`` are lower-cased.  Null and empty texts have none,
    repeated rows count each time, and other columns are ignored.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column(0).to_pylist():
                found.update(letters(text or "").split())
            long = {w.decode("latin-1"): n for w, n in found.items() if len(w) >= min_chars}
            yield pa.RecordBatch.from_arrays([pa.array(long.keys(), pa.string()), pa.array(long.values(), pa.int64())],
                                             names=["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def rotations(words: DataFrame) -> DataFrame:
    """Every rotation of each word and its terminator, whole and without its last letter."""
    marked, size = F.concat("word", F.lit(END)), F.char_length("word")

    def turned(i):
        whole = F.concat(F.substring(marked, i + 1, size + 1), F.substring(marked, F.lit(1), i))
        repeated = F.substring("word", i, F.lit(1)) == F.substring("word", i - 1, F.lit(1))
        cut = F.struct(F.substring(whole, F.lit(1), size).alias("prefix"),
                       F.when((i > 1) & repeated, REPEATED).otherwise(SKIPPED).alias("left_out"))
        whole = F.struct(whole.alias("prefix"), F.lit(WHOLE).alias("left_out"))
        return F.when(i > 0, F.array(whole, cut)).otherwise(F.array(whole))

    turns = F.flatten(F.transform(F.sequence(F.lit(0), size), turned))
    return words.select("word", "n", F.explode(turns).alias("r")).select("word", "n", "r.*")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``near``: how many words are one edit away, and the most frequent of them.

    An edit inserts, deletes or replaces one code point.  ``near`` has ``n``
    and ``word``; of equally frequent words it is the first in code-point order.
    Words without such neighbours are absent.  Rotations that begin alike are
    at most as many as the alphabet has letters, so no group is large.
    """
    member = F.struct((-F.col("n")).alias("minus_n"), "word", "left_out")
    rows = rotations(words).withColumn("group", F.collect_list(member).over(Window.partitionBy("prefix")))
    # A letter taken out of a run of equal ones gives the same word each time; the first of them counts.
    others = F.filter("group", lambda x: (x["word"] != F.col("word"))
                      & (F.abs(x["left_out"] - F.col("left_out")) < REPEATED))
    found = rows.filter(F.size("group") > 1).select("word", others.alias("others")).filter(F.size("others") > 0)
    best = F.min(F.array_min("others"))
    return (found.groupBy("word").agg(F.sum(F.size("others")).alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.struct((-F.col("best.minus_n")).alias("n"), "best.word").alias("near")))


def last_forms(links: DataFrame, longest: int) -> DataFrame:
    """``word``, ``root``: where following ``form`` from word to word ends, after ``longest`` links at most."""
    ends = staged(links.select("word", F.col("form").alias("root")), "word-forms")
    for _ in range(math.ceil(math.log2(max(longest, 1)))):  # each round doubles the links followed
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ends = staged(ends.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-forms")
    return ends


def variant_groups(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Words (``word``, ``n``: each once) with the usual form of those that look misspelt.

    ``form`` is the most frequent word one edit away, if it is at least
    ``ratio`` times as frequent, and ``form_n`` its count; else both are null.
    ``root`` is where the forms lead in the end, or the word itself.
    ``n_near`` counts all words one edit away.  A null word is dropped; no
    words give no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants, so ratio is 2 or more")
    words = staged(words.filter("word is not null").select("word", "n"), "words")
    usual = F.col("near.n") >= ratio * F.col("n")
    named = staged(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near.word")).alias("form"), F.when(usual, F.col("near.n")).alias("form_n")), "variants")
    least, most = words.agg(F.min("n"), F.max("n")).first()
    # Each form is `ratio` times as frequent as the word before it.
    roots = last_forms(named.filter("form is not null"), math.ceil(math.log((most or 1) / (least or 1), ratio)) + 1)
    return named.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
