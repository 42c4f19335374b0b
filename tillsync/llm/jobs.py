"""The text operations over a folder of tables, with the settings of production.

Each job takes the session and a folder with ``documents.parquet``,
``benchmark.parquet`` and ``labels.parquet``, and returns one row per
document or piece, with digests in place of long texts.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.llm.decontamination import contaminated
from tillsync.llm.interactions import filter_interactions, with_copies
from tillsync.llm.jaccard import similar_documents
from tillsync.llm.licenses import license_notices
from tillsync.llm.lines import LineIndex, without_repeated_lines
from tillsync.llm.packing import packed
from tillsync.llm.passages import repeated_passages
from tillsync.llm.quality import judged
from tillsync.llm.sharding import sharded
from tillsync.llm.staging import let, staged


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The word tokenizer of the folder, or of the one in ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token sequences of 2,048 ids: where each document's pieces go."""
    return packed(table(spark, tables, "documents"), tokenizer_json(), length=2048, end_id=0)


def line_index(spark: SparkSession, docs: DataFrame, min_docs: int = 10, batches: int = 4) -> LineIndex:
    """Index the lines of a stored table, whose files arrive in ``batches`` groups."""
    files, index = sorted(docs.inputFiles()), LineIndex(spark, min_docs=min_docs, min_chars=1)
    for at in range(min(batches, len(files))):
        index.add(spark.read.schema(docs.schema).parquet(*files[at::batches]))
    return index


def remove_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    clean = without_repeated_lines(docs, line_index(spark, docs))
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """24 shards of nearly equal bytes along language, source and length."""
    shards = sharded(table(spark, tables, "documents"), ["lang", "source", "n_chars"], shards=24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of each document and the verdict of the quality rules, with cutoffs by language."""
    verdicts = judged(table(spark, tables, "documents"), table(spark, tables, "labels"), stratum="lang")
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept")


def find_benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's words inside passages of benchmark items."""
    found = contaminated(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    listed = F.array_join("items", ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(listed.cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def group_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    found = similar_documents(table(spark, tables, "documents"), words=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def find_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that other documents have too."""
    return repeated_passages(table(spark, tables, "documents"), words=50, percent=80)


def audit_filters(spark: SparkSession, tables: str) -> DataFrame:
    """What five plain filters remove from each source, in every order.

    A: under 50 words.  B: under 65 different ones in 100.  C: over 5 capitals
    in 100 characters.  D: any of ``#$%&*|``.  E: a copy of another document.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+", -1), lambda w: w != "")
    counts = let(words, lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    checked = staged(table(spark, tables, "documents").select(
        "doc_id", "source", F.md5(text.cast("binary")).alias("text_hash"), counts.alias("words"),
        (100 * capitals > 5 * F.char_length(text)).alias("shouts"), text.rlike(r"[#$%&*|]").alias("has_symbols")), "checked")
    labels = table(spark, tables, "labels").groupBy("doc_id").agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    filters = {"A": F.col("words.n") < 50, "B": 100 * F.col("words.distinct") < 65 * F.col("words.n"),
               "C": F.col("shouts"), "D": F.col("has_symbols"), "E": F.col("is_copy")}
    return filter_interactions(with_copies(checked).join(labels, "doc_id", "left"), filters, F.col("source"),
                               {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1})


# The notices whose exact places are counted.
COUNTED_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def scan_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that documents name: the exact places of three notices, and all labels."""
    found = license_notices(table(spark, tables, "documents"))
    exact = F.filter("matches", lambda m: (m["errors"] == 0) & m["notice"].isin(*COUNTED_NOTICES))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    likeness = F.transform("matches", lambda m: 1 - m["errors"] / F.char_length(m["notice"]))
    return found.withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"),
        F.array_min("exact.first_word").alias("first_word"), F.array_max("exact.first_word").alias("last_word"),
        labels("exact").alias("base_labels"), labels("matches").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"))
