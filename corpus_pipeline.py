"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the one before has kept, and
the folder of tables, and returns documents again; the last returns the places
of their tokens in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.llm.decontamination import contaminated
from tillsync.llm.jaccard import similar_documents
from tillsync.llm.jobs import line_index, table, tokenizer_json
from tillsync.llm.lines import without_repeated_lines
from tillsync.llm.packing import packed
from tillsync.llm.quality import judged
from tillsync.llm.staging import staged, with_marks

DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def with_hash(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT, F.xxhash64("text").alias("text_hash"))


def same_document(docs: DataFrame, found: DataFrame):
    return docs["doc_id"].eqNullSafe(found["doc_id"]) & (docs["text_hash"] == found["text_hash"])


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judged(docs, table(spark, tables, "labels"), "lang", keep=DOCUMENT).filter("kept").select(DOCUMENT)


def line_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that ten or more documents share, and documents of which nothing is left."""
    clean = without_repeated_lines(docs.select(DOCUMENT), line_index(spark, docs))
    return (clean.filter(F.col("text").rlike(r"\S")).withColumn("n_chars", F.char_length("text").cast("long"))
            .select(DOCUMENT))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    key = ["doc_id", "text_hash"]
    found = staged(similar_documents(docs, words=5, percent=80).groupBy(key).agg(
        F.max("is_first").alias("is_first"), F.count(F.lit(1)).alias("copies")), "similar-documents")
    named = with_marks(with_hash(docs), found.filter("not is_first or copies > 1"), key)
    # Most documents are like no other and stay where they are.
    unsure, first = named.filter("is_marked"), found.filter("is_first")
    kept = unsure.join(first, same_document(unsure, first), "left_semi").dropDuplicates(key)
    return named.filter("not is_marked").select(DOCUMENT).unionByName(kept.select(DOCUMENT))


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents with a passage of a benchmark item."""
    found = contaminated(docs, table(spark, tables, "benchmark"))
    hit = staged(found.filter("n_hit > 0").select("doc_id", "text_hash"), "contaminated")
    named = with_hash(docs)
    return named.join(hit, same_document(named, hit), "left_anti").select(DOCUMENT)


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return packed(docs, tokenizer_json(), length=2048, end_id=0)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next one reads it."""
    docs = table(spark, tables, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables), "corpus")
    return STAGES[-1][1](spark, docs, tables)
