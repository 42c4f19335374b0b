"""Groups of documents whose sets of word shingles are nearly equal.

An exact similarity join with adaptive prefixes (after Wang, Li and Feng,
2012).  Two sets that overlap enough share at least one of their rarest
shingles; with prefixes longer by m - 1 they share at least m.  Each document
takes the m that promises the least work for it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsync.llm.shingles import run_hashes, word_hashes
from tillsync.llm.staging import own_columns, staged, with_marks
from tillsync.operators.links import components

# Frequencies are estimated by counts of this many cells, in parts that tasks sum up.
CELL_BITS, PART_BITS = 21, 8
MOST_SHARED = 4
# Comparing two sets costs as much as this many looks at a candidate.
COMPARISON = 8


def shingle_set(text: bytes | None, words: int) -> np.ndarray:
    return np.unique(run_hashes(word_hashes(text), words))


def cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """In how many documents the shingles of each cell occur, over all documents.

    A task's counts are mostly small, so they are compressed well before they are shuffled.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            found = [cells(shingle_set(t, words)) for t in batch.column("text").to_pylist()]
            seen += np.bincount(np.concatenate(found), minlength=len(seen)) if found else 0
        parts = np.split(seen, 1 << PART_BITS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts))), pa.array(np.full(len(parts), TaskContext.get().partitionId() // 256)),
             pa.array([zlib.compress(p, 1) for p in parts], pa.binary())], names=["part", "tasks", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zlib.decompress(x), dtype=np.int64) for x in rows.column("counts").to_pylist())
        return pa.table({"part": rows.column("part")[:1], "tasks": rows.column("tasks")[:1],
                         "counts": pa.array([zlib.compress(total, 1)], pa.binary())})

    schema = "part long, tasks long, counts binary"
    summed = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, schema)
    for group in (["part", "tasks"], ["part"]):
        summed = summed.groupBy(*group).applyInArrow(add, schema)
    found = dict(summed.select("part", "counts").collect())
    empty = zlib.compress(bytes(8 << (CELL_BITS - PART_BITS)))
    total = np.frombuffer(b"".join(zlib.decompress(found.get(i, empty)) for i in range(1 << PART_BITS)), dtype=np.int64)
    return np.minimum(total, np.iinfo(np.int32).max).astype(np.int32)


def prefix(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int, int]:
    """The rarest shingles to look for, how many of them a partner must share, and how frequent they are."""
    frequency = counts[cells(shingles)].astype(np.int64)
    order = np.lexsort((shingles, frequency))
    others = np.cumsum(frequency[order] - 1)
    overlap = -(-percent * len(shingles) // 100)  # with any partner
    lengths = len(shingles) - overlap + np.arange(1, min(MOST_SHARED, overlap) + 1)
    candidates = others[lengths - 1]
    shared = int(np.argmin(lengths + candidates + COMPARISON * candidates // np.arange(1, len(lengths) + 1)))
    return shingles[order[:lengths[shared]]], shared + 1, int(candidates[shared])


def sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, digest and prefix of each document's set of shingles."""
    counts = docs.sparkSession.sparkContext.broadcast(frequencies(docs, words))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found = shingle_set(text, words)
                if len(found):
                    rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()),
                                 *prefix(found, counts.value, percent)))
                else:
                    rows.append((0, None, found, 0, 0))
            size, digest, rarest, shared, weight = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(size, pa.int32()),
                 pa.array(digest, pa.binary()), pa.array([r.view(np.int64) for r in rarest], pa.list_(pa.int64())),
                 pa.array(shared, pa.int32()), pa.array(weight, pa.int64())],
                names=["doc_id", "text_hash", "size", "digest", "prefix", "shared", "weight"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")).mapInArrow(
        read, f"doc_id {kind}, text_hash long, size int, digest binary, prefix array<long>, shared int, weight long")


def alike(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose whole sets are similar enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = members.toDF("a", "x"), members.toDF("b", "y")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by nearly equal sets of ``words``-word shingles.

    Two documents are linked if the Jaccard similarity of their sets is at
    least ``percent`` hundredths.  Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest id that links lead to, ``text_hash`` (Spark's
    ``xxhash64`` of the text) and ``is_first``: true for the one document that can stand for
    its group, and for rows that repeat it.

    A text with fewer words is one shingle; one without words, or null, is
    linked with nothing.  Repeated rows and null ids are documents of their own,
    though a null is never the smallest id unless there is no other.

    Documents with equal sets are one node.  Each shingle has a central node.
    Nodes are first compared with the one central node they share most with,
    then with those of their other shingles that are in different groups still,
    so that most of a large group is joined by a number of comparisons that
    grows with its size only.  The candidates that are then left in different
    groups are all compared.
    """
    docs = own_columns(docs, ["doc_id", "text"])
    found = staged(sets(docs, words, percent), "shingles")
    one = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    nodes = staged(found.filter("size > 0").groupBy("digest").agg(
        F.min(one).alias("example"),
        *[F.first(c).alias(c) for c in ("size", "prefix", "shared", "weight")]
    ).withColumn("node", F.monotonically_increasing_id()), "shingles")

    # Shared by the count and the join; most shingles occur once and end here.
    postings = nodes.select(F.posexplode("prefix").alias("place", "shingle"), "node").repartition("shingle")
    common = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("shingle")
    postings = staged(postings.join(common, "shingle").join(nodes.select("node", "size", "weight"), "node"), "postings")
    centre = F.max(F.struct("weight", "node", "size", "place")).alias("centre")
    centred = postings.join(postings.groupBy("shingle").agg(centre), "shingle")

    def possible(x: str, y: str) -> Column:
        """Whether two sets can overlap enough, if this is the first shingle that they share.

        What else they share comes later in the order of both.  The first one is in
        both prefixes, so every pair that is similar enough passes there.
        """
        rest = F.least(*[F.col(f"{c}size") - F.col(f"{c}place") for c in (x, y)])
        return (100 + percent) * rest >= percent * (F.col(f"{x}size") + F.col(f"{y}size"))

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs`` that share as many shingles of their prefixes as both need, and enough of their sets."""
        x, y = (nodes.select(F.col("node").alias(c), F.struct("prefix", "shared").alias(f"{c}_first")) for c in "ab")
        both = F.size(F.array_intersect("a_first.prefix", "b_first.prefix"))
        close = staged(pairs.distinct().join(x, "a").join(y, "b").filter(both >= F.least("a_first.shared", "b_first.shared"))
                       .select("a", "b"), "pairs")
        wanted = close.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node")
        members = staged(_whole_sets(docs, wanted.select("node", "example.doc_id", "example.text_hash"), words), "shingle-sets")
        return staged(alike(close, members, percent), "links")

    def between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
        """Those of ``pairs`` whose documents are not in one group yet."""
        a, b = (groups.select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab")
        return pairs.join(a, "a", "left").join(b, "b", "left").filter(
            F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b")

    # The centre with which a node shares most is tried first; the others, where that did not join them.
    pairs = staged(centred.filter((F.col("node") != F.col("centre.node")) & possible("", "centre."))
                   .groupBy(F.col("node").alias("a"), F.col("centre.node").alias("b")).agg(F.count(F.lit(1)).alias("n")), "pairs")
    links = linked(pairs.groupBy("a").agg(F.max(F.struct("n", "b")).alias("most")).select("a", "most.b"))
    links = links.union(linked(between_groups(pairs, components(links))))
    groups = components(links)

    placed = postings.drop("weight").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    open_ = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    placed = staged(placed.join(open_.select("shingle"), "shingle"), "postings")
    x, y = placed.alias("x"), placed.alias("y")
    apart = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") < F.col("y.root"))
                   & possible("x.", "y."))
    links = links.union(linked(apart.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))))
    groups = components(links)

    rooted = nodes.select("digest", "node", "example").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("example").alias("first")), "root").select("digest", "first")
    alone = F.col("digest").isNull()
    return found.join(named, "digest", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"), "text_hash",
        (alone | one.eqNullSafe(F.col("first"))).alias("is_first"))


def _whole_sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``node`` and its whole sorted set, from the text of one of its documents.

    Texts are read where they are; only sets of wanted documents are shuffled.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [shingle_set(t, words).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(whole, pa.binary())],
                                             names=["doc_id", "text_hash", "whole"])

    kind = dict(docs.dtypes)["doc_id"]
    likely = with_marks(docs.withColumn("text_hash", F.xxhash64("text")), wanted, ["doc_id", "text_hash"]).filter("is_marked")
    found = (likely.select("doc_id", "text_hash", F.col("text").cast("binary").alias("text"))
             .mapInArrow(read, f"doc_id {kind}, text_hash long, whole binary")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("d.text_hash") == F.col("w.text_hash"))
    return found.join(wanted.alias("w"), same).select("node", "whole")
