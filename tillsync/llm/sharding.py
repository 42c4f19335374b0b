"""Shards of nearly equal bytes, cut along the metadata of documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsync.llm.staging import own_columns, positions, staged, table_batches

# A cut is found in steps, each of which looks at this many bits of the order.
STEP_BITS, CODE_BITS = 15, 60


def coordinate(kind: T.DataType, name: str) -> Column:
    """A column as a number from 0 to 2**30 - 1: its value, or a hash of a text."""
    if isinstance(kind, T.NumericType):
        value = F.greatest(F.lit(0), F.least(F.col(name).cast("long"), F.lit((1 << 30) - 1)))
    else:
        value = F.pmod(F.xxhash64(name), F.lit(1 << 30))
    return F.coalesce(value, F.lit(0))


def cut_points(rows: DataFrame, shares: dict[int, float]) -> dict[int, int]:
    """The weighted quantile of ``code`` in each ``node``: larger codes go to the right part.

    ``shares`` has the part of each node's ``size`` that goes left.  Every
    step sums sizes by node and the next bits of the code, so what is gathered
    is bounded by the number of bits, and equal codes are the only limit to
    its precision.
    """
    totals = dict(rows.groupBy("node").agg(F.sum("size")).collect())
    wanted = {node: totals[node] * share for node, share in shares.items() if node in totals}
    prefix = dict.fromkeys(wanted, 0)
    for shift in range(CODE_BITS - STEP_BITS, -1, -STEP_BITS):
        at = F.create_map(*[F.lit(int(x)) for item in prefix.items() for x in item])
        left = F.create_map(*[F.lit(x) for node, w in wanted.items() for x in (int(node), float(w))])
        here = rows.filter(F.shiftright("code", shift + STEP_BITS) == at[F.col("node")])
        part = here.groupBy("node", F.shiftright("code", shift).alias("bin")).agg(F.sum("size").alias("size"))
        order = Window.partitionBy("node").orderBy("bin")
        found = (part.withColumn("upto", F.sum("size").over(order))
                 .filter(F.col("upto") >= left[F.col("node")])
                 .groupBy("node").agg(F.min_by(F.struct("bin", (F.col("upto") - F.col("size")).alias("before"), "size"),
                                               "bin")))
        for node, (bin_, before, size) in found.collect():
            prefix[node], wanted[node] = bin_, wanted[node] - before
            if shift == 0 and wanted[node] < size / 2:
                prefix[node] -= 1  # the right part is the nearer place for the documents at the cut
    return prefix


def sharded(docs: DataFrame, dimensions: Sequence[str], target_bytes: int | None = None,
            shards: int | None = None) -> DataFrame:
    """Deal documents out to shards of nearly equal bytes by a k-d tree over their metadata.

    Starting with all documents, a part is cut at the weighted median of the
    dimension in which it is widest, so that documents alike in it stay
    together, until parts reach ``target_bytes``; or give the number of
    ``shards``.  A dimension's width is the range of its values in the part,
    relative to that in the whole.  Documents with equal values are ordered by
    the hash of their text, then of their id, so a value that most of them
    share is cut like any other, and equal texts mostly stay together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and 8 more), ``text_crc32``,
    ``shard`` (from 0) and ``slot``, its gapless number there.  A null text has no bytes;
    null ids and repeated rows are dealt out like others.  Null values of a dimension
    count as 0.
    """
    types = {f.name: f.dataType for f in docs.schema}
    spans = [f"d{i}" for i in range(len(dimensions))]
    tie = F.shiftrightunsigned(F.hash("text").cast("long").bitwiseAND(0xFFFFFFFF), 12)
    rows = staged(own_columns(docs, dict.fromkeys(["doc_id", "text", *dimensions])).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        (F.shiftleft(tie, 10) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 10))).alias("tie"),
        *[coordinate(types[n], n).alias(s) for n, s in zip(dimensions, spans)]), "shards")
    whole = rows.agg(F.sum("size"), *[F.max(s) - F.min(s) for s in spans]).first()
    leaves = shards or max(1, round((whole[0] or 0) / target_bytes))

    rows = rows.withColumn("node", F.lit(0).cast("long"))
    sizes = {0: leaves}  # shards below each node; a node is numbered by the first of them
    node = F.col("node")
    while any(n > 1 for n in sizes.values()):
        open_ = {k: n for k, n in sizes.items() if n > 1}
        widths = rows.filter(node.isin(list(open_))).groupBy("node").agg(*[F.max(s) - F.min(s) for s in spans]).collect()
        widest = {w[0]: max(range(len(spans)), key=lambda i: (w[i + 1] or 0) / (whole[i + 1] or 1)) for w in widths}
        if not widest:
            break
        along = F.create_map(*[F.lit(int(x)) for item in widest.items() for x in item])[node]
        code = F.shiftleft(F.element_at(F.array(*spans), along + 1), 30) + F.col("tie")
        coded = rows.filter(node.isin(list(widest))).select("node", "size", code.alias("code"))
        cuts = cut_points(coded, {k: (open_[k] // 2) / open_[k] for k in widest})
        at = F.create_map(*[F.lit(int(x)) for item in cuts.items() for x in item])[node]
        half = F.create_map(*[F.lit(int(x)) for k in cuts for x in (k, k + open_[k] // 2)])[node]
        rows = staged(rows.withColumn("node", F.when(at.isNotNull() & (code > at), half).otherwise(node)), "shards")
        for k in cuts:
            left = open_[k] // 2
            sizes[k], sizes[k + left] = left, open_[k] - left
        for k in set(open_) - set(cuts):
            sizes[k] = 1

    ranked = staged(rows.select("doc_id", "size", "text_crc32", F.col("node").alias("key_no")).mapInArrow(
        table_batches, f"doc_id {dict(docs.dtypes)['doc_id']}, size long, text_crc32 long, key_no long, "
                       "task_no long, rank_no long"), "shards")
    return positions(ranked, "slot").select("doc_id", "size", "text_crc32", F.col("key_no").cast("int").alias("shard"),
                                            "slot")
