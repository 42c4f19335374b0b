"""Removal of lines that recur across documents, with an index that grows by batches.

The index is a log-structured one: each batch of documents adds one run, a
table of line keys and document counts sorted by key; runs of one level are
merged into a run of the next when enough of them have gathered.  A key is
written once more only while its count is still open.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.llm.staging import let, own_columns, staged

BLANK = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer blanks and ASCII case; None for a line too short to count."""
    line = line.strip(BLANK).lower()
    if len(line) < min_chars or min_chars > 1 and len(line.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def line_counts(docs: DataFrame, min_chars: int) -> DataFrame:
    """``key``, ``n_docs``: in how many documents each line occurs."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column(0).to_pylist():
                found.update({line_key(x, min_chars) for x in (text or b"").split(b"\n")})
            found.pop(None, None)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()),
                                              pa.array(found.values(), pa.int64())], names=["key", "n_docs"])

    return (docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "key binary, n_docs long")
            .groupBy("key").agg(F.sum("n_docs").alias("n_docs")))


class LineIndex:
    """Document counts of lines in levelled, sorted runs.

    ``min_docs``: from how many documents on a line counts as repeated.
    ``fan_in``: how many runs of a level are merged into one of the next.
    """

    def __init__(self, spark: SparkSession, min_docs: int, min_chars: int = 1, fan_in: int = 3) -> None:
        self.spark, self.min_docs, self.min_chars, self.fan_in = spark, min_docs, min_chars, fan_in
        self.levels: list[list[DataFrame]] = [[]]

    def counts(self, runs: list[DataFrame] | None = None) -> DataFrame:
        """Summed counts of the given runs, or of all."""
        runs = [r for level in self.levels for r in level] if runs is None else runs
        if not runs:
            return self.spark.createDataFrame([], "key binary, n_docs long")
        return reduce(DataFrame.unionAll, runs).groupBy("key").agg(F.sum("n_docs").alias("n_docs"))

    def repeated(self) -> DataFrame:
        """``key`` of every line found in at least ``min_docs`` documents so far."""
        return self.counts().filter(F.col("n_docs") >= self.min_docs).select("key")

    def add(self, docs: DataFrame) -> None:
        """Add a batch of documents as a run of its own; lines known as repeated need no further count."""
        new = line_counts(docs, self.min_chars)
        if any(self.levels):
            new = new.join(self.repeated().hint("merge"), "key", "left_anti")
        self.levels[0].append(self._run(new))
        for depth, level in enumerate(self.levels):
            if len(level) < self.fan_in:
                break
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(self._run(self.counts(level)))
            self.levels[depth] = []

    def _run(self, counts: DataFrame) -> DataFrame:
        return staged(counts.sortWithinPartitions("key"), "line-runs")


def without_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` without the lines that ``index`` knows as repeated, and ``n_lines``, ``n_dropped``.

    Lines are what ``\\n`` separates; those that stay are joined by it again.
    ``n_lines`` counts them before dropping; a null or empty text is one empty
    line and becomes an empty text.  Repeated rows are documents of their own.  Columns
    of ``docs`` named ``n_lines`` or ``n_dropped`` are replaced.
    """
    min_chars = index.min_chars
    kind = dict(docs.dtypes)["doc_id"]
    named = docs.drop("n_lines", "n_dropped").withColumn("__text_hash", F.xxhash64("text"))

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers, keys = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                for number, line in enumerate(text.split(b"\n")):
                    if key := line_key(line, min_chars):
                        rows.append(row)
                        numbers.append(number)
                        keys.append(key)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("__text_hash").take(rows),
                 pa.array(numbers, pa.int32()), pa.array(keys, pa.binary())],
                names=["doc_id", "__text_hash", "line_no", "key"])

    lines = (own_columns(named.filter(F.col("text").isNotNull()), ["doc_id", "text", "__text_hash"])
             .withColumn("text", F.col("text").cast("binary"))
             .mapInArrow(places, f"doc_id {kind}, __text_hash long, line_no int, key binary"))
    dropped = (lines.join(index.repeated(), "key")
               .groupBy(F.col("doc_id").alias("__doc"), F.col("__text_hash").alias("__hash"))
               .agg(F.sort_array(F.collect_set("line_no")).alias("__dropped")))
    joined = named.join(dropped, named["doc_id"].eqNullSafe(F.col("__doc")) & (F.col("__text_hash") == F.col("__hash")),
                        "left")

    def kept(lines, gone):
        """What lies between the dropped lines, joined again."""
        after = F.transform(F.concat(F.array(F.lit(-1)), gone), lambda at, i: F.slice(
            lines, at + 2, F.coalesce(F.get(gone, i), F.size(lines)) - at - 1))
        return F.struct(F.array_join(F.flatten(after), "\n").alias("text"), F.size(lines).alias("n_lines"))

    gone = F.coalesce("__dropped", F.array().cast("array<int>"))
    result = let(F.struct(F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"), gone.alias("gone")),
                 lambda x: kept(x["lines"], x["gone"]))
    return (joined.withColumn("__kept", result)
            .withColumns({"text": F.col("__kept.text"), "n_lines": F.col("__kept.n_lines").cast("long"),
                          "n_dropped": F.size(gone).cast("long")})
            .drop("__kept", "__dropped", "__doc", "__hash", "__text_hash"))
