"""Staged tables and numbering shared by the text operations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsync.session import new_folder
from tillsync.sinks.paths import remove_own_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and see the
    same rows however often they are read.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Stages tables like :func:`staged`, which are removed at the end of the block."""
    folder, numbers = new_folder(spark, purpose), count()

    def stage(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield stage
    finally:
        remove_own_folder(spark, folder)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


# Bits that mark rows, in numbers of 64: so many rows at most are broadcast, whatever is marked.
MARK_NUMBERS = 1 << 18


def with_marks(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_marked`` to ``df``: true where ``wanted`` has a row with the same ``keys``.

    By chance it is true for other rows too, the more the larger ``wanted`` is,
    so an exact join must follow.  It spares that join all unmarked rows, which
    are told apart where they are, without a shuffle.
    """
    mark = F.xxhash64(*keys)
    place = F.pmod(mark, F.lit(MARK_NUMBERS)).alias("mark_no")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(mark, 32), F.lit(64)).cast("int"))
    marks = wanted.select(place, bit.alias("mark_bit")).groupBy("mark_no").agg(F.bit_or("mark_bit").alias("mark_bits"))
    is_marked = F.coalesce(F.col("mark_bits").bitwiseAND(bit) != 0, F.lit(False))
    return (df.withColumn("mark_no", place).join(F.broadcast(marks), "mark_no", "left")
            .withColumn("is_marked", is_marked).drop("mark_no", "mark_bits"))


def table_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each row its task (``task_no``) and its rank among the task's rows of one ``key_no``."""
    task = TaskContext.get().partitionId()
    seen: dict[int, int] = {}
    for batch in batches:
        keys, inverse, sizes = np.unique(batch.column("key_no").to_numpy(zero_copy_only=False),
                                         return_inverse=True, return_counts=True)
        first = np.array([seen.get(k, 0) for k in keys.tolist()], dtype=np.int64)
        order = np.argsort(inverse, kind="stable")
        ranks = np.empty(len(order), dtype=np.int64)
        ranks[order] = (np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                        + np.repeat(first, sizes))
        seen.update(zip(keys.tolist(), (first + sizes).tolist()))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(ranks), task, dtype=np.int64)), pa.array(ranks)],
            names=[*batch.schema.names, "task_no", "rank_no"])


def positions(ranked: DataFrame, name: str) -> DataFrame:
    """Number the rows of each ``key_no`` 0, 1, ... in column ``name``, given their ranks by task.

    ``ranked`` is a staged table with the columns that ``table_batches`` adds.
    Only one count per key and task is summed up, so a key that holds most of
    the rows is numbered by as many tasks as wrote it.
    """
    before = Window.partitionBy("key_no").orderBy("task_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranked.groupBy("key_no", "task_no").agg(F.count(F.lit(1)).alias("n_rows"))
              .select("key_no", "task_no", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("start_no")))
    return (ranked.join(starts, ["key_no", "task_no"])
            .withColumn(name, F.col("start_no") + F.col("rank_no"))
            .drop("task_no", "rank_no", "start_no"))


def own_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Only the named columns, so that others of ``df`` can't clash with a job's own."""
    return df.select(*[F.col(f"`{n}`") for n in names])
