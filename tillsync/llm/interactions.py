"""How filters interact: what each removes in any order, alone, and beside the others.

Documents that fail the same filters behave alike in every order, so a table of
counts per set of failed filters (at most ``2 ** filters`` rows for each part of
the corpus) tells what any order does.  A Gray code visits all sets of active
filters by switching one filter at a time, which only touches the counts of
documents that fail it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failure_counts(docs: DataFrame, filters: Mapping[str, Column], part: Column,
                   flags: Mapping[str, Column]) -> DataFrame:
    """Documents by ``part`` and the filters they fail.

    ``failed`` has a bit for each filter, in the order given, ``counts`` the
    number of documents and of those with each flag.  A null condition is not a
    failure, and a null flag is not set.
    """
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(filters.values())]
    rows = docs.select(part.alias("part"), reduce(Column.__add__, bits).alias("failed"),
                       *[F.coalesce(is_set, F.lit(False)).alias(f"flag_{i}") for i, is_set in enumerate(flags.values())])
    counts = [F.count(F.lit(1)), *[F.count_if(f"flag_{i}") for i in range(len(flags))]]
    return rows.groupBy("part", "failed").agg(F.array(*counts).alias("counts"))


def survivors(cells: Iterable[tuple[int, np.ndarray]], filters: int) -> list[np.ndarray]:
    """What is left under each set of active filters, at the set's bits."""
    cells = list(cells)
    failing, left, active = [0] * len(cells), sum(n for _, n in cells), 0
    states = [left] * (1 << filters)
    for step in range(1, 1 << filters):
        switched = step & -step
        active ^= switched
        change = 1 if active & switched else -1
        for i, (failed, counts) in enumerate(cells):
            if failed & switched:
                failing[i] += change
                if change == 1 and failing[i] == 1:
                    left = left - counts
                elif change == -1 and failing[i] == 0:
                    left = left + counts
        states[active] = left
    return states


def shapley_sums(states: list[np.ndarray], filters: int) -> list[int]:
    """Documents each filter removes, summed over all orders of the filters."""
    sums = [0] * filters
    for active in range(1 << filters):
        before = active.bit_count()
        for i in range(filters):
            if not active >> i & 1:  # so many orders have just these filters before this one
                orders = factorial(before) * factorial(filters - before - 1)
                sums[i] += orders * int(states[active][0] - states[active | 1 << i][0])
    return sums


def order_steps(states: list[np.ndarray], names: str | list[str]) -> Iterator[tuple]:
    """For every order of the filters and each step: order, step, kept, removed, redundant, unique, flagged ..., sum."""
    k, every = len(names), len(states) - 1
    sums = shapley_sums(states, k)
    for order in permutations(range(k)):
        label, active = "".join(names[i] for i in order), 0
        for step, i in enumerate(order, 1):
            gone = states[active] - states[active | 1 << i]
            active |= 1 << i
            failing = states[0][0] - states[1 << i][0]
            alone = states[every ^ 1 << i][0] - states[every][0]
            yield (label, step, states[active][0], gone[0], failing - gone[0], alone, *gone[1:], sums[i])


def filter_interactions(docs: DataFrame, filters: Mapping[str, Column], part: Column,
                        flags: Mapping[str, Column]) -> DataFrame:
    """What each filter removes at each step of every order, by part of the corpus.

    ``filters`` maps short names to the conditions under which a document
    fails.  One row per ``part`` (as text; null: empty), ``filter_order`` (the
    names, joined) and ``step``:

    * ``kept``          documents left after this step,
    * ``removed``       documents that go here,
    * ``redundant``     documents that fail this filter and went earlier,
    * ``unique_fails``  documents that fail this filter and no other,
    * ``<flag>_lost``   documents with the flag that go here,
    * ``shapley``       documents this filter removes, summed over all orders.

    Repeated rows count each time.  An empty table has no parts and no rows.
    The rows of a part grow with the factorial of the number of filters.
    """
    names, k = list(filters), len(filters)
    columns = ["kept", "removed", "redundant", "unique_fails", *[f"{f}_lost" for f in flags], "shapley"]

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist()):
                states = survivors([(c["failed"], np.array(c["counts"])) for c in cells], k)
                order, step, *numbers = zip(*order_steps(states, names))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(step), pa.string()), pa.array(order, pa.string()), pa.array(step, pa.int32()),
                     *(pa.array(n, pa.int64()) for n in numbers)], names=["part", "filter_order", "step", *columns])

    named = F.coalesce(part.cast("string"), F.lit(""))
    return (failure_counts(docs, filters, named, flags)
            .groupBy("part").agg(F.collect_list(F.struct("failed", "counts")).alias("cells"))
            .mapInArrow(walk, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns)))


def with_copies(docs: DataFrame, text_hash: str = "text_hash") -> DataFrame:
    """Add ``is_copy``: another row with a smaller ``doc_id`` has the same text.

    Each text's smallest id is found with partial aggregates and joined back by
    that id, so that a text with very many copies is no hot key.  Rows without
    an id are no copies.
    """
    first = docs.groupBy(text_hash).agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    joined = docs.join(first, ["doc_id", text_hash], "left")
    return joined.withColumn("is_copy", F.col("is_first").isNull() & F.col("doc_id").isNotNull()).drop("is_first")
