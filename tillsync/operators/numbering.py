"""Consecutive numbering in a global order without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_numbers(df: DataFrame, order: Sequence[str], name: str, partitions: int = 0) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (ascending, nulls first).

    Rows are range-partitioned on the order, numbered within each partition,
    and shifted by the row counts of the partitions before it.  Only one
    count per partition meets in a single task.
    """
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism, 1)
    keys = [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(n, *keys).withColumn("__part", F.spark_partition_id())
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__part").orderBy(*keys)))
    counts = local.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))).alias("__base"),
    )
    return (local.join(F.broadcast(before), "__part")
            .withColumn(name, F.coalesce(F.col("__base"), F.lit(0)) + F.col("__local"))
            .drop("__part", "__local", "__base"))


def rank_within_groups(df: DataFrame, group: str, name: str, hot_rows: int = 5_000_000) -> DataFrame:
    """Number the rows of each group 1..n (in no particular order), hot groups split.

    Group sizes come from a partial count.  Ordinary groups are numbered by a
    window over the group.  A group above ``hot_rows`` rows is not sent to one
    task: its rows are numbered within each input partition, and each
    partition's block is shifted by the sizes of the blocks before it.
    There are at most total rows / ``hot_rows`` hot groups (200,000 in 10**12
    rows), so their names can be broadcast.
    """
    plain = Window.partitionBy(group).orderBy(F.lit(1))
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("__size"))
    hot = sizes.filter(F.col("__size") > hot_rows).select(group)
    if hot.isEmpty():
        return df.withColumn(name, F.row_number().over(plain))
    hot = F.broadcast(hot)
    cold = df.join(hot, group, "left_anti").withColumn(name, F.row_number().over(plain))
    spread = df.join(hot, group, "left_semi").withColumn("__part", F.spark_partition_id())
    local = spread.withColumn("__local", F.row_number().over(
        Window.partitionBy(group, "__part").orderBy(F.lit(1))))
    blocks = spread.groupBy(group, "__part").agg(F.count(F.lit(1)).alias("__n"))
    before = blocks.select(group, "__part", F.coalesce(F.sum("__n").over(
        Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("__base"))
    numbered = local.join(before, [group, "__part"]).withColumn(
        name, (F.col("__base") + F.col("__local")).cast("int")).drop("__part", "__local", "__base")
    return cold.unionByName(numbered)
