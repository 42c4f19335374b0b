"""Join helpers: broadcasts of a proven size only, and lookups that spread frequent keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a side that may be broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def small_side(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when the side has at most ``limit`` rows, else leave it to Spark.

    The row count is one cheap job over the (usually tiny, column-pruned)
    side; beyond the limit the join falls back to a shuffle join.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def looked_up(df: DataFrame, master: DataFrame, key: str, spread_by: Sequence[str], copies: int = 8) -> DataFrame:
    """``df`` with the columns of the ``master`` row of the same ``key``, null where there is none.

    ``master`` has each key once, so no row of ``df`` is lost or multiplied.
    Rows of one key are dealt out over ``copies`` tasks by the ``spread_by``
    columns, each with its copy of the master row; rows without a key match
    nothing and are dealt out over all tasks.
    """
    place = F.xxhash64(*spread_by)
    spread = df.withColumn("__copy", F.when(F.col(key).isNull(), place).otherwise(F.pmod(place, F.lit(copies))))
    copied = master.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<bigint>")))
    return spread.join(copied, [key, "__copy"], "left").drop("__copy")
