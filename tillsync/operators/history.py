"""Versions of master data that the source overwrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_versions(rows: DataFrame, latest: DataFrame | None, key: str, tracked: Sequence[str]) -> DataFrame:
    """Versions that ``rows`` add to a history, and the stored ones that they close.

    ``rows`` has ``key``, the ``tracked`` columns, ``row_offset`` and
    ``received_at``.  Neighbours by ``row_offset`` that are equal in all tracked
    columns (nulls are equal) are one version.  ``latest`` is the open version of
    each key; rows up to its start are known already.
    """
    every = rows.select(key, *tracked, "row_offset", "received_at", F.lit(None).cast("int").alias("stored"))
    if latest is not None:
        every = every.unionByName(latest.select(
            key, *tracked, F.col("from_offset").alias("row_offset"), "received_at", F.col("version").alias("stored")))
    whole, ordered = Window.partitionBy(key), Window.partitionBy(key).orderBy("row_offset")
    known = F.max(F.when(F.col("stored").isNotNull(), F.col("row_offset"))).over(whole)
    every = every.withColumn("known", known).filter("stored is not null or known is null or row_offset > known")
    state = F.struct(*tracked)
    starts = every.withColumn("before", F.lag(state).over(ordered)).filter(
        F.col("before").isNull() | ~F.col("before").eqNullSafe(state))
    versions = starts.select(
        key, (F.row_number().over(ordered) + F.coalesce(F.max("stored").over(whole) - 1, F.lit(0))).cast("int").alias("version"),
        *tracked, F.col("row_offset").alias("from_offset"), F.lead("row_offset").over(ordered).alias("until_offset"),
        "received_at", "stored")
    return versions.filter("stored is null or until_offset is not null").drop("stored")
