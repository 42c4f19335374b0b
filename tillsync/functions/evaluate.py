"""Evaluating costly column expressions once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    Catalyst inlines projected expressions into later filters and
    projections, which would repeat the decryption and JSON scans of a
    payload.  Produced by a one-row ``inline`` generator, the columns become
    plain attributes that later operators reference instead of recompute.
    """
    fields = [e.alias(name) for name, e in exprs.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
