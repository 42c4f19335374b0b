"""Column selection, renaming, defaults, fills and row ids."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillsync.functions import ids
from tillsync.functions.evaluate import once
from tillsync.operators.numbering import rank_within_groups


def keep_columns(df: DataFrame, allowed: Iterable[str] = ("code", "lpcardno")) -> DataFrame:
    """Keep only the allowed columns that exist, matching names case-sensitively."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{c}`") for c in allowed if c in present])


def rename_by_mapping(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns through ``mapping``; unmapped columns are dropped.

    A mapped name missing from the table is skipped.  Two sources mapped to
    one target is an error raised before any data is read.
    """
    targets: dict[str, str] = {}
    for source, target in mapping.items():
        if target in targets:
            raise ValueError(f"columns {targets[target]!r} and {source!r} both map to {target!r}")
        targets[target] = source
    present = set(df.columns)
    return df.select(*[F.col(f"`{s}`").alias(t) for s, t in mapping.items() if s in present])


def default_when_absent(value, present, default=0.0):
    """A value that defaults only when its key is absent; explicit nulls stay null."""
    return F.when(present, value).otherwise(F.lit(default))


def fill_null_strings(df: DataFrame, columns: Iterable[str], fill: str = "N/A") -> DataFrame:
    """Replace nulls with ``fill`` in the given text columns; other types are left alone."""
    kinds = dict((f.name, f.dataType) for f in df.schema.fields)
    text = [c for c in columns if isinstance(kinds.get(c), StringType)]
    return df.na.fill(fill, subset=text) if text else df


def add_row_id(df: DataFrame, id_col: str = "id", exclude: Iterable[str] = (), hot: dict | None = None) -> DataFrame:
    """Give each row a replay-stable UUID-form id, replacing any incoming one.

    The id hashes the row's content (every column but the id and ``exclude``)
    with its rank among identical rows, so identical rows get distinct ids
    and loading the same rows again, in any order or split, gives the same
    ids.  The content is hashed once (128 bits); ranking partitions by that
    hash, so the shuffle and sort key is one short string rather than the
    whole row, and only identical rows meet in one window group.
    """
    base = df.drop(id_col) if id_col in df.columns else df
    content = [c for c in base.columns if c not in set(exclude)]
    hashed = once(base, __content=ids.content_hash([F.col(f"`{c}`") for c in content]))
    # Identical rows are interchangeable, so any numbering of a group gives the
    # same set of ids; a very large group of copies is numbered split.
    ranked = rank_within_groups(hashed, "__content", "__rank", **(hot or {}))
    return ranked.withColumn(id_col, ids.ranked_uuid(F.col("__content"), F.col("__rank"))).drop(
        "__content", "__rank")


def drop_storage_columns(df: DataFrame, columns: Iterable[str] = ("id", "createdon")) -> DataFrame:
    """Remove store-only columns before indexing; absent ones are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])
