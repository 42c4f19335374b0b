"""Keyed tables with upsert semantics, kept as appended versions.

A write adds its rows as new files and never touches existing ones, so it costs
what it writes, however large the table is.  The reader takes the latest
version of each key.  :func:`compact` writes the current rows as one version,
which spares the reader the older ones.

Each write is a folder of data files and, once they are complete, an entry in
the table's ``_versions`` log: its columns with their types, its key, and the
entries that it replaces as a whole.  Readers follow the log, so they never see
half a write, and a write that is repeated changes nothing.  Columns may come,
go and change their type from one write to the next: the table has all of them,
each in a type that holds every version of it.

Stores with native upserts (a Cassandra table, an Elasticsearch index) take the
``append`` path of :func:`write_to`, where the connector replaces rows by
primary key or document id.
"""

from __future__ import annotations

import json
import posixpath
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StringType, StructField, StructType

from tillsync.functions.ids import content_hash
from tillsync.functions.widening import as_type, wider
from tillsync.sinks import paths

FILE_FORMATS = ("parquet", "json", "orc")
FORMAT_OPTIONS = {
    # JSON text cuts times unless told not to.
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    # The id names the document and is no part of it.
    "org.elasticsearch.spark.sql": {"es.mapping.id": "doc_id", "es.mapping.exclude": "doc_id"},
}
LOG = "_versions"


@dataclass
class Target:
    """Where a sink writes: a file table under ``path`` or a connector format."""

    path: str
    format: str = "parquet"
    options: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.options = FORMAT_OPTIONS.get(self.format, {}) | self.options


@dataclass(frozen=True)
class Version:
    """One write: where its rows are, what they hold, and which log entries it stands for."""

    entry: str
    folder: str
    schema: StructType
    key: tuple[str, ...]
    cluster_by: str | None
    replaces: tuple[str, ...] | None  # None for an upsert beside the others


def lacks_key(key: Sequence[str]) -> Column:
    return reduce(Column.__or__, [F.col(k).isNull() for k in key])


def one_per_key(df: DataFrame, key: Sequence[str], order_by: str | None = None) -> DataFrame:
    """The last row per key by ``order_by`` (any, when no order); all different rows without a key."""
    keyed, unkeyed = df.filter(~lacks_key(key)), df.filter(lacks_key(key)).distinct()
    if order_by is None:
        return keyed.dropDuplicates(list(key)).unionByName(unkeyed)
    w = Window.partitionBy(*key).orderBy(F.col(order_by).desc())
    return (keyed.withColumn("__last", F.row_number().over(w)).filter(F.col("__last") == 1).drop("__last")
            .unionByName(unkeyed))


def live_versions(spark: SparkSession, target: Target) -> list[Version]:
    """The versions a reader needs, in the order they were written; a whole one comes first."""
    log, covered, found = posixpath.join(target.path, LOG), set(), []
    for entry in reversed(paths.names(spark, log)):
        if entry in covered:
            continue
        told = json.loads(paths.read_text(spark, posixpath.join(log, entry)))
        replaces = None if told["replaces"] is None else tuple(told["replaces"])
        covered.update(replaces or ())
        found.append(Version(entry, posixpath.join(target.path, told["folder"]), StructType.fromJson(told["schema"]),
                             tuple(told["key"]), told["cluster_by"], replaces))
    return sorted(found, key=lambda v: (v.replaces is None, v.entry))


def add_version(df: DataFrame, target: Target, key: Sequence[str], cluster_by: str | None = None,
                replaces: Sequence[str] | None = None, spread: bool = True) -> None:
    """Write rows with unique keys as a version of their own.

    Rows are clustered by ``cluster_by``, so that filters on it skip files.
    Without it, rows that a join or window has just dealt out evenly can be
    written where they are, with ``spread=False``, which saves a shuffle.
    Columns of type void, whose values are all null, are only noted in the log.
    """
    spark, folder = df.sparkSession, uuid.uuid4().hex
    rows = df.drop(*[f.name for f in df.schema.fields if isinstance(f.dataType, NullType)])
    if cluster_by:
        rows = rows.hint("rebalance", cluster_by).sortWithinPartitions(cluster_by)
    elif spread:
        rows = rows.hint("rebalance")
    rows.write.format(target.format).options(**target.options).save(posixpath.join(target.path, folder))
    entry = {"folder": folder, "schema": df.schema.jsonValue(), "key": list(key),
             "cluster_by": cluster_by, "replaces": None if replaces is None else list(replaces)}
    paths.write_text(spark, posixpath.join(target.path, LOG, f"{time.time_ns():020d}-{folder}.json"), json.dumps(entry))


def merged_schema(versions: Sequence[Version]) -> StructType:
    """All columns in the order they came, each in a type that holds all its versions.

    Names that differ in case only are one column.
    """
    columns: dict[str, StructField] = {}
    for version in sorted(versions, key=lambda v: v.entry):
        for f in version.schema.fields:
            known = columns.get(f.name.lower(), f)
            columns[f.name.lower()] = StructField(min(known.name, f.name), wider(known.dataType, f.dataType))
    return StructType([StructField(f.name, StringType() if isinstance(f.dataType, NullType) else f.dataType)
                       for f in columns.values()])


def read_version(spark: SparkSession, target: Target, version: Version, schema: StructType) -> DataFrame:
    """A version's rows under the columns of the whole table."""
    stored = StructType([StructField(f.name, f.dataType) for f in version.schema.fields if not isinstance(f.dataType, NullType)])
    held = {f.name.lower(): f for f in stored.fields}
    rows = spark.read.format(target.format).options(**target.options).schema(stored).load(version.folder)

    def column(wanted: StructField) -> Column:
        f = held.get(wanted.name.lower())
        return as_type(F.col(f"`{f.name}`"), f.dataType, wanted.dataType) if f else F.lit(None).cast(wanted.dataType)

    return rows.select(*[column(f).alias(f.name) for f in schema.fields])


def current_rows(spark: SparkSession, target: Target, versions: Sequence[Version]) -> DataFrame:
    """The latest row of each key over the given versions."""
    schema = merged_schema(versions)
    read = [read_version(spark, target, v, schema) for v in versions]
    if len(read) == 1:
        return read[0]
    # Rows without a key are told apart by their content, whichever columns their version had.
    content = F.when(lacks_key(versions[-1].key), content_hash([F.col(f"`{c}`") for c in sorted(schema.names)]))
    # The clustering column follows from the key; among the keys it lets filters on it reach the files.
    key = list(dict.fromkeys([*versions[-1].key, *(v.cluster_by for v in versions[-1:] if v.cluster_by)]))
    read = [df.withColumn("__content", content).withColumn("__version", F.lit(i)) for i, df in enumerate(read)]
    whole, recent = (read[0], read[1:]) if versions[0].replaces is not None else (None, read)
    newest = recent[0]
    if len(recent) > 1:
        last = Window.partitionBy(*key, "__content").orderBy(F.col("__version").desc())
        newest = (reduce(DataFrame.unionByName, recent).withColumn("__last", F.row_number().over(last))
                  .filter(F.col("__last") == 1).drop("__last"))
    if whole is None:
        return newest.select(*schema.names)
    # The large version is neither shuffled by a window nor read in full by a filter on the key.
    keys = newest.select(*[F.col(k).alias(f"__new_{k}") for k in [*key, "__content"]])
    same = reduce(Column.__and__, [whole[k].eqNullSafe(keys[f"__new_{k}"]) for k in [*key, "__content"]])
    return whole.join(keys, same, "left_anti").unionByName(newest).select(*schema.names)


def read_table(spark: SparkSession, target: Target) -> DataFrame | None:
    """The table with one row per key, or None if nothing has been written."""
    versions = live_versions(spark, target)
    return current_rows(spark, target, versions) if versions else None


def upsert(df: DataFrame, target: Target, key: Sequence[str], cluster_by: str | None = None,
           order_by: str | None = None, unique_keys: bool = False, spread: bool = True) -> None:
    """Insert or replace rows by key in a file table (see module doc).

    ``cluster_by`` is a column that follows from the key, such as a day that
    readers filter by.  ``unique_keys`` tells that the incoming keys are already
    unique (content ids, document ids), which saves the shuffle that reduces them.
    """
    add_version(df if unique_keys else one_per_key(df, key, order_by), target, key, cluster_by, spread=spread)


def replace(df: DataFrame, target: Target, key: Sequence[str] = (), spread: bool = True) -> None:
    """Make ``df`` the whole table; readers see the old rows until the new ones are complete."""
    log = paths.names(df.sparkSession, posixpath.join(target.path, LOG))
    add_version(df, target, key, replaces=log, spread=spread)


def compact(spark: SparkSession, target: Target, least: int = 2) -> bool:
    """Write the current rows as one whole version, if ``least`` versions or more are read now.

    Upserts that other jobs commit meanwhile stay as they are, beside it.
    Replaced files stay too, for readers that have begun; see :func:`unused`.
    """
    log = paths.names(spark, posixpath.join(target.path, LOG))
    versions = [v for v in live_versions(spark, target) if v.entry in log]
    if len(versions) < least:
        return False
    last = versions[-1]
    add_version(current_rows(spark, target, versions), target, last.key, last.cluster_by, replaces=log)
    return True


def unused(spark: SparkSession, target: Target) -> list[str]:
    """Data folders that no new reader needs, to be removed once earlier ones have ended."""
    live = {posixpath.basename(v.folder) for v in live_versions(spark, target)}
    return [posixpath.join(target.path, n) for n in paths.names(spark, target.path) if n != LOG and n not in live]


def write_to(df: DataFrame, target: Target, key: Sequence[str], cluster_by: str | None = None,
             order_by: str | None = None, unique_keys: bool = False, spread: bool = True) -> None:
    """Upsert into a file table, or append through a connector that upserts by key."""
    if target.format in FILE_FORMATS:
        upsert(df, target, key, cluster_by, order_by, unique_keys, spread)
    else:
        (df if unique_keys else one_per_key(df, key, order_by)).write.format(target.format).options(**target.options).mode(
            "append").save(target.path or None)
