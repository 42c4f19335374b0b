"""The load log and the cursors derived from it.

The load log is an append-only table with one entry per loaded batch:
``(dataset, site_code, start_date, end_date, start_offset, last_offset,
row_count, run_id, logged_at)``, null where a column does not apply.
Cursors are aggregates over it (the greatest end date or offset), started
from the source's own cursor table; a batch only counts once it is logged,
which happens after its sinks.  A rejected day holds the date cursor.
"""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillsync.functions import dates

LOG_SCHEMA = ("dataset string, site_code string, start_date date, end_date date, start_offset bigint, "
              "last_offset bigint, row_count bigint, run_id string, logged_at timestamp")


def log_path(root: str) -> str:
    return posixpath.join(root, "load_log")


def read_log(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(log_path(root))
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def append_log(entries: DataFrame, root: str, run_id: str) -> None:
    """Append entries (any subset of the log columns) to the load log.

    Each append writes its own folder, so loads running at the same time
    never share a commit directory.
    """
    cols = [c.split()[0] for c in LOG_SCHEMA.split(", ")]
    types = dict(c.split() for c in LOG_SCHEMA.split(", "))
    full = entries.withColumn("run_id", F.lit(run_id)).withColumn("logged_at", F.current_timestamp())
    full = full.select(*[(F.col(c) if c in full.columns else F.lit(None)).cast(types[c]).alias(c) for c in cols])
    full.write.parquet(posixpath.join(log_path(root), f"run-{run_id}-{uuid.uuid4().hex}"))


def date_cursor(spark: SparkSession, state: DataFrame, root: str, dataset: str) -> dt.date | None:
    """Next day to load: the greater of the source cursor and the logged end dates.

    A day whose latest entry has no row count is held: it was rejected, and
    the log does not move the cursor past it, however much is loaded beyond.
    """
    stored = state.filter(F.col("dataset") == dataset).agg(F.max(dates.cursor_date("final_date"))).first()[0]
    days = (read_log(spark, root).filter((F.col("dataset") == dataset) & F.col("site_code").isNull())
            .groupBy("start_date").agg(F.max("end_date").alias("end_date"),
                                       F.max_by("row_count", "logged_at").alias("row_count")))
    logged = days.agg(F.least(F.max("end_date"), F.min(F.when(F.col("row_count").isNull(), F.col("start_date"))))).first()[0]
    return max((d for d in (stored, logged) if d is not None), default=None)


def offset_cursor(spark: SparkSession, state: DataFrame | None, root: str, dataset: str) -> int:
    """Offset to load after: the greater of the source cursor (if there is one) and logged offsets, else 0."""
    known = read_log(spark, root).select("dataset", "last_offset")
    if state is not None:
        known = known.unionByName(state.select("dataset", "last_offset"))
    value = known.filter(F.col("dataset") == dataset).agg(F.max("last_offset")).first()[0]
    return int(value) if value is not None else 0
