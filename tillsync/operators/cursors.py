"""Site cursors: grouping, backlog, seeding, advancing and lag.

A site cursor ``(id, site_code, final_date)`` says the next day to load for
a site.  Backlogs are generated with ``sequence`` per cursor row and
exploded on the executors; cursor updates are joins, never driver loops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.operators.numbering import consecutive_numbers


def group_sites_by_cursor(cursors: DataFrame) -> DataFrame:
    """Sites grouped by the date they are loaded up to, codes joined with commas."""
    return cursors.groupBy("final_date").agg(
        F.expr("listagg(site_code, ',') WITHIN GROUP (ORDER BY site_code)").alias("site_codes"),
        F.count(F.lit(1)).alias("site_count"),
    )


def latest_loaded_date(cursors: DataFrame) -> DataFrame:
    return cursors.agg(F.max("final_date").alias("latest"))


def list_site_codes(cursors: DataFrame) -> DataFrame:
    return cursors.select("site_code")


def expand_site_backlog(cursors: DataFrame, as_of: dt.date) -> DataFrame:
    """Every (site_code, day) from a cursor up to the day before ``as_of``."""
    lagging = cursors.filter(F.col("final_date").isNotNull() & (F.col("final_date") < F.lit(as_of)))
    days = F.explode(F.sequence(F.col("final_date"), F.date_sub(F.lit(as_of), 1)))
    return lagging.select("site_code", days.alias("day")).distinct()


def seed_site_cursors(sites: DataFrame, cursors: DataFrame, first_date: dt.date) -> DataFrame:
    """Cursors for sites without one: running ids after the greatest id, a fixed date.

    New sites are numbered in site_code order by a distributed consecutive
    numbering, and the greatest existing id is attached as a scalar subquery.
    """
    new = sites.select("site_code").distinct().join(cursors.select("site_code"), "site_code", "left_anti")
    top = cursors.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    numbered = consecutive_numbers(new, ["site_code"], "__position")
    return numbered.select(
        (top + F.col("__position")).cast("int").alias("id"),
        "site_code",
        F.lit(first_date).alias("final_date"),
    )


def advance_site_cursors(cursors: DataFrame, reported: DataFrame) -> DataFrame:
    """Move cursors to the day after each site's latest reported day, never backwards.

    ``reported`` holds (site_code, day) pairs of sites listed present in a
    kept site response.
    """
    latest = reported.groupBy("site_code").agg(F.date_add(F.max("day"), 1).alias("__next"))
    joined = cursors.join(latest, "site_code", "left")
    moved = F.when(
        F.col("__next").isNotNull() & (F.col("final_date").isNull() | (F.col("__next") > F.col("final_date"))),
        F.col("__next"),
    ).otherwise(F.col("final_date"))
    return joined.select("id", "site_code", moved.alias("final_date"))


def site_lag_report(sites: DataFrame, cursors: DataFrame, as_of: dt.date) -> DataFrame:
    known = sites.select("site_code").distinct().withColumn("in_sites", F.lit(True))
    per_code = cursors.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("cursor_rows"), F.min("final_date").alias("cursor"))
    both = known.join(per_code, "site_code", "full_outer")
    backlog = F.when(F.col("cursor").isNull(), F.lit(None)).otherwise(
        F.greatest(F.datediff(F.lit(as_of), F.col("cursor")), F.lit(0)))
    return both.select(
        "site_code",
        F.coalesce(F.col("in_sites"), F.lit(False)).alias("in_sites"),
        F.coalesce(F.col("cursor_rows"), F.lit(0)).cast("bigint").alias("cursor_rows"),
        "cursor",
        backlog.cast("int").alias("backlog_days"),
    )
