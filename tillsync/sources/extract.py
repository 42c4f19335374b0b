"""Extracts of source tables by day range, by offset and by site backlog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.functions import dates
from tillsync.functions.evaluate import once
from tillsync.operators.joins import small_side


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def bill_day_prefilter(start: dt.date, end: dt.date, column: str = "billdate"):
    """A superset of the rows whose bill day lies in [start, end), on the raw text.

    Text starting with a day in the range sorts within [start, end); text
    with leading white space sorts below '0'.  Being plain comparisons on
    the stored column, the condition reaches the Parquet scan, where row
    group statistics can skip whole groups.
    """
    c = F.col(column)
    return ((c >= F.lit(start.isoformat())) & (c < F.lit(end.isoformat()))) | (c < F.lit("0"))


def extract_date_range(lines: DataFrame, start, end) -> DataFrame:
    """Lines whose bill day lies in [start, end), with their one-day slice."""
    start, end = _day(start), _day(end)
    if start >= end:
        return lines.limit(0).withColumn("slice_start", F.lit(None).cast("date")).withColumn(
            "slice_end", F.lit(None).cast("date"))
    candidates = once(lines.filter(bill_day_prefilter(start, end)), slice_start=dates.bill_day("billdate"))
    return (
        candidates.filter((F.col("slice_start") >= F.lit(start)) & (F.col("slice_start") < F.lit(end)))
        .withColumn("slice_end", F.date_add("slice_start", 1))
    )


def extract_after_offset(rows: DataFrame, offset: int = 0, key: str = "row_offset",
                         next_col: str = "next_offset") -> DataFrame:
    """Rows with ``key`` greater than ``offset``, each carrying the next offset.

    The next offset is the greatest key returned, attached through a scalar
    subquery (one aggregate job), so no window gathers the rows.
    """
    after = rows.filter(F.col(key) > F.lit(offset))
    top = after.select(F.max(key)).scalar()
    return after.withColumn(next_col, top)


def extract_site_days(lines: DataFrame, backlog: DataFrame, day_col: str = "load_day") -> DataFrame:
    """Lines of each (site, day) in the backlog; a line is returned once.

    The backlog (sites x days) is broadcast when its size allows; the lines
    are pre-filtered on the raw text from the earliest backlog day on.
    """
    first = backlog.select(F.min("day")).first()[0]
    if first is None:
        return lines.limit(0).withColumn(day_col, F.lit(None).cast("date"))
    keys = backlog.select(F.col("site_code").alias("__site"), F.col("day").alias("__day")).distinct()
    far = dt.date(9999, 12, 31)
    candidates = once(lines.filter(bill_day_prefilter(first, far)), **{day_col: dates.bill_day("billdate")})
    side = small_side(keys)
    cond = (candidates["admsite_code"].cast("string") == side["__site"]) & (candidates[day_col] == side["__day"])
    return candidates.join(side, cond, "left_semi")
