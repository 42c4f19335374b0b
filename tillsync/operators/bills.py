"""Bill details: one sales line per bill, chosen deterministically.

A bill is identified by its day, bill time, bill number and site.  The bill
detail is the line that is least by the detail columns (nulls first, text
by code point); amounts are that line's, never sums.  The choice is a
``row_number() = 1`` over the bill key, which Spark plans as a group limit
applied before and after the shuffle, so only one candidate line per bill
and map task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsync.functions import dates

# Columns that decide which line of a bill is kept, in order.
DETAIL_ORDER = ["division", "section", "department", "cat1", "icode",
                "saleamt", "netamt", "billyear", "date"]
# Columns of a bill-detail index document.
DETAIL_COLUMNS = ["admsite_code", "division", "section", "department", "cat1",
                  "icode", "saleamt", "netamt", "billyear", "date"]


def least_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str] = DETAIL_ORDER) -> DataFrame:
    """Keep the row of each key group that is least by ``order``, nulls first."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("__pick", F.row_number().over(w)).filter(F.col("__pick") == 1).drop("__pick")


def with_bill_time(lines: DataFrame) -> DataFrame:
    """Add bill_day, the parsed bill time ``ts`` and its day key ``date``."""
    return (
        lines.withColumn("bill_day", dates.bill_day("billdate"))
        .withColumn("ts", dates.bill_time("billdate"))
        .withColumn("date", dates.day_text("ts"))
    )


def dedupe_bills(lines: DataFrame) -> DataFrame:
    """One line per (bill_day, bill time, billno, site), with the bill time as billdate."""
    timed = with_bill_time(lines).select(
        "bill_day", F.col("ts").alias("billdate"), "billno", "admsite_code",
        *DETAIL_ORDER,
    )
    picked = least_per_group(timed, ["bill_day", "billdate", "billno", "admsite_code"])
    return picked.select("bill_day", "billdate", "billno", "admsite_code", "division", "section",
                         "department", "cat1", "icode", "saleamt", "netamt", "billyear", "date")


def project_bill_details(bills: DataFrame) -> DataFrame:
    """The bill-detail index document: the detail columns, without the bill number."""
    return bills.select(*DETAIL_COLUMNS)


def bill_details_by_load_day(rows: DataFrame, day_col: str = "start_date") -> DataFrame:
    """Bill details of loaded rows, bills keyed within their load day."""
    timed = with_bill_time(rows)
    picked = least_per_group(timed, [day_col, "ts", "billno", "admsite_code"])
    return project_bill_details(picked)
