"""Daily CSV archive and dated CSV exports."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.sinks.csv import CSV_OPTIONS


def archive_daily_csv(df: DataFrame, root: str, day_col: str, keep_day_col: bool = False) -> None:
    """Write one CSV file with a header per day under root/year=Y/month=M/day=D.

    Rows are hash-partitioned by day so each day is written by one task as
    one file, and dynamic partition overwrite replaces exactly the days
    present in ``df``: writing a day again replaces it, other days stay.
    """
    out = df.withColumn("__archive_day", F.col(day_col))
    if not keep_day_col:
        out = out.drop(day_col)
    day = F.col("__archive_day")
    out = (out.withColumn("year", F.year(day)).withColumn("month", F.month(day))
           .withColumn("day", F.dayofmonth(day)).drop("__archive_day"))
    (out.repartition("year", "month", "day").write.options(**CSV_OPTIONS)
     .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month", "day")
     .mode("overwrite").csv(root))


def export_csv_snapshot(df: DataFrame, root: str, run_date) -> str:
    """Write the table as CSV under root/<run date>; fail if that folder exists."""
    path = posixpath.join(root, run_date.isoformat())
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)
    return path
