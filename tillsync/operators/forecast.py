"""Daily sales of the coming weeks from past ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.operators.reports import with_bill_day


def forecast_site_sales(lines: DataFrame, as_of: dt.date, horizon: int = 28, weeks: int = 13) -> DataFrame:
    """Expected net sales per site for each of ``horizon`` days from ``as_of``.

    A site's mean day of the last ``weeks`` weeks, or since its first sale if
    that is later, times how much all sites together sell on that day of the
    week.  A single site's days of the week vary too much to tell its own
    pattern.  A site without sales in these weeks is expected to sell nothing.
    """
    start = as_of - dt.timedelta(weeks=weeks)
    past = with_bill_day(lines.select("admsite_code", "billdate", "netamt")).filter(F.col("bill_day") < F.lit(as_of))
    recent = F.when(F.col("bill_day") >= F.lit(start), F.col("netamt"))
    days = F.least(F.date_diff(F.lit(as_of), F.min("bill_day")), F.lit(7 * weeks))
    sites = past.groupBy("admsite_code").agg((F.coalesce(F.sum(recent), F.lit(0.0)) / days).alias("mean_day"))
    # At most seven rows, on a grid of the days so that one without any sale counts too.
    sold = past.groupBy(F.weekday("bill_day").alias("weekday")).agg(F.sum(recent).alias("sold"))
    total = past.agg(F.sum(recent).alias("total"))
    ahead = F.explode(F.sequence(F.lit(as_of), F.lit(as_of + dt.timedelta(days=horizon - 1)))).alias("day")
    share = F.when(F.col("total") > 0, 7 * F.coalesce("sold", F.lit(0.0)) / F.col("total")).otherwise(1.0)
    calendar = (lines.sparkSession.range(1).select(ahead).withColumn("weekday", F.weekday("day"))
                .join(F.broadcast(sold), "weekday", "left").join(F.broadcast(total)).select("day", share.alias("share")))
    calendar = calendar.agg(F.collect_list(F.struct("day", "share")).alias("calendar"))
    return (sites.join(F.broadcast(calendar)).select("admsite_code", "mean_day", F.explode("calendar").alias("c"))
            .select("admsite_code", "c.day", (F.col("mean_day") * F.col("c.share")).alias("forecast_netamt")))
