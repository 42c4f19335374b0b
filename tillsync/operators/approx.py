"""Approximate aggregates with stated error bounds, all mergeable partial aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.operators.reports import normalized_division, with_bill_day


def distinct_cards_per_site(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct loyalty cards per (site, month) with HyperLogLog++.

    A relative standard deviation of 1% keeps estimates well inside 5%;
    small counts fall in the sketch's exact linear-counting range.
    """
    return (
        with_bill_day(lines)
        .groupBy("admsite_code", F.trunc("bill_day", "month").alias("month"))
        .agg(F.approx_count_distinct("lpcardno", rsd).alias("cards"))
    )


def amount_quantiles(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of saleamt per normalized division.

    ``percentile_approx`` merges quantile summaries across tasks; an accuracy
    of 10,000 bounds the rank error by n / 10,000, far inside 1% of n.
    """
    q = F.percentile_approx("saleamt", [0.5, 0.9, 0.99], accuracy)
    return (
        lines.filter(F.col("saleamt").isNotNull())
        .groupBy(normalized_division().alias("division"))
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
        .select("division", "lines", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                F.col("__q")[2].alias("p99"))
    )


def heavy_items(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Items holding at least ``share`` of all lines, with their line counts.

    Counting per item is a partial aggregate (one running count per item
    and task), so its result is exact and cheap; the total comes from a
    scalar subquery.
    """
    total = lines.select(F.count(F.lit(1))).scalar()
    per_item = lines.groupBy("icode").agg(F.count(F.lit(1)).alias("lines"))
    return per_item.filter(F.col("lines") >= total * F.lit(share))
