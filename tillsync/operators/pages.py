"""Judging landed responses: accepted pages, empty days, presence gate, audits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsync import session
from tillsync.sources import landed


def page_accepted():
    """An offset page is accepted when it has rows and its offset advances."""
    return F.coalesce(
        (F.col("row_count") > 0) & (F.col("offset_value") > F.col("request_offset")), F.lit(False)
    )


def keep_advancing_pages(opened: DataFrame) -> DataFrame:
    # row_count needs only a status of 200 and rows that open to a JSON
    # array; a broken offset in the envelope does not hide the count.
    return opened.select(
        "response_id", "dataset", "request_offset", "offset_value", "row_count",
        page_accepted().alias("accepted"),
    )


def accepted_pages(opened: DataFrame) -> DataFrame:
    return opened.filter(page_accepted())


def audit_offset_ranges(opened: DataFrame) -> DataFrame:
    return accepted_pages(opened).select(
        "response_id", "dataset",
        F.col("request_offset").cast("string").alias("start_offset"),
        F.col("offset_value").cast("string").alias("last_offset"),
    )


def audit_daily_counts(opened: DataFrame) -> DataFrame:
    """Rows per (start_date, end_date) over loadable responses; empty days are absent."""
    return (
        landed.loadable(opened)
        .groupBy("start_date", "end_date")
        .agg(F.sum("row_count").alias("count"))
        .filter(F.col("count") > 0)
    )


def day_grid(spark, datasets: Sequence[str], start: dt.date, end: dt.date) -> DataFrame:
    """Every (dataset, day) in [start, end), generated on the executors."""
    if start >= end:
        return spark.createDataFrame([], "dataset string, day date")
    days = F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1))))
    names = F.explode(F.array(*[F.lit(d) for d in datasets]))
    return spark.range(1).select(names.alias("dataset")).select("dataset", days.alias("day"))


def split_empty_days(opened: DataFrame, grid: DataFrame) -> DataFrame:
    """Requested (dataset, day) pairs that delivered no rows, with response counts."""
    per_day = opened.groupBy("dataset", F.col("start_date").alias("day")).agg(
        F.count_if(F.col("reason").isNull()).alias("valid_responses"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected_responses"),
        F.sum(F.when(F.col("reason").isNull(), F.col("row_count"))).alias("__rows"),
    )
    joined = grid.join(per_day, ["dataset", "day"], "left")
    return joined.filter(F.coalesce(F.col("__rows"), F.lit(0)) == 0).select(
        "dataset", "day",
        F.coalesce(F.col("valid_responses"), F.lit(0)).alias("valid_responses"),
        F.coalesce(F.col("rejected_responses"), F.lit(0)).alias("rejected_responses"),
    )


def gate_on_site_presence(opened: DataFrame) -> DataFrame:
    return landed.loadable(opened).select("response_id", "start_date", landed.site_presence(opened).alias("kept"))


def reject_bad_payloads(opened: DataFrame) -> DataFrame:
    return opened.filter(F.col("reason").isNotNull()).select(
        "response_id", "dataset", "kind", "start_date", "request_offset", "received_at", "reason")


def chosen_pages(opened: DataFrame) -> DataFrame:
    """Per request offset, the accepted page a one-page run would take.

    Several accepted pages for one offset: the greatest offset_value, then
    the least response_id.
    """
    w = Window.partitionBy("request_offset").orderBy(F.col("offset_value").desc(), F.col("response_id").asc())
    return (accepted_pages(opened).select("response_id", "request_offset", "offset_value")
            .withColumn("__pick", F.row_number().over(w)).filter(F.col("__pick") == 1).drop("__pick"))


def drain_offset_chain(opened: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Walk each offset chain from its start as repeated one-page runs would.

    Starts are request offsets that no page returns as its offset_value;
    from an offset the chain takes the chosen accepted page and moves to its
    offset_value.  The walk uses pointer doubling: jump tables ``J[k]`` map
    an offset to the offset 2^k pages ahead (built by self-joins until one
    is empty), then every start is expanded through the jumps in descending
    order, which reaches each offset of its chain exactly once with its
    distance.  That is O(log L) joins for chains of L pages instead of one
    job per page; offsets strictly increase along accepted pages, so there
    are no cycles.  Every level is checkpointed to the shared work folder.
    Returns the (response_id, step) of every page taken and the final
    cursor of each chain.
    """
    session.work_root(opened.sparkSession)  # checkpoints go to the shared work folder
    pages = chosen_pages(opened).checkpoint()
    returned = opened.select(F.col("offset_value").alias("request_offset")).filter(
        F.col("request_offset").isNotNull())
    starts = (opened.select("request_offset").filter(F.col("request_offset").isNotNull()).distinct()
              .join(returned, "request_offset", "left_anti"))
    jumps = [pages.select(F.col("request_offset").alias("node"), F.col("offset_value").alias("ahead"))]
    while True:
        a, b = jumps[-1].alias("a"), jumps[-1].alias("b")
        longer = a.join(b, F.col("a.ahead") == F.col("b.node")).select(
            F.col("a.node").alias("node"), F.col("b.ahead").alias("ahead")).checkpoint()
        if longer.isEmpty():
            break
        jumps.append(longer)
    reached = starts.select(F.col("request_offset").alias("chain_start"),
                            F.col("request_offset").alias("node"), F.lit(0).alias("dist")).checkpoint()
    for k in reversed(range(len(jumps))):
        hop = reached.join(jumps[k], "node").select(
            "chain_start", F.col("ahead").alias("node"), (F.col("dist") + F.lit(2 ** k)).alias("dist"))
        reached = reached.unionByName(hop).checkpoint()
    taken = reached.join(pages, reached["node"] == pages["request_offset"]).select(
        "response_id", (F.col("dist") + 1).cast("int").alias("step"))
    last = Window.partitionBy("chain_start").orderBy(F.col("dist").desc())
    ends = (reached.withColumn("__last", F.row_number().over(last)).filter(F.col("__last") == 1)
            .select("chain_start", F.col("node").alias("final_cursor")))
    return taken, ends
