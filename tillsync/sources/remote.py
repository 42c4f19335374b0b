"""Fetching responses from the source API on the executors, and landing them.

Requests are generated as a table by Spark (one row per day of a fact
dataset, per day of a lagging-site batch, or per offset page), spread over
tasks, and sent by a caller-supplied ``fetch`` function inside
``mapInPandas``, so requests run in parallel on the executors instead of
one after another on one machine.  The replies are appended to the landed
response table, which the loads read like any other landed data: a later
failure never calls the API again.

``fetch(request: dict) -> (http_status, body)`` receives the request fields
(``dataset``, ``kind``, ``start_date``, ``end_date``, ``request_offset``,
``site_codes``) and returns the reply as received.  Offset pages are serial
by nature (each offset comes from the previous reply), so an offset request
asks for one page.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDED_DDL = ("response_id bigint, dataset string, kind string, start_date date, end_date date, "
              "request_offset bigint, site_codes array<string>, http_status int, body string, "
              "received_at timestamp")
REQUEST_COLUMNS = ("dataset", "kind", "start_date", "end_date", "request_offset", "site_codes")
_FETCHED_DDL = ("dataset string, kind string, start_date date, end_date date, request_offset bigint, "
                "site_codes array<string>, http_status int, body string, received_at timestamp")

Fetch = Callable[[dict], tuple[int, str]]


def day_requests(spark: SparkSession, dataset: str, start: dt.date, end: dt.date) -> DataFrame:
    """One request per calendar day of [start, end); none when start >= end."""
    if start >= end:
        return spark.createDataFrame([], "dataset string, kind string, start_date date, end_date date, "
                                         "request_offset bigint, site_codes array<string>")
    days = F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1))))
    return spark.range(1).select(days.alias("start_date")).select(
        F.lit(dataset).alias("dataset"), F.lit("day").alias("kind"), "start_date",
        F.date_add("start_date", 1).alias("end_date"), F.lit(None).cast("bigint").alias("request_offset"),
        F.lit(None).cast("array<string>").alias("site_codes"))


def site_day_requests(backlog: DataFrame, dataset: str = "site_sales") -> DataFrame:
    """One request per backlog day, listing the lagging sites of that day in code order."""
    per_day = backlog.groupBy(F.col("day").alias("start_date")).agg(
        F.array_sort(F.collect_set("site_code")).alias("site_codes"))
    return per_day.select(F.lit(dataset).alias("dataset"), F.lit("site").alias("kind"), "start_date",
                          F.date_add("start_date", 1).alias("end_date"),
                          F.lit(None).cast("bigint").alias("request_offset"), "site_codes")


def offset_request(spark: SparkSession, dataset: str, offset: int) -> DataFrame:
    """The request for the page after ``offset``."""
    return spark.createDataFrame(
        [(dataset, "offset", None, None, int(offset), None)],
        "dataset string, kind string, start_date date, end_date date, request_offset bigint, "
        "site_codes array<string>")


def fetch_responses(requests: DataFrame, fetch: Fetch, partitions: int | None = None) -> DataFrame:
    """Send every request through ``fetch`` on the executors; one landed row each.

    The response id hashes the request and its receive time, so a landed
    reply keeps its id while a later re-fetch of the same request gets a new
    one.
    """
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism

    def run(batches):
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for request in pdf.to_dict("records"):
                status, body = fetch(request)
                statuses.append(int(status))
                bodies.append(body)
                times.append(pd.Timestamp.now(tz="UTC").tz_localize(None))
            out = pdf.copy()
            out["http_status"] = statuses
            out["body"] = bodies
            out["received_at"] = times
            yield out

    fetched = requests.select(*REQUEST_COLUMNS).repartition(n).mapInPandas(run, _FETCHED_DDL)
    rid = F.xxhash64("dataset", "kind", "start_date", "request_offset", "site_codes", "received_at")
    return fetched.select(rid.alias("response_id"), *[c for c in fetched.columns])


def land(responses: DataFrame, path: str) -> None:
    """Append replies to the landed response table, partitioned by dataset."""
    responses.select(*[c.split()[0] for c in LANDED_DDL.split(", ")]).write.mode("append").partitionBy(
        "dataset").parquet(path)
