"""Fetching on the executors and landing: a made-up source stands in for the API."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tests import brute
from tests import made_up as mu
from tillsync.plans import loads
from tillsync.sources import remote


def fake_fetch(request):
    """A made-up source: two lines a day, an outage on 10 January."""
    day = request["start_date"]
    if day == dt.date(2020, 1, 10):
        return 502, "<html>502 Bad Gateway</html>"
    rows = [mu.line(billno=f"B{day.day}-{i}", billdate=f"{day.isoformat()} 10:00:0{i}") for i in range(2)]
    return 200, brute.openssl_encrypt(json.dumps(rows).encode(), brute.SECRET)


def test_day_requests_cover_the_range(spark):
    reqs = remote.day_requests(spark, "sales", dt.date(2020, 2, 28), dt.date(2020, 3, 1)).collect()
    assert sorted(r["start_date"] for r in reqs) == [dt.date(2020, 2, 28), dt.date(2020, 2, 29)]
    assert remote.day_requests(spark, "sales", dt.date(2020, 3, 1), dt.date(2020, 3, 1)).count() == 0


def test_site_day_requests_list_lagging_sites(spark):
    backlog = spark.createDataFrame([("1002", dt.date(2020, 1, 9)), ("1001", dt.date(2020, 1, 9)),
                                     ("1001", dt.date(2020, 1, 10))], "site_code string, day date")
    reqs = {r["start_date"]: r["site_codes"] for r in remote.site_day_requests(backlog).collect()}
    assert reqs == {dt.date(2020, 1, 9): ["1001", "1002"], dt.date(2020, 1, 10): ["1001"]}


def test_fetched_days_land_and_load(spark, tmp_path):
    tables = str(tmp_path / "tables")
    mu.write_tables(tables, None)
    landing = f"{tables}/api_responses.parquet"
    reqs = remote.day_requests(spark, "sales", dt.date(2020, 1, 9), dt.date(2020, 1, 12))
    remote.land(remote.fetch_responses(reqs, fake_fetch, partitions=3), landing)
    landed_rows = spark.read.parquet(landing)
    assert landed_rows.count() == 3 and landed_rows.select("response_id").distinct().count() == 3
    rows = loads.sync_sales(spark, tables, dt.date(2020, 1, 9), dt.date(2020, 1, 12))
    assert sorted(r["billno"] for r in rows.collect()) == ["B11-0", "B11-1", "B9-0", "B9-1"]
    assert landed_rows.filter(F.col("http_status") == 502).count() == 1
