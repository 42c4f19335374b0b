"""Small made-up source tables for edge-case tests (none of it is real data)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tests import brute

SECRET = brute.SECRET

LANDED_SCHEMA = pa.schema([
    ("response_id", pa.int64()), ("dataset", pa.string()), ("kind", pa.string()),
    ("start_date", pa.date32()), ("end_date", pa.date32()), ("request_offset", pa.int64()),
    ("site_codes", pa.list_(pa.string())), ("http_status", pa.int32()), ("body", pa.string()),
    ("received_at", pa.timestamp("us", tz="UTC")),
])


def sealed(value) -> str:
    return brute.openssl_encrypt(json.dumps(value).encode(), SECRET)


def day_response(rid, dataset, day, rows, status=200, body=None):
    return dict(response_id=rid, dataset=dataset, kind="day", start_date=day,
                end_date=day + dt.timedelta(days=1), request_offset=None, site_codes=None, http_status=status,
                body=body if body is not None else sealed(rows),
                received_at=dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))


def page_response(rid, dataset, request_offset, offset_value, rows, status=200):
    body = json.dumps({"value": sealed(rows), "offset_value": offset_value})
    return dict(response_id=rid, dataset=dataset, kind="offset", start_date=None, end_date=None,
                request_offset=request_offset, site_codes=None, http_status=status, body=body,
                received_at=dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))


def site_response(rid, day, parts, codes=("1001",)):
    return dict(response_id=rid, dataset="site_sales", kind="site", start_date=day,
                end_date=day + dt.timedelta(days=1), request_offset=None, site_codes=list(codes),
                http_status=200, body=sealed(parts), received_at=dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))


def line(billno="B1", billdate="2020-01-09 10:11:12", site=1001, **over):
    row = dict(billdate=billdate, billno=billno, admsite_code=site, billyear=2020, division="D", section="S",
               department="P", cat1="C1", cat2="C2", icode="I1", barcode="X", lpcardno="L1", saleamt=10.0,
               netamt=9.0, promoamt=1.0, toataldiscountamt=2.0, loyaltydiscount=3.0)
    row.update(over)
    return row


def write_tables(folder: str, responses: list[dict] | None, state: list[tuple] | None = None,
                 cursors: list[tuple] | None = None) -> str:
    """Write the made-up tables; ``responses=None`` leaves the landed table to the test."""
    os.makedirs(folder, exist_ok=True)
    if responses is not None:
        pq.write_table(pa.Table.from_pylist(responses, schema=LANDED_SCHEMA), f"{folder}/api_responses.parquet")
    state = state or [("sales", "09-Jan-20", None), ("collections", "09-Jan-20", None),
                      ("customers", None, 0), ("sites", None, None), ("items", None, 0)]
    pq.write_table(pa.Table.from_pylist([dict(dataset=d, final_date=f, last_offset=o) for d, f, o in state],
                                        schema=pa.schema([("dataset", pa.string()), ("final_date", pa.string()),
                                                          ("last_offset", pa.int64())])),
                   f"{folder}/sync_state.parquet")
    cursors = cursors or [(1, "1001", dt.date(2020, 1, 9))]
    pq.write_table(pa.Table.from_pylist([dict(id=i, site_code=s, final_date=d) for i, s, d in cursors],
                                        schema=pa.schema([("id", pa.int32()), ("site_code", pa.string()),
                                                          ("final_date", pa.date32())])),
                   f"{folder}/site_cursors.parquet")
    return folder
