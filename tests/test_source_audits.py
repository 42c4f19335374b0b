"""Audits of landed responses against plain-Python versions: keys, open requests, repeated members."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests import brute
from tests import made_up as mu
from tillsync.plans import landed as jobs
from tillsync.plans import loads
from tillsync.plans.warehouse import Warehouse
from tillsync.sinks import loadlog
from tillsync.sources.tables import read_table

KINDS = {type(None): "null", bool: "boolean", str: "string", int: "number", float: "number", list: "array", dict: "object"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def accepted(response: dict) -> bool:
    return bool(response["array"]) and response["offset_value"] is not None and response["offset_value"] > response["request_offset"]


def test_payload_keys(spark, tables):
    elements, seen = Counter(), defaultdict(dict)
    for table in ("api_responses", "master_pages"):
        for r in brute.load_responses(tables, table):
            rows = r["array"] or []
            if r["kind"] == "site":
                rows = [x for part in rows if isinstance(part, dict) for x in part.get("result") or []]
            for key, value in ((k, v) for row in rows if isinstance(row, dict) for k, v in row.items()):
                elements[r["dataset"], key, KINDS[type(value)]] += 1
                seen[r["dataset"], key, KINDS[type(value)]][table, r["response_id"]] = r["received_at"].replace(tzinfo=None)
    expected = {(*k, n, len(seen[k]), min(seen[k].values()), max(seen[k].values())) for k, n in elements.items()}
    assert set(map(tuple, jobs.audit_payload_keys(spark, tables).collect())) == expected


def test_keys_that_stand_twice_in_an_element(spark, tmp_path):
    # A made-up element with one key under two types, and an object that repeats a key.
    text = b'[{"a": 1, "a": "x", "a": 2.5, "b": {"c": 1, "c": 2}, "d": null}, {"a": 3}, 7]'
    response = mu.day_response(1, "sales", dt.date(2024, 1, 1), None, body=brute.openssl_encrypt(text, mu.SECRET))
    folder = mu.write_tables(str(tmp_path / "t"), [response, response])
    page = {k: v for k, v in mu.page_response(2, "sites", 0, 0, [{"b": [1]}]).items() if k in (
        "response_id", "dataset", "request_offset", "http_status", "body", "received_at")}
    pq.write_table(pq.read_table(f"{folder}/api_responses.parquet").schema.empty_table().select(list(page)).from_pylist([page]),
                   f"{folder}/master_pages.parquet")
    found = {tuple(r)[:5] for r in jobs.audit_payload_keys(spark, folder).collect()}
    assert found == {("sales", "a", "number", 2, 1), ("sales", "a", "string", 1, 1), ("sales", "b", "object", 1, 1),
                     ("sales", "d", "null", 1, 1), ("sites", "b", "array", 1, 1)}


def test_open_requests(spark, tables):
    failed, good = defaultdict(list), {}
    for r in brute.load_responses(tables):
        for site in set(r["site_codes"] or [None]):
            request = (r["dataset"], r["kind"], r["start_date"], r["end_date"], r["request_offset"], site)
            if r["reason"]:
                failed[request].append(r["received_at"])
            else:
                good[request] = max(r["received_at"], good.get(request, r["received_at"]))
    expected = {k for k, times in failed.items() if k not in good or good[k] <= max(times)}
    rows = jobs.requests_to_repeat(spark, tables).collect()
    assert {(*r[:5], site) for r in rows for site in r["site_codes"] or [None]} == expected and expected
    assert len(rows) == len({k[:5] for k in expected})


def test_repeated_requests_free_the_cursor(spark, tmp_path):
    day, at = dt.date(2020, 1, 9), lambda n: {"received_at": dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)}
    landing = [mu.day_response(1, "sales", day, [], status=502) | at(1),
               mu.day_response(2, "sales", day + dt.timedelta(days=1), [mu.line()]) | at(1),
               mu.page_response(3, "items", 5, 6, [], status=502) | at(1), mu.page_response(4, "items", 5, 6, [{"itemcode": "I"}]) | at(2),
               mu.site_response(5, day, [], codes=("1", "2")) | at(1) | {"http_status": 502},
               mu.site_response(6, day, [{"site_code": ["1"]}], codes=("1",)) | at(2)]
    wh, folder = Warehouse(str(tmp_path / "wh")), mu.write_tables(str(tmp_path / "t"), landing)
    state = read_table(spark, folder, "sync_state")
    open_ = {(r["kind"], r["start_date"], tuple(r["site_codes"] or ())) for r in jobs.requests_to_repeat(spark, folder).collect()}
    assert open_ == {("day", day, ()), ("site", day, ("2",))}
    loads.load_days(spark, folder, wh, "sales", day, day + dt.timedelta(days=2))
    assert loadlog.date_cursor(spark, state, wh.root, "sales") == day
    answers = [mu.day_response(7, "sales", day, [mu.line()]) | at(3), mu.site_response(8, day, [{"site_code": ["2"]}], codes=("2",)) | at(3)]
    folder = mu.write_tables(str(tmp_path / "answered"), landing + answers)
    assert jobs.requests_to_repeat(spark, folder).isEmpty()
    loads.load_days(spark, folder, wh, "sales", day, day + dt.timedelta(days=1))
    assert loadlog.date_cursor(spark, state, wh.root, "sales") == day + dt.timedelta(days=2)


def test_stale_customer_pages(spark, tables):
    pages = [r for r in brute.load_responses(tables, "master_pages") if r["dataset"] == "customers" and accepted(r)]
    first = {}
    rows = [(m["code"], m["row_offset"]) for m in pq.read_table(f"{tables}/loyalty_members.parquet").to_pylist()]
    for code, offset in rows + [(e.get("code"), e["row_offset"]) for p in pages for e in p["array"]]:
        first[code] = min(offset, first.get(code, offset))
    expected = set()
    for p in pages:
        repeats = [e["code"] for e in p["array"] if e.get("code") is not None and e["row_offset"] > first[e["code"]]]
        if repeats:
            expected.add((p["response_id"], p["request_offset"], len(p["array"]), len(repeats), len(set(repeats))))
    assert expected and set(map(tuple, jobs.stale_customer_pages(spark, tables).collect())) == expected


def test_sites_store_holds_every_key(spark, tables):
    pages = [r for r in brute.load_responses(tables, "master_pages") if r["dataset"] == "sites" and accepted(r)]
    elements = [e for p in pages for e in p["array"]]
    latest = {e["site_code"]: e for e in sorted(elements, key=lambda e: e["row_offset"])}
    found = loads.sync_sites_inferred(spark, tables)
    assert found.columns == sorted({"id"} | {k for e in elements for k in e})
    text = {n for n, t in found.dtypes if t == "string"}
    rows = found.collect()
    assert len({r["id"] for r in rows}) == len(rows) == len(latest)
    for row in rows:
        for key in set(found.columns) - {"id"}:
            value = latest[row["site_code"]].get(key)
            assert row[key] == (str(value) if key in text and value is not None else value)
