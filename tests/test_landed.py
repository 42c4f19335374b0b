"""Landed-response jobs against a plain-Python statement of their results."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.compare import _rows
from tillsync.plans import landed as landed_jobs
from tillsync.plans import loads

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")
SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {request.param} tables")
    return tables_dir, brute.load_responses(tables_dir)


def same(df, expected: list[dict], columns: list[str] | None = None):
    columns = columns or df.columns
    got = _rows([r.asDict() for r in df.select(*columns).collect()], columns)
    want = _rows(expected, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first difference:\nspark  {a}\npython {b}"


def test_decrypt_payloads(spark, case):
    tables_dir, responses = case
    want = [dict(response_id=r["response_id"], dataset=r["dataset"], kind=r["kind"],
                 ok=r["plaintext"] is not None, plaintext=r["plaintext"]) for r in responses]
    same(landed_jobs.decrypt_payloads(spark, tables_dir), want)


def test_reject_bad_payloads(spark, case):
    tables_dir, responses = case
    want = [{k: r[k] for k in ("response_id", "dataset", "kind", "start_date", "request_offset", "received_at",
                               "reason")} for r in responses if r["reason"] is not None]
    same(landed_jobs.reject_bad_payloads(spark, tables_dir), want)


def test_json_to_rows(spark, case):
    tables_dir, responses = case
    want = []
    for r in responses:
        if r["dataset"] != "sales" or r["kind"] != "day" or r["plaintext"] is None:
            continue
        elements = r["json"] if isinstance(r["json"], list) else [r["json"]] if isinstance(r["json"], dict) else []
        for pos, e in enumerate(elements):
            want.append(dict(response_id=r["response_id"], pos=pos, start_date=r["start_date"],
                             **brute.sales_row(e, default_loyalty=False)))
    same(landed_jobs.json_to_rows(spark, tables_dir), want)


def test_default_missing_field(spark, case):
    tables_dir, responses = case
    want = [dict(response_id=r["response_id"], pos=pos, loyaltydiscount=brute.sales_row(e)["loyaltydiscount"])
            for r in responses if r["dataset"] == "sales" and r["kind"] == "day" and r["reason"] is None
            for pos, e in enumerate(r["array"])]
    same(landed_jobs.default_missing_field(spark, tables_dir), want)


def test_keep_columns(spark, case):
    tables_dir, responses = case
    want = [dict(response_id=r["response_id"], pos=pos,
                 **brute.typed(e, [("code", str), ("lpcardno", str)]))
            for r in responses if r["dataset"] == "customers" and r["kind"] == "offset" and r["reason"] is None
            for pos, e in enumerate(r["array"])]
    same(landed_jobs.keep_columns(spark, tables_dir), want)


def test_keep_advancing_pages_and_offset_audit(spark, case):
    tables_dir, responses = case
    pages = [r for r in responses if r["kind"] == "offset"]
    want = [dict(response_id=r["response_id"], dataset=r["dataset"], request_offset=r["request_offset"],
                 offset_value=r["offset_value"], row_count=r["row_count"],
                 accepted=r["reason"] is None and brute.accepted_page(r)) for r in pages]
    same(landed_jobs.keep_advancing_pages(spark, tables_dir), want)
    audit = [dict(response_id=r["response_id"], dataset=r["dataset"], start_offset=str(r["request_offset"]),
                  last_offset=str(r["offset_value"])) for r in pages if r["reason"] is None and brute.accepted_page(r)]
    same(landed_jobs.audit_offset_ranges(spark, tables_dir), audit)


def test_audit_daily_counts(spark, case):
    tables_dir, responses = case
    per_day = defaultdict(int)
    for r in responses:
        if r["dataset"] == "sales" and r["kind"] == "day" and r["reason"] is None:
            per_day[(r["start_date"], r["end_date"])] += r["row_count"]
    want = [dict(start_date=s, end_date=e, count=n) for (s, e), n in per_day.items() if n > 0]
    same(landed_jobs.audit_daily_counts(spark, tables_dir), want)


def test_split_empty_days(spark, case):
    tables_dir, responses = case
    days = [r for r in responses if r["kind"] == "day" and r["dataset"] in ("sales", "collections")]
    lo = min(r["start_date"] for r in days if r["start_date"] is not None)
    hi = max(r["start_date"] for r in days if r["start_date"] is not None)
    want = []
    d = lo
    while d <= hi:
        for ds in ("sales", "collections"):
            mine = [r for r in days if r["dataset"] == ds and r["start_date"] == d]
            valid = [r for r in mine if r["reason"] is None]
            if sum(r["row_count"] for r in valid) == 0:
                want.append(dict(dataset=ds, day=d, valid_responses=len(valid),
                                 rejected_responses=len(mine) - len(valid)))
        d += dt.timedelta(days=1)
    same(landed_jobs.split_empty_days(spark, tables_dir), want)


def test_gate_and_flatten_site_results(spark, case):
    tables_dir, responses = case
    sites = [r for r in responses if r["kind"] == "site" and r["reason"] is None]
    gate = [dict(response_id=r["response_id"], start_date=r["start_date"], kept=brute.site_kept(r["array"]))
            for r in sites]
    same(landed_jobs.gate_on_site_presence(spark, tables_dir), gate)
    flat = [dict(response_id=r["response_id"], part=part, pos=pos, start_date=r["start_date"],
                 **brute.sales_row(obj, default_loyalty=False))
            for r in sites for part, e in enumerate(r["array"]) if isinstance(e, dict)
            for pos, obj in enumerate(e.get("result") or [])]
    same(landed_jobs.flatten_site_results(spark, tables_dir), flat)


def test_bill_details_from_payloads(spark, case):
    tables_dir, responses = case
    groups = defaultdict(list)
    for r in responses:
        if r["dataset"] == "sales" and r["kind"] == "day" and r["reason"] is None:
            for e in r["array"]:
                row = brute.sales_row(e)
                ts = brute.bill_time(row["billdate"])
                row["date"] = ts.strftime("%Y-%m-%d") if ts else None
                groups[(r["start_date"], ts, row["billno"], row["admsite_code"])].append(row)
    order = ["division", "section", "department", "cat1", "icode", "saleamt", "netamt", "billyear", "date"]
    want = [brute.least(rows, order) for rows in groups.values()]
    same(landed_jobs.bill_details_from_payloads(spark, tables_dir), want,
         ["admsite_code"] + order)


def test_drain_offset_chain(spark, case):
    tables_dir, responses = case
    pages = [r for r in responses if r["dataset"] == "customers" and r["kind"] == "offset"]
    returned = {r["offset_value"] for r in pages if r["offset_value"] is not None}
    starts = {r["request_offset"] for r in pages if r["request_offset"] is not None} - returned
    accepted = [r for r in pages if r["reason"] is None and brute.accepted_page(r)]
    want = []
    for s in starts:
        c, step = s, 0
        while True:
            options = [r for r in accepted if r["request_offset"] == c]
            if not options:
                break
            page = sorted(options, key=lambda r: (-r["offset_value"], r["response_id"]))[0]
            step += 1
            for pos, e in enumerate(page["array"]):
                want.append(dict(response_id=page["response_id"], pos=pos, step=step,
                                 **brute.typed(e, [("code", str), ("lpcardno", str), ("row_offset", int)])))
            c = page["offset_value"]
    same(landed_jobs.drain_offset_chain(spark, tables_dir), want)


def _ids_ok(df):
    ids = [r[0] for r in df.select("id").collect()]
    assert all(UUID.match(i) for i in ids)
    assert len(set(ids)) == len(ids)


def test_sync_sales_whole_span(spark, case):
    tables_dir, responses = case
    lo, hi = loads.landed_day_span(spark, tables_dir, "sales")
    got = loads.sync_sales(spark, tables_dir, lo, hi)
    _ids_ok(got)
    same(got, brute.fact_rows(responses, "sales", lo, hi), loads.SALES_COLUMNS[1:])
    again = loads.sync_sales(spark, tables_dir, lo, hi)
    assert sorted(r[0] for r in got.select("id").collect()) == sorted(r[0] for r in again.select("id").collect())


def test_sync_collections_whole_span(spark, case):
    tables_dir, responses = case
    lo, hi = loads.landed_day_span(spark, tables_dir, "collections")
    got = loads.sync_collections(spark, tables_dir, lo, hi)
    _ids_ok(got)
    same(got, brute.fact_rows(responses, "collections", lo, hi), loads.COLLECTION_COLUMNS[1:])


def test_sync_dimensions(spark, case):
    tables_dir, responses = case

    def accepted(ds):
        return [r for r in responses if r["dataset"] == ds and r["kind"] == "offset" and r["reason"] is None
                and brute.accepted_page(r)]

    customers = loads.sync_customers(spark, tables_dir, 0)
    _ids_ok(customers)
    same(customers, [brute.typed(e, [("code", str), ("lpcardno", str)]) for r in accepted("customers")
                     for e in r["array"]], ["code", "lpcardno"])
    sites = loads.sync_sites(spark, tables_dir, 0)
    same(sites, [brute.typed(e, brute.SITE_FIELDS) for r in accepted("sites") for e in r["array"]],
         [n for n, _ in brute.SITE_FIELDS])
    items = loads.sync_items(spark, tables_dir, 0)
    want = []
    for r in accepted("items"):
        for e in r["array"]:
            t = brute.typed(e, [(k, str) for k, _ in brute.ITEM_MAP])
            want.append({new: t[old] for old, new in brute.ITEM_MAP})
    same(items, want)


def test_catch_up_and_merge(spark, case):
    tables_dir, responses = case
    got = loads.catch_up_site_sales(spark, tables_dir)
    _ids_ok(got)
    same(got, brute.catch_up_rows(responses, dt.date(2025, 1, 1)), loads.SALES_COLUMNS[1:])
    merged = loads.merge_overlapping_sales_loads(spark, tables_dir)
    _ids_ok(merged)
    cols = loads.SALES_COLUMNS[1:]

    def key(row):
        return tuple(_rows([row], cols)[0])

    a = Counter(key(r) for r in brute.fact_rows(responses, "sales"))
    b = Counter(key(r) for r in brute.catch_up_rows(responses))
    want_counts = {k: max(a[k], b[k]) for k in set(a) | set(b)}
    got_counts = Counter(key(r.asDict()) for r in merged.collect())
    assert got_counts == want_counts


def test_nightly_sync_all(spark, case):
    tables_dir, responses = case
    summary = defaultdict(lambda: [0, 0, 0])
    for r in responses:
        s = summary[r["dataset"]]
        if r["kind"] == "day":
            ok = r["reason"] is None
            rows = r["row_count"] if ok else 0
        elif r["kind"] == "offset":
            ok = r["reason"] is None and brute.accepted_page(r)
            rows = r["row_count"] if ok else 0
        else:
            ok = r["reason"] is None and brute.site_kept(r["array"])
            rows = sum(len(e.get("result") or []) for e in r["array"] if isinstance(e, dict)) if ok else 0
        s[0 if ok else 1] += 1
        s[2] += rows
    want = [dict(dataset=d, accepted=a, rejected=j, rows_loaded=n) for d, (a, j, n) in summary.items()]
    same(loads.nightly_sync_all(spark, tables_dir), want)


def test_replay_equals_one_clean_load(spark, case):
    tables_dir, _ = case
    lo, hi = loads.landed_day_span(spark, tables_dir, "sales")
    clean = loads.sync_sales(spark, tables_dir, lo, hi)
    replayed = loads.replay_sales_days(spark, tables_dir)
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, replayed.collect()))


def test_advance_site_cursors(spark, case):
    tables_dir, responses = case
    import pyarrow.parquet as pq

    latest = {}
    for r in responses:
        if r["kind"] != "site" or r["reason"] is not None or not brute.site_kept(r["array"]):
            continue
        for e in r["array"]:
            for code in (e.get("site_code") or []) if isinstance(e, dict) else []:
                if r["start_date"] is not None and (code not in latest or r["start_date"] > latest[code]):
                    latest[code] = r["start_date"]
    want = []
    for c in pq.read_table(f"{tables_dir}/site_cursors.parquet").to_pylist():
        nxt = latest.get(c["site_code"])
        nxt = nxt + dt.timedelta(days=1) if nxt else None
        moved = nxt if nxt and (c["final_date"] is None or nxt > c["final_date"]) else c["final_date"]
        want.append(dict(id=c["id"], site_code=c["site_code"], final_date=moved))
    same(loads.advance_site_cursors(spark, tables_dir), want)
