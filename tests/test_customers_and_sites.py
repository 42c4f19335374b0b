"""Linked members, site histories, forecasts and backfilled columns against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import brute
from tests import made_up as mu
from tillsync.operators import links
from tillsync.operators.forecast import forecast_site_sales
from tillsync.plans import analysis, loads, members
from tillsync.plans.warehouse import Warehouse
from tillsync.sinks import keyed
from tillsync.sources import landed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def people(rows: list[dict]) -> list[tuple]:
    """Each row with its person, by merging groups that share a value."""
    group = {r["row_offset"]: {r["row_offset"]} for r in rows}
    first: dict[tuple, int] = {}
    for r in rows:
        values = {k: r[k] for k in ("code", "lpcardno", "phone")} | {"email": (r["email"] or "").strip().lower()}
        for value in ((k, v) for k, v in values.items() if v and v.strip()):
            a, b = group[r["row_offset"]], group[first.setdefault(value, r["row_offset"])]
            if a is not b:
                a |= b
                group.update(dict.fromkeys(b, a))
    size, codes = Counter(), defaultdict(set)
    for r in rows:
        person = min(group[r["row_offset"]])
        size[person] += 1
        codes[person] |= {r["code"]} - {None}
    return sorted(((r["row_offset"], r["code"], p := min(group[r["row_offset"]]), size[p], len(codes[p])) for r in rows), key=repr)


def test_linked_members(spark, tables):
    rows = pq.read_table(f"{tables}/loyalty_members.parquet").to_pylist()
    found = sorted(map(tuple, members.link_member_identities(spark, tables).collect()), key=repr)
    assert found == people(rows)
    assert any(r[3] > 1 for r in found)


def test_a_long_chain_of_members(spark):
    rows = [dict(row_offset=i, code=f"C{i}", lpcardno=" ", phone=f"P{i // 2}", email=f" M{(i + 1) // 2}@x ".upper() if i % 3 else f"m{(i + 1) // 2}@x")
            for i in range(60)] + [dict(row_offset=99, code="P1", lpcardno=" ", phone=None, email="")]
    df = spark.createDataFrame(rows, "row_offset long, code string, lpcardno string, phone string, email string")
    found = sorted(map(tuple, links.same_person(df).collect()), key=repr)
    assert found == people(rows)
    assert {r[2] for r in found} == {0, 99}


def site_versions(pages: list[dict]) -> list[tuple]:
    states = ("site_name", "city", "zone", "status", "opened_on")
    sites = defaultdict(list)
    for p in pages:
        if p["array"] and p["offset_value"] is not None and p["offset_value"] > p["request_offset"]:
            for e in p["array"]:
                sites[e["site_code"]].append((e["row_offset"], tuple(e.get(s) for s in states), p["received_at"].replace(tzinfo=None)))
    rows = []
    for site, sent in sites.items():
        sent.sort(key=lambda e: e[0])
        starts = [e for i, e in enumerate(sent) if not i or sent[i - 1][1] != e[1]]
        for i, (offset, state, at) in enumerate(starts):
            rows.append((site, i + 1, *state, offset, starts[i + 1][0] if i + 1 < len(starts) else None, at))
    return sorted(rows, key=repr)


def test_site_history_page_by_page(spark, tables, tmp_path):
    expected = site_versions([r for r in brute.load_responses(tables, "master_pages") if r["dataset"] == "sites"])
    assert any(r[1] > 1 for r in expected)
    assert sorted(map(tuple, loads.site_history(spark, tables).collect()), key=repr) == expected
    landing = pq.read_table(f"{tables}/master_pages.parquet")
    offsets = sorted({r["request_offset"] for r in landing.to_pylist() if r["dataset"] == "sites"})
    wh, third = Warehouse(str(tmp_path / "wh")), len(offsets) // 3
    for part, until in enumerate((offsets[third], offsets[2 * third], offsets[-1] + 1)):
        folder = tmp_path / f"part{part}"
        folder.mkdir()
        pq.write_table(pa.Table.from_pylist([r for r in landing.to_pylist() if r["request_offset"] < until], landing.schema),
                       folder / "master_pages.parquet")
        history = loads.load_site_history(spark, str(folder), wh)
    assert sorted(map(tuple, history.collect()), key=repr) == expected
    # Loading pages again changes nothing.
    assert sorted(map(tuple, loads.load_site_history(spark, tables, wh, from_offset=0).collect()), key=repr) == expected
    assert keyed.read_table(spark, wh.target("rejects", "site_history")).count() > 0


def test_forecast_beats_last_week(spark, tables):
    as_of = dt.date(2024, 12, 4)
    sold = defaultdict(float)
    for r in analysis.reports.daily_site_sales(spark.read.parquet(f"{tables}/pos_lines.parquet")).collect():
        sold[r["admsite_code"], r["bill_day"]] += r["netamt"]
    rows = analysis.forecast_site_sales(spark, tables).collect()
    assert {(r["admsite_code"], r["day"]) for r in rows} == {
        (site, as_of + dt.timedelta(days=i)) for site in {s for s, d in sold if d < as_of} for i in range(28)}
    error = lambda guess: sum((guess(r) - sold[r["admsite_code"], r["day"]]) ** 2 for r in rows)
    last_week = lambda r: sold[r["admsite_code"], r["day"] - dt.timedelta(days=7 * ((r["day"] - as_of).days // 7 + 1))]
    assert error(lambda r: r["forecast_netamt"]) <= 0.8 * error(last_week)
    actual = sum(sold[r["admsite_code"], r["day"]] for r in rows)
    assert abs(sum(r["forecast_netamt"] for r in rows) - actual) <= 0.4 * actual


def test_forecast_of_new_and_closed_sites(spark):
    day = dt.date(2024, 12, 4)
    lines = [(1, str(day - dt.timedelta(days=i)), 10.0) for i in range(1, 15)] + [(2, "2023-01-01", 5.0), (3, str(day), 9.0), (1, "N/A", 7.0)]
    found = forecast_site_sales(spark.createDataFrame(lines, "admsite_code long, billdate string, netamt double"), day).collect()
    assert {(r["admsite_code"], round(r["forecast_netamt"], 6)) for r in found} == {(1, 10.0), (2, 0.0)} and len(found) == 56


def test_backfilled_column(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    # Made-up lines: equal ones with different notes, a note sent as a number, and an explicit null.
    sent = [mu.line(), mu.line(note="b"), mu.line(note="a"), mu.line(note="a"), mu.line(billno="B2", note=7), mu.line(billno="B3", note=None, till=1)]
    folder = mu.write_tables(str(tmp_path / "t"), [mu.day_response(1, "sales", day, sent), mu.day_response(2, "sales", day, [], status=502)])
    wh = Warehouse(str(tmp_path / "wh"))
    before = loads.load_days(spark, folder, wh, "sales", day, day + dt.timedelta(days=1)).rows.collect()
    filled = loads.backfill_sales_column(spark, folder, wh, "note").collect()
    assert sorted(tuple(r)[:-1] for r in filled) == sorted(map(tuple, before))
    assert Counter((r["billno"], r["note"]) for r in filled) == Counter(
        {("B1", None): 1, ("B1", "b"): 1, ("B1", "a"): 2, ("B2", "7"): 1, ("B3", None): 1})
    versions = len(keyed.live_versions(spark, wh.target("store", "sales")))
    assert sorted(map(repr, loads.backfill_sales_column(spark, folder, wh, "note").collect())) == sorted(map(repr, filled))
    assert len(keyed.live_versions(spark, wh.target("store", "sales"))) == versions
    unstored = spark.read.json(f"{wh.path('audit', 'sales', 'unstored_keys')}/*").collect()
    assert {tuple(r) for r in unstored} == {(1, "till")}


def test_backfill_of_all_landed_days(spark, tables, tmp_path):
    wh = Warehouse(str(tmp_path / "wh"))
    opened = landed.landed(spark, tables, mu.SECRET, "sales", "day", "start_date is not null")
    keyed.write_to(loads.sales_batch(opened), wh.target("store", "sales"), ["id"], "load_day", unique_keys=True)
    rows = loads.backfill_sales_column(spark, tables, wh, "terminal_note").collect()
    expected = Counter((r["start_date"], e["billno"], e.get("terminal_note")) for r in brute.load_responses(tables)
                       if r["dataset"] == "sales" and r["kind"] == "day" and r["start_date"] for e in r["array"] or [])
    assert Counter((r["load_day"], r["billno"], r["terminal_note"]) for r in rows) == expected
    assert any(note for _, _, note in expected) and len({r["id"] for r in rows}) == len(rows)
