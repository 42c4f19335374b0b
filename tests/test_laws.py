"""Stated error bounds and laws of jobs whose output is not fixed value by value."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tillsync.functions import dates
from tillsync.operators import cursors as cursor_ops
from tillsync.operators import shape
from tillsync.plans import cursors, lines, members
from tillsync.sources import extract


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def pos(spark, tables):
    return spark.read.parquet(os.path.join(tables, "pos_lines.parquet"))


def _bill_day(text):
    if text is None:
        return None
    import re
    m = re.match(r"(?s)^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$", text.strip(" \t\n\r\x0b\x0c"))
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def test_distinct_cards_within_error(spark, tables, pos):
    exact = defaultdict(set)
    for r in pos.select("admsite_code", "billdate", "lpcardno").collect():
        d = _bill_day(r["billdate"])
        if d is None:
            continue
        cards = exact[(r["admsite_code"], d.replace(day=1))]
        if r["lpcardno"] is not None:
            cards.add(r["lpcardno"])
    got = {(r["admsite_code"], r["month"]): r["cards"]
           for r in lines.approx_distinct_cards_per_site(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, cards in exact.items():
        n = len(cards)
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n), (k, got[k], n)


def test_quantiles_within_rank_error(spark, tables, pos):
    groups = defaultdict(list)
    for r in pos.select(F.upper(F.regexp_replace("division", r"^\s+|\s+$", "")).alias("d"),
                        "saleamt").collect():
        if r["saleamt"] is not None:
            groups[r["d"]].append(r["saleamt"])
    out = {r["division"]: r for r in lines.approx_amount_quantiles(spark, tables).collect()}
    assert set(out) == set(groups)
    for d, values in groups.items():
        values.sort()
        n = len(values)
        row = out[d]
        assert row["lines"] == n and row["p50"] <= row["p90"] <= row["p99"]
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= math.ceil((q + 0.01) * n) and at_or_below >= math.floor((q - 0.01) * n)


def test_heavy_items_within_bounds(spark, tables, pos):
    counts = Counter(r["icode"] for r in pos.select("icode").collect())
    n = sum(counts.values())
    got = {r["icode"]: r["lines"] for r in lines.approx_heavy_items(spark, tables).collect()}
    for item, c in counts.items():
        if c >= 0.001 * n:
            assert item in got
        if c < 0.0008 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - counts[item]) <= 0.0002 * n


def test_tokens(spark, tables):
    out = members.tokenize_columns(spark, tables).join(
        spark.read.parquet(os.path.join(tables, "loyalty_members.parquet")).select(
            "row_offset", F.col("phone").alias("p0")), "row_offset")
    rows = out.withColumn("r", F.regexp_replace(F.sha2(F.col("p0").cast("binary"), 256), "(..)", "1$1")).collect()
    for r in rows:
        if r["p0"] is None:
            assert r["phone"] is None
        else:
            assert len(r["phone"]) == 32 and set(r["phone"]) <= set(r["r"])
    again = {r["row_offset"]: r["phone"] for r in members.tokenize_columns(spark, tables).collect()}
    assert all(again[r["row_offset"]] == r["phone"] for r in rows)


def test_rename_rejects_two_sources_for_one_target(spark, tables):
    items = spark.read.parquet(os.path.join(tables, "item_catalog.parquet"))
    with pytest.raises(ValueError):
        shape.rename_by_mapping(items, {"itemcode": "icode", "itemname": "icode"})
    out = shape.rename_by_mapping(items, {"itemcode": "icode", "no_such_column": "x"})
    assert out.columns == ["icode"]


def test_keep_columns_is_case_sensitive(spark):
    # A made-up row with a wrong-case key.
    df = spark.createDataFrame([("C1", "1")], "CODE string, phone string")
    assert shape.keep_columns(df).columns == []


def test_fill_leaves_blank_and_numeric(spark):
    df = spark.createDataFrame([(None, None), ("", 1), (" ", None)], "lpcardno string, n int")
    out = shape.fill_null_strings(df, ["lpcardno", "n"]).collect()
    assert [r["lpcardno"] for r in out] == ["N/A", "", " "] and out[0]["n"] is None


def test_row_ids_ignore_order_and_split(spark, pos):
    ids = set(r["id"] for r in shape.add_row_id(pos).collect())
    assert len(ids) == pos.count()
    shuffled = pos.orderBy(F.rand(7)).repartition(5)
    assert set(r["id"] for r in shape.add_row_id(shuffled).collect()) == ids


def test_seeding_twice_adds_nothing(spark, tables):
    sites = spark.read.parquet(os.path.join(tables, "store_sites.parquet"))
    cur = spark.read.parquet(os.path.join(tables, "site_cursors.parquet"))
    new = cursor_ops.seed_site_cursors(sites, cur, cursors.FIRST_DATE)
    assert new.count() > 0
    assert cursor_ops.seed_site_cursors(sites, cur.unionByName(new), cursors.FIRST_DATE).count() == 0


def test_grouped_codes_split_back(spark, tables):
    cur = spark.read.parquet(os.path.join(tables, "site_cursors.parquet"))
    want = defaultdict(Counter)
    for r in cur.collect():
        want[r["final_date"]][r["site_code"]] += 1
    for r in cursors.group_sites_by_cursor(spark, tables).collect():
        assert Counter(r["site_codes"].split(",")) == want[r["final_date"]]
        assert r["site_count"] == sum(want[r["final_date"]].values())


def test_split_ranges_equal_whole(spark, pos):
    a, b, c = dt.date(2023, 3, 1), dt.date(2023, 6, 15), dt.date(2024, 2, 29)
    whole = extract.extract_date_range(pos, a, c)
    parts = extract.extract_date_range(pos, a, b).unionByName(extract.extract_date_range(pos, b, c))
    assert sorted(map(tuple, whole.collect()), key=repr) == sorted(map(tuple, parts.collect()), key=repr)
    assert extract.extract_date_range(pos, c, a).count() == 0


def test_leap_day_slices_and_midnight(spark):
    df = spark.createDataFrame([("2020-02-28 23:59:59",), ("2020-02-29 00:00:00",), ("2020-03-01 00:00:00",)],
                               "billdate string")
    out = extract.extract_date_range(df, dt.date(2020, 2, 28), dt.date(2020, 3, 1)).collect()
    assert sorted((r["slice_start"], r["slice_end"]) for r in out) == [
        (dt.date(2020, 2, 28), dt.date(2020, 2, 29)), (dt.date(2020, 2, 29), dt.date(2020, 3, 1))]


def test_backlog_respects_as_of(spark):
    cur = spark.createDataFrame([(1, "a", dt.date(2025, 1, 1)), (2, "b", dt.date(2024, 12, 30)),
                                 (3, "c", None), (4, "b", dt.date(2024, 12, 31))], "id int, site_code string, final_date date")
    out = sorted((r["site_code"], r["day"]) for r in cursor_ops.expand_site_backlog(cur, dt.date(2025, 1, 1)).collect())
    assert out == [("b", dt.date(2024, 12, 30)), ("b", dt.date(2024, 12, 31))]


def test_bill_day_of_posted_dates(spark):
    df = spark.createDataFrame([("2024-12-31 23:59:59",)], "t string")
    assert df.select(dates.bill_day("t")).first()[0] == dt.date(2024, 12, 31)


def test_row_ids_split_hot_groups_of_copies(spark):
    # Made-up rows: one content repeated 500 times across partitions, plus singles.
    rows = [("same", 1.0)] * 500 + [(f"r{i}", float(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "v string, x double").repartition(7)
    plain = set(r["id"] for r in shape.add_row_id(df).collect())
    split = [r["id"] for r in shape.add_row_id(df, hot={"hot_rows": 10}).collect()]
    assert len(split) == len(set(split)) == 550
    assert set(split) == plain
