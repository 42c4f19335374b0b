"""Sinks: idempotent rewrites, exact CSV round trips, exports, JDBC tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tillsync.sinks import archive, csv, keyed
from tillsync.sinks import paths
from tillsync.sinks.keyed import Target


def test_keyed_upsert_is_idempotent_and_order_aware(spark, data_root, tmp_path):
    members = spark.read.parquet(os.path.join(data_root, "sf0.01", "loyalty_members.parquet"))
    whole = Target(str(tmp_path / "whole"))
    keyed.write_to(members, whole, ["code"], order_by="row_offset")
    first = sorted(map(tuple, keyed.read_table(spark, whole).select(*members.columns).collect()))
    keyed.write_to(members, whole, ["code"], order_by="row_offset")
    again = sorted(map(tuple, keyed.read_table(spark, whole).select(*members.columns).collect()))
    assert first == again
    split = Target(str(tmp_path / "split"))
    cut = members.approxQuantile("row_offset", [0.5], 0.0)[0]
    for part in (members.filter(F.col("row_offset") <= cut), members.filter(F.col("row_offset") > cut)):
        keyed.write_to(part, split, ["code"], order_by="row_offset")
    assert sorted(map(tuple, keyed.read_table(spark, split).select(*members.columns).collect())) == first
    assert len(first) == members.select("code").distinct().count()


def test_csv_round_trip_is_exact(spark, tmp_path):
    # Made-up text with the characters a CSV file finds hard.
    rows = [(" lead", "trail ", "a,b", 'q"uote', "line\nbreak", "", None, "back\\slash", 1.25,
             dt.datetime(2024, 1, 2, 3, 4, 5, 123456), dt.date(2024, 1, 2)),
            ("x", None, None, None, None, None, None, None, None, None, dt.date(2024, 1, 3))]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string, "
                                     "h string, x double, t timestamp, day date")
    root = str(tmp_path / "archive")
    archive.archive_daily_csv(df, root, "day")
    schema = csv.extended(df.drop("day").schema, [("year", "int"), ("month", "int"), ("day", "int")])
    back = csv.read_exact(spark, root, schema).drop("year", "month", "day")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.drop("day").collect()), key=repr)


def test_archive_rewrite_replaces_only_that_day(spark, tmp_path):
    root = str(tmp_path / "archive")
    first = spark.createDataFrame([("a", dt.date(2024, 1, 1)), ("b", dt.date(2024, 1, 2))], "v string, d date")
    archive.archive_daily_csv(first, root, "d")
    archive.archive_daily_csv(spark.createDataFrame([("c", dt.date(2024, 1, 2))], "v string, d date"), root, "d")
    back = spark.read.option("header", True).csv(root)
    assert sorted((r["v"], r["day"]) for r in back.collect()) == [("a", 1), ("c", 2)]


@pytest.mark.parametrize("format_", ["parquet", "json"])
def test_later_columns_and_rows_without_a_key_survive_upserts(spark, tmp_path, format_):
    target = keyed.Target(str(tmp_path / "table"), format_)
    schema = "code string, name string, seen timestamp, part int"
    day = dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    first = spark.createDataFrame([("a", None, None, 0), (None, None, None, 0)], schema)
    later = spark.createDataFrame([("b", "B", day, 0), (None, "x", day, 0), (None, "y", None, 0)], schema)
    for rows in (first, later, later):
        keyed.write_to(rows, target, ["code"], "part")
    found = keyed.read_table(spark, target).select("code", "name", "seen").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [("a", None, None), (None, None, None), ("b", "B", day), (None, "x", day), (None, "y", None)], key=str)


def test_small_write_leaves_existing_files_alone(spark, tmp_path):
    target = Target(str(tmp_path / "table"))
    rows = spark.range(1000).selectExpr("id", "id % 7 AS part", "'old' AS state")
    keyed.write_to(rows, target, ["id"], "part")
    before = {f: os.stat(tmp_path / "table" / f).st_mtime_ns for f in paths.file_names(spark, target.path)}
    keyed.write_to(rows.filter("id in (3, 5)").selectExpr("id", "part", "'new' AS state"), target, ["id"], "part")
    after = {f: os.stat(tmp_path / "table" / f).st_mtime_ns for f in paths.file_names(spark, target.path)}
    assert before.items() < after.items()
    found = {r["id"]: r["state"] for r in keyed.read_table(spark, target).collect()}
    assert len(found) == keyed.read_table(spark, target).count() == 1000
    assert {i for i, state in found.items() if state == "new"} == {3, 5}


def test_compaction_keeps_rows_and_later_upserts(spark, tmp_path, monkeypatch):
    target = Target(str(tmp_path / "table"))
    write = lambda rows: keyed.write_to(spark.createDataFrame(rows, "k int, v string"), target, ["k"])
    for rows in ([(1, "a"), (2, "a"), (None, "x")], [(2, "b"), (None, "x")], [(3, "c")]):
        write(rows)
    read_rows = keyed.current_rows

    def upsert_meanwhile(*args):
        monkeypatch.setattr(keyed, "current_rows", read_rows)
        write([(1, "late")])
        return read_rows(*args)

    monkeypatch.setattr(keyed, "current_rows", upsert_meanwhile)
    assert keyed.compact(spark, target)
    expected = {(1, "late"), (2, "b"), (3, "c"), (None, "x")}
    rows = keyed.read_table(spark, target).collect()
    assert set(map(tuple, rows)) == expected and len(rows) == 4
    assert len(keyed.live_versions(spark, target)) == 2 and len(keyed.unused(spark, target)) == 3
    assert keyed.compact(spark, target) and not keyed.compact(spark, target)
    assert set(map(tuple, keyed.read_table(spark, target).collect())) == expected
    keyed.replace(spark.createDataFrame([(9, "z")], "k int, v string"), target)
    assert [tuple(r) for r in keyed.read_table(spark, target).collect()] == [(9, "z")]


@pytest.mark.parametrize("format_", ["parquet", "json"])
def test_columns_may_change_their_type(spark, tmp_path, format_):
    target = Target(str(tmp_path / "table"), format_)
    versions = [("k int, n bigint, b boolean, d date", [(1, 3, True, dt.date(2024, 1, 1)), (2, 4, None, None)]),
                ("k int, n double, b boolean", [(2, 2.0, False), (3, 2.5, True)]),
                ("k int, n string, b int, new array<int>", [(4, "text", 7, [1, 2])])]
    for i, (schema, rows) in enumerate(versions):
        keyed.write_to(spark.createDataFrame(rows, schema).withColumn("never", F.lit(None)), target, ["k"])
        if i == 1:
            assert dict(keyed.read_table(spark, target).dtypes)["n"] == "double"
    table = keyed.read_table(spark, target)
    assert dict(table.dtypes) == {"k": "int", "n": "string", "b": "string", "d": "date", "never": "string", "new": "array<int>"}
    found = {r["k"]: (r["n"], r["b"], r["d"], r["never"], r["new"]) for r in table.collect()}
    assert found == {1: ("3", "true", dt.date(2024, 1, 1), None, None), 2: ("2", "false", None, None, None),
                     3: ("2.5", "true", None, None, None), 4: ("text", "7", None, None, [1, 2])}


def test_filters_on_the_clustering_column_reach_the_files(spark, tmp_path):
    target = Target(str(tmp_path / "table"))
    for i in range(3):
        keyed.write_to(spark.range(100).selectExpr("id", "id % 7 AS part", f"{i} AS v"), target, ["id"], "part")
        if i == 0:
            assert keyed.replace(keyed.read_table(spark, target), target, ["id"]) is None
    plan = keyed.read_table(spark, target).filter("part = 3")._jdf.queryExecution().executedPlan().toString()
    scans = [x for x in plan.split("\n") if "PushedFilters" in x]
    # Of the two recent versions the keys are read once more, to drop older rows.
    assert len(scans) == 5 and sum("EqualTo(part,3)" in x for x in scans) == 3


def test_evenly_spread_rows_are_written_where_they_are(spark, tmp_path):
    target = Target(str(tmp_path / "t"))
    keyed.replace(spark.range(0, 30, 1, 3), target, spread=False)
    assert len(keyed.read_table(spark, target).inputFiles()) == 3
