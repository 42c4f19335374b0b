"""Column expressions: known answers and edge cases on small made-up rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tillsync.functions import crypto, dates


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


# The secret and its answers are made up for these tests.
FIXTURE_SECRET = "fixture-secret"


def test_key_derivation_known_answer():
    assert crypto.derive_key(FIXTURE_SECRET).hex() == "70ac08a653fcdafd7b2a3e9bd92c972f"


@pytest.mark.parametrize("plain, sealed", [
    ("[]", "nJQ+4ToqdG1u4K/oAPgUbQ=="),
    ("abc", "pVTycePv05lFy4OsmP1NRg=="),
    ('[{"code":"C1","lpcardno":"L1"}]', "98OfD5NuM31omftqm3s96zEA4liRXi71YB4xmUQt2SQ="),
])
def test_encrypt_and_decrypt_known_answers(spark, plain, sealed):
    assert one(spark, lambda c: crypto.encrypt_text(c, FIXTURE_SECRET), plain) == sealed
    assert bytes(one(spark, lambda c: crypto.decrypt_text(c, FIXTURE_SECRET), sealed)) == plain.encode()


def test_decrypt_rejects_bad_input(spark):
    good = "nJQ+4ToqdG1u4K/oAPgUbQ=="
    assert one(spark, lambda c: crypto.decrypt_text(c, "another-secret"), good) is None
    assert one(spark, lambda c: crypto.decrypt_text(c, FIXTURE_SECRET), "<html>502</html>") is None
    assert one(spark, lambda c: crypto.decrypt_text(c, FIXTURE_SECRET), good[:-4]) is None
    assert one(spark, lambda c: crypto.decrypt_text(c, FIXTURE_SECRET), "YWJj") is None


def test_encrypt_long_value_has_no_line_break(spark):
    sealed = one(spark, lambda c: crypto.encrypt_text(c, FIXTURE_SECRET), "x" * 60)
    assert len(sealed) == 88 and "\n" not in sealed and "\r" not in sealed
    assert bytes(one(spark, lambda c: crypto.decrypt_text(c, FIXTURE_SECRET), sealed)) == b"x" * 60


@pytest.mark.parametrize("value", ["abc", "  abc  ", "\tabc\n", "\r\n abc\x00"])
def test_md5_trimmed_known_answer(spark, value):
    assert one(spark, crypto.md5_trimmed, value) == "900150983cd24fb0d6963f7d28e17f72"


def test_md5_trimmed_keeps_null(spark):
    assert one(spark, crypto.md5_trimmed, None) is None


def test_sha256_rendering_shape(spark):
    r = one(spark, crypto.sha256_rendering, "abc")
    assert len(r) == 96 and all(r[i] == "1" for i in range(0, 96, 3))


def test_random_tokens(spark):
    df = spark.createDataFrame([(1, "9800000000"), (2, "9800000000"), (3, None)], "k int, v string")
    out = df.select("k", crypto.random_token(F.col("v"), [F.col("k")]).alias("t"),
                    crypto.sha256_rendering(F.col("v")).alias("r")).orderBy("k").collect()
    assert out[2]["t"] is None
    for row in out[:2]:
        assert len(row["t"]) == 32 and set(row["t"]) <= set(row["r"])
    assert out[0]["t"] != out[1]["t"]
    again = df.select("k", crypto.random_token(F.col("v"), [F.col("k")]).alias("t")).orderBy("k").collect()
    assert [r["t"] for r in again] == [r["t"] for r in out]


@pytest.mark.parametrize("text, expected", [
    ("2020-01-09 10:11:12", dt.datetime(2020, 1, 9, 10, 11, 12)),
    ("2020-01-09 10:11:12.0", dt.datetime(2020, 1, 9, 10, 11, 12)),
    ("2020-01-09 23:59:59", dt.datetime(2020, 1, 9, 23, 59, 59)),
    ("2020-01-09", None),
    (" 2020-01-09 10:11:12", None),
    ("junk", None),
    ("N/A", None),
    (" ", None),
    ("0000-00-00 00:00:00", None),
    ("31-12-2024 10:00", None),
    ("2020-02-30 10:00:00", None),
])
def test_bill_time(spark, text, expected):
    assert one(spark, dates.bill_time, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("2020-01-09 10:11:12.0", dt.date(2020, 1, 9)),
    ("2020-01-09", dt.date(2020, 1, 9)),
    ("  2020-01-09T10:00  ", dt.date(2020, 1, 9)),
    ("\t2020-01-09\n", dt.date(2020, 1, 9)),
    ("2020-01-09x", None),
    ("junk", None),
    ("0000-00-00 00:00:00", None),
    ("31-12-2024 10:00", None),
    (None, None),
])
def test_bill_day(spark, text, expected):
    assert one(spark, dates.bill_day, text) == expected


@pytest.mark.parametrize("text, expected", [
    ("20-Dec-24", dt.date(2024, 12, 20)),
    ("9-Jan-20", dt.date(2020, 1, 9)),
    ("03-Oct-98", dt.date(2098, 10, 3)),
    ("03-oct-98", dt.date(2098, 10, 3)),
    ("2024-12-20", None),
])
def test_cursor_date(spark, text, expected):
    assert one(spark, dates.cursor_date, text) == expected


def test_day_text_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    try:
        assert one(spark, lambda c: dates.day_text(dates.bill_time(c)), "2020-01-09 23:59:59") == "2020-01-09"
        assert one(spark, dates.bill_time, "2020-01-09 23:59:59").replace(tzinfo=None) is not None
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_uuid_shape(spark):
    from tillsync.functions import ids

    v = spark.range(1).select(ids.content_uuid([F.lit("a")], F.lit(1)).alias("u")).first()["u"]
    assert re.match(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$", v)
