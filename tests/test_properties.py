"""Expressions agree with plain-Python statements of them on random text."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillsync.functions import crypto, dates

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

day_like = st.builds(
    lambda y, m, d, tail, pad: f"{pad}{y:04d}-{m:02d}-{d:02d}{tail}{pad}",
    st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32),
    st.sampled_from(["", " 10:11:12", "T08:00", " 23:59:59.0", "x", " junk", "\n"]),
    st.sampled_from(["", " ", "\t", "\n "]),
)
texts = st.lists(st.one_of(day_like, st.text(max_size=30)), min_size=1, max_size=60)


def _py_bill_day(text):
    m = re.match(r"(?s)^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$", text.strip(" \t\n\r\x0b\x0c"))
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def _py_bill_time(text):
    head = text[:19]
    if not re.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", head):
        return None
    try:
        return dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _py_strict_base64(text):
    if len(text) % 4 or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", text):
        return None
    try:
        return base64.b64decode(text, validate=True)
    except binascii.Error:
        return None


def _collect(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["r"] for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


@SETTINGS
@given(texts)
def test_bill_day_matches_python(spark, values):
    got = _collect(spark, values, dates.bill_day)
    # Years before 1 are outside what both readings share.
    want = [_py_bill_day(v) if not re.match(r"^\s*0000", v) else g for v, g in zip(values, got)]
    assert got == want


@SETTINGS
@given(texts)
def test_bill_time_matches_python(spark, values):
    got = [g.replace(tzinfo=None) if g else None for g in _collect(spark, values, dates.bill_time)]
    want = [_py_bill_time(v) if not v.startswith("0000") else g for v, g in zip(values, got)]
    assert got == want


@SETTINGS
@given(st.lists(st.one_of(st.text(max_size=20), st.binary(max_size=20).map(lambda b: base64.b64encode(b).decode())),
                min_size=1, max_size=60))
def test_strict_base64_matches_python(spark, values):
    got = [bytes(g) if g is not None else None for g in _collect(spark, values, crypto.strict_base64)]
    assert got == [_py_strict_base64(v) for v in values]


@SETTINGS
@given(st.lists(st.text(alphabet=st.characters(max_codepoint=0x7FF), max_size=20), min_size=1, max_size=60))
def test_md5_trimmed_matches_python(spark, values):
    got = _collect(spark, values, crypto.md5_trimmed)
    want = [hashlib.md5(re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", v).encode()).hexdigest() for v in values]
    assert got == want
