"""A plain-Python statement of what the landed-response jobs return.

Independent of Spark: Base64 with the standard library, AES through the
``openssl`` command line tool, JSON with the ``json`` module, and grouping
with dictionaries.  Meant for the small test tables only.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import hashlib
import json
import re
import subprocess

import pyarrow.parquet as pq

SECRET = "tallow-quince-7781"
SALES_FIELDS = [("billdate", str), ("billno", str), ("admsite_code", int), ("billyear", int),
                ("division", str), ("section", str), ("department", str), ("cat1", str), ("cat2", str),
                ("icode", str), ("barcode", str), ("lpcardno", str), ("saleamt", float), ("netamt", float),
                ("promoamt", float), ("toataldiscountamt", float), ("loyaltydiscount", float)]
COLLECTION_FIELDS = [("billdate", str), ("createdon", str), ("billno", str), ("admsite_code", int),
                     ("amount", float), ("paymode", str)]
SITE_FIELDS = [("site_code", str), ("site_name", str), ("city", str), ("zone", str), ("opened_on", str),
               ("status", str), ("row_offset", int)]
ITEM_MAP = [("itemcode", "icode"), ("grp_division", "division"), ("grp_section", "section"),
            ("grp_department", "department"), ("category1", "cat1"), ("category2", "cat2")]
_B64 = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")
_TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def key_hex(secret: str = SECRET) -> str:
    return hashlib.sha1(secret.encode()).hexdigest()[:32]


def openssl_decrypt(data: bytes, secret: str = SECRET) -> bytes | None:
    if len(data) % 16 != 0:
        return None
    run = subprocess.run(["openssl", "enc", "-d", "-aes-128-ecb", "-K", key_hex(secret)], input=data,
                         capture_output=True)
    return run.stdout if run.returncode == 0 else None


def openssl_encrypt(data: bytes, secret: str) -> str:
    run = subprocess.run(["openssl", "enc", "-aes-128-ecb", "-K", key_hex(secret)], input=data,
                         capture_output=True, check=True)
    return base64.b64encode(run.stdout).decode()


def open_text(text, secret: str = SECRET) -> bytes | None:
    if not isinstance(text, str) or not _B64.match(text):
        return None
    try:
        raw = base64.b64decode(text, validate=True)
    except binascii.Error:
        return None
    return openssl_decrypt(raw, secret)


def load_responses(tables_dir: str, table: str = "api_responses") -> list[dict]:
    """Distinct landed responses, each opened and judged."""
    rows = [{"kind": "offset"} | r for r in pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()]
    seen: dict[int, dict] = {}
    for r in rows:
        seen.setdefault(r["response_id"], r)
    out = []
    for r in seen.values():
        r = dict(r)
        env_value, offset_value, envelope_ok = None, None, True
        if r["kind"] == "offset":
            try:
                env = json.loads(r["body"])
            except ValueError:
                env = None
            if isinstance(env, dict):
                v = env.get("value")
                o = env.get("offset_value")
                env_value = v if isinstance(v, str) else None
                offset_value = o if isinstance(o, int) and not isinstance(o, bool) else None
            envelope_ok = env_value is not None and offset_value is not None
        r["offset_value"] = offset_value
        cipher = env_value if r["kind"] == "offset" else r["body"]
        plain = open_text(cipher) if r["http_status"] == 200 else None
        r["plaintext"] = plain
        parsed = None
        if plain is not None:
            try:
                parsed = json.loads(plain.decode("utf-8"))
            except ValueError:
                parsed = None
        r["array"] = parsed if isinstance(parsed, list) else None
        r["json"] = parsed
        if r["http_status"] != 200:
            reason = "http_status"
        elif not envelope_ok:
            reason = "envelope"
        elif plain is None:
            reason = "decrypt"
        elif r["array"] is None:
            reason = "json"
        else:
            reason = None
        r["reason"] = reason
        r["row_count"] = len(r["array"]) if r["array"] is not None else None
        out.append(r)
    return out


def typed(element, fields):
    out = {}
    for name, kind in fields:
        v = element.get(name) if isinstance(element, dict) else None
        if v is None or isinstance(v, bool):
            out[name] = None
        elif kind is float and isinstance(v, (int, float)):
            out[name] = float(v)
        elif kind is int and isinstance(v, int):
            out[name] = v
        elif kind is str and isinstance(v, str):
            out[name] = v
        else:
            out[name] = None
    return out


def sales_row(element, default_loyalty=True):
    row = typed(element, SALES_FIELDS)
    if default_loyalty and isinstance(element, dict) and "loyaltydiscount" not in element:
        row["loyaltydiscount"] = 0.0
    return row


def savings(row):
    terms = [row["promoamt"], row["toataldiscountamt"], row["loyaltydiscount"]]
    return None if any(t is None for t in terms) else terms[0] + terms[1] + terms[2]


def bill_time(text):
    head = text[:19] if isinstance(text, str) else None
    if head is None or not _TIME.match(head):
        return None
    try:
        return dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def least(rows, order):
    def key(r):
        return tuple((0,) if r[c] is None else (1, r[c]) for c in order)
    return min(rows, key=key)


def site_kept(array) -> bool:
    listed = [e["site_code"] for e in array if isinstance(e, dict) and e.get("site_code") is not None]
    return not listed or len(listed[-1]) > 0


def fact_rows(responses, dataset, start=None, end=None):
    """Store rows (without id) of the valid day responses of a fact dataset."""
    out = []
    for r in responses:
        if r["dataset"] != dataset or r["kind"] != "day" or r["reason"] is not None:
            continue
        if start is not None and not (r["start_date"] is not None and start <= r["start_date"] < end):
            continue
        for e in r["array"]:
            if dataset == "sales":
                row = sales_row(e)
                row.update(load_day=r["start_date"], savings=savings(row), tagged="n")
            else:
                row = typed(e, COLLECTION_FIELDS)
                m = re.match(r"(?s)^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$", (row["billdate"] or "").strip())
                year = None
                if m:
                    try:
                        year = dt.date.fromisoformat(m.group(1)).year
                    except ValueError:
                        year = None
                row.update(load_day=r["start_date"], billyear=year, tagged="n")
            out.append(row)
    return out


def catch_up_rows(responses, as_of=None):
    out = []
    for r in responses:
        if r["kind"] != "site" or r["reason"] is not None or not site_kept(r["array"]):
            continue
        if as_of is not None and not r["start_date"] < as_of:
            continue
        for e in r["array"]:
            for obj in (e.get("result") or []) if isinstance(e, dict) else []:
                row = sales_row(obj)
                row.update(load_day=r["start_date"], savings=savings(row), tagged="n")
                out.append(row)
    return out


def accepted_page(r) -> bool:
    if r["offset_value"] is None or r["request_offset"] is None:
        return False
    return (r["row_count"] or 0) > 0 and r["offset_value"] > r["request_offset"]
