"""Deterministic UUID-form identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Rendering of times in hashed content: UTC, with microseconds.
EXACT_TIMES = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def uuid_form(hex32: Column) -> Column:
    """Lay 32 hex digits out as 8-4-4-4-12."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def content_uuid(cols: list[Column], rank: Column) -> Column:
    """UUID-form MD5 of a row's content and its rank among identical rows.

    The content is rendered as JSON with named fields (so nulls are told
    apart from values) and timestamps in UTC (so the id does not depend on
    the session time zone).
    """
    body = F.to_json(F.struct(*cols, rank.alias("__rank")), EXACT_TIMES)
    return uuid_form(F.md5(body))


def content_hash(cols: list[Column]) -> Column:
    """32 hex digits of MD5 over a row's content rendered as JSON (UTC timestamps)."""
    return F.md5(F.to_json(F.struct(*cols), EXACT_TIMES))


def ranked_uuid(content: Column, rank: Column) -> Column:
    """UUID-form id of a content hash and the row's rank among identical rows."""
    return uuid_form(F.md5(F.concat_ws(":", content, rank.cast("string"))))
