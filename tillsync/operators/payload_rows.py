"""Typed rows from opened landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.functions import payload
from tillsync.operators import shape
from tillsync.sources import landed


def json_to_rows(opened: DataFrame, fields=payload.SALES_FIELDS) -> DataFrame:
    """One row per element of each opened JSON payload; a lone object is one row.

    Keys are matched by exact name; absent keys and JSON nulls give null and
    no default is applied.
    """
    rows = opened.filter(F.col("plaintext").isNotNull()).select(
        "response_id", "start_date",
        F.posexplode(payload.elements_or_object("payload")).alias("pos", "__text"),
    )
    rows = landed.parsed_elements(rows)
    return rows.select("response_id", "pos", "start_date", *payload.typed_fields(F.col("element"), fields))


def sales_rows(opened: DataFrame, default_loyalty: bool = True,
               keep: tuple[str, ...] = ("response_id", "start_date")) -> DataFrame:
    """Sales lines of loadable day responses, one per array element.

    With ``default_loyalty`` an absent ``loyaltydiscount`` key becomes 0
    while an explicit JSON null stays null.
    """
    rows = landed.elements(opened, list(keep))
    return typed_sales(rows, list(keep) + ["pos"], default_loyalty)


def typed_sales(rows: DataFrame, keep: list[str], default_loyalty: bool = True) -> DataFrame:
    """The columns ``keep`` and the sales line in each ``element``."""
    v = F.col("element")
    cols = []
    for name, dtype in payload.SALES_FIELDS:
        value = payload.field(v, name, dtype)
        if name == "loyaltydiscount" and default_loyalty:
            value = shape.default_when_absent(value, payload.has_key(v, name), 0.0)
        cols.append(value.alias(name))
    return rows.select(*keep, *cols)


def site_sales_rows(opened: DataFrame, default_loyalty: bool = True,
                    keep: tuple[str, ...] = ("response_id", "start_date")) -> DataFrame:
    """Sales objects inside the ``result`` arrays of loadable site responses."""
    parts = landed.site_parts(opened, list(keep))
    rows = parts.select(*keep, "part", F.posexplode("result").alias("pos", "__text"))
    rows = landed.parsed_elements(rows)
    return typed_sales(rows, list(keep) + ["part", "pos"], default_loyalty)


def record_rows(opened: DataFrame, fields, keep: tuple[str, ...] = ("response_id",), as_sent: bool = False) -> DataFrame:
    """Rows of loadable responses with the given keys (exact names, absent: null).

    With ``as_sent`` a value of another kind under a text key, such as a code
    sent as a number, is kept as its text instead of becoming null.
    """
    rows = landed.elements(opened, list(keep))
    if not as_sent:
        return rows.select(*keep, "pos", *payload.typed_fields(F.col("element"), fields))
    read = lambda n, t: payload.sent_value("element", n, t) if t == "string" else payload.field("element", n, t)
    return rows.select(*keep, "pos", *[read(n, t).alias(n) for n, t in fields])


def sent_columns(elements: DataFrame) -> dict[str, tuple[list[str], str]]:
    """Columns for every key that the elements carry, in name order: its spellings and a type.

    Whole numbers are bigint, numbers with a fraction double; a key with values
    of several kinds is text, and one with nulls only has type void.  Keys that
    differ in case only are one column.  Only keys and kinds are aggregated.
    """
    entries = F.map_entries(F.try_variant_get("element", "$", "map<string, variant>"))
    sent = elements.select(F.explode(entries).alias("e")).groupBy("e.key").agg(
        F.collect_set(payload.value_kind(F.col("e.value"))).alias("kinds")).collect()
    columns: dict[str, tuple[list[str], set[str]]] = {}
    for key, kinds in sorted(sent):
        spellings, held = columns.setdefault(key.lower(), ([], set()))
        spellings.append(key)
        held.update(kinds)
    return {names[0]: (names, payload.type_of_kinds(kinds)) for names, kinds in sorted(columns.values(), key=lambda c: c[0])}


def sent_rows(elements: DataFrame, columns: dict[str, tuple[list[str], str]], keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element with the given columns; void ones are text, all null."""
    def value(names: list[str], dtype: str):
        return F.coalesce(*[payload.sent_value("element", n, "string" if dtype == "void" else dtype) for n in names])

    return elements.select(*keep, *[value(names, dtype).alias(c) for c, (names, dtype) in columns.items()])
