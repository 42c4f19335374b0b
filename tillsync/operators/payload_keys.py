"""Which keys the source sends, with the types of their values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync.functions import payload
from tillsync.sources import landed

KEEP = ["dataset", "response_id", "received_at"]


def element_texts(opened: DataFrame) -> DataFrame:
    """Elements of all opened responses; for site responses, those of their ``result`` arrays."""
    plain = opened.filter("kind <> 'site'").select(*KEEP, F.explode(payload.array_elements("payload")).alias("text"))
    parts = landed.site_parts(opened.filter("kind = 'site'"), KEEP)
    return plain.unionByName(parts.select(*KEEP, F.explode("result").alias("text")))


def kinds_of_repeated_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``keys`` of elements in which a key stands more than once, with each kind of value it has."""

    def kind(value) -> str:
        if isinstance(value, tuple):  # an object, as the pairs it holds
            return "object"
        return {type(None): "null", bool: "boolean", str: "string", list: "array"}.get(type(value), "number")

    pairs = pa.list_(pa.struct([("key", pa.string()), ("json_type", pa.string())]))
    for batch in batches:
        found = []
        for text in batch.column("text").to_pylist():
            element = json.loads(text, object_pairs_hook=tuple)
            found.append([{"key": k, "json_type": t} for k, t in sorted({(k, kind(v)) for k, v in element})])
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in KEEP), pa.array(found, pairs)], names=[*KEEP, "keys"])


def payload_keys(opened: DataFrame) -> DataFrame:
    """``dataset``, ``key``, ``json_type``: in how many elements and responses, and received since when.

    An element in which a key stands twice counts once for each type.  Such
    elements are no valid VARIANT and are read one by one; all others stay in
    generated code.
    """
    texts = element_texts(opened)
    names = F.json_object_keys("text")
    odd = F.size(names) > F.size(F.array_distinct(names))
    kind = lambda v: F.replace(F.replace(F.replace(payload.value_kind(v), F.lit("text"), F.lit("string")),
                                         F.lit("integer"), F.lit("number")), F.lit("fraction"), F.lit("number"))
    entries = F.map_entries(F.try_variant_get("element", "$", "map<string, variant>"))
    usual = landed.parsed_elements(texts.filter(names.isNotNull() & ~odd), "text").select(*KEEP, F.explode(entries).alias("e")).select(
        *KEEP, "e.key", kind(F.col("e.value")).alias("json_type"))
    schema = "dataset string, response_id bigint, received_at timestamp, keys array<struct<key: string, json_type: string>>"
    repeated = texts.filter(odd).mapInArrow(kinds_of_repeated_keys, schema).select(*KEEP, F.explode("keys").alias("k")).select(*KEEP, "k.*")
    # A response's elements are in one task, so its counts are nearly complete before the shuffle.
    by_response = usual.unionByName(repeated).groupBy(*KEEP, "key", "json_type").agg(F.count(F.lit(1)).alias("elements"))
    return by_response.groupBy("dataset", "key", "json_type").agg(
        F.sum("elements").alias("elements"), F.count(F.lit(1)).alias("responses"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
