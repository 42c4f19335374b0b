"""Rows that belong together through links, however long the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsync import session
from tillsync.operators.joins import looked_up


def components(links: DataFrame, purpose: str = "components") -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``: longs): ``node``, ``root`` (the smallest node).

    Alternates the two star contractions of Kiveris et al. (2014): every
    node's larger neighbours, then its smaller ones, are hung on the smallest
    node it knows.  Each round is two aggregations and joins over the links;
    a node with very many links is only ever counted, never gathered.
    Nodes without a link to another are absent.
    """
    edges = session.staged(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                           .distinct(), purpose)
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = session.staged(small.union(least.select("a", F.col("m").alias("b"))).distinct(), purpose)
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now


def same_person(members: DataFrame) -> DataFrame:
    """Which registrations belong to one person: ``row_offset``, ``code``, ``person_id``, ``person_rows``, ``person_codes``.

    Rows that share a code, card, phone or email are linked, and a person is all
    rows that links lead to.  ``person_id`` is its smallest ``row_offset``.  Blank
    values link nobody.  Each row is linked with the first one of its value only, so
    a value that very many rows share gives as many links as it has rows.
    """
    contacts = {"code": F.col("code"), "lpcardno": F.col("lpcardno"), "phone": F.col("phone"),
                "email": F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))}
    values = F.explode(F.array(*[F.when(v.rlike(r"\S"), F.concat(F.lit(f"{kind} "), v)) for kind, v in contacts.items()]))
    held = members.select("row_offset", values.alias("value")).filter("value is not null")
    first = held.groupBy("value").agg(F.min("row_offset").alias("first"), F.max("row_offset").alias("last")).filter(
        "first < last").select("value", "first")
    links = looked_up(held, first, "value", ["row_offset"]).filter("first < row_offset")
    roots = components(links.select(F.col("row_offset").alias("a"), F.col("first").alias("b")), "members")
    rows = members.select("row_offset", "code").join(roots.withColumnRenamed("node", "row_offset"), "row_offset", "left")
    rows = session.staged(rows.select("row_offset", "code", F.coalesce("root", "row_offset").alias("person_id")), "members")
    people = rows.groupBy("person_id", "code").agg(F.count(F.lit(1)).alias("n")).groupBy("person_id").agg(
        F.sum("n").alias("person_rows"), F.count("code").alias("person_codes"))
    return looked_up(rows, people, "person_id", ["row_offset"]).select(
        "row_offset", "code", "person_id", "person_rows", "person_codes")
