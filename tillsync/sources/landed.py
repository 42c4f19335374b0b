"""Landed API responses: de-duplication, opening and element extraction.

Each landed response is one row ``(response_id, dataset, kind, start_date,
end_date, request_offset, site_codes, http_status, body, received_at)``.
Day responses carry the sealed rows of one calendar day, offset pages carry
a clear JSON envelope around the sealed rows, site responses carry sealed
``result``/``site_code`` parts.  Opening a response is a chain of built-in
expressions (JSON envelope, strict Base64, AES, JSON array check), so
decryption and parsing run in parallel on the executors, one response per
row, and nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync.functions import crypto, payload
from tillsync.functions.evaluate import once as _once
from tillsync.sources.tables import read_table

# Largest number of repeated response ids broadcast to split copies from
# unique responses; beyond it the copies are removed with a shuffle.
REPEATED_ID_BROADCAST_LIMIT = 5_000_000

# Reasons a landed response cannot be loaded, in the order they are checked.
REJECT_REASONS = ("http_status", "envelope", "decrypt", "json")


def read_landed(spark: SparkSession, tables_dir: str, table: str = "api_responses") -> DataFrame:
    """Landed responses; a table of offset pages alone has no columns for days and sites."""
    df = read_table(spark, tables_dir, table)
    if "kind" in df.columns:
        return df
    none = {"start_date": "date", "end_date": "date", "site_codes": "array<string>"}
    return df.withColumns({"kind": F.lit("offset"), **{c: F.lit(None).cast(t) for c, t in none.items()}})


def distinct_responses(df: DataFrame, key: str = "response_id",
                       broadcast_limit: int = REPEATED_ID_BROADCAST_LIMIT) -> DataFrame:
    """One row per response id; landed copies of a response are identical.

    Only the ids travel through the shuffle that finds repeated responses
    (with map-side partial counts).  When the repeated ids fit the broadcast
    limit, unique responses pass through without any shuffle and only the
    repeated ones are de-duplicated, so bodies are never shuffled in bulk.
    """
    repeated = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    n_repeated = repeated.count()
    if n_repeated == 0:
        return df
    if n_repeated > broadcast_limit:
        return df.dropDuplicates([key])
    ids = F.broadcast(repeated)
    once = df.join(ids, key, "left_anti")
    copies = df.join(ids, key, "left_semi").dropDuplicates([key])
    return once.unionByName(copies)


def open_responses(df: DataFrame, secret: str) -> DataFrame:
    """Add the opened payload and the first reason it cannot be loaded.

    Added columns: ``offset_value`` (offset pages), ``plaintext`` (BINARY,
    null unless the status is 200 and the ciphertext opens), ``payload``
    (its UTF-8 text), ``row_count`` (elements when the payload is a JSON
    array) and ``reason`` (null for a loadable response).  Each expensive
    step (envelope parse, decryption, array scan) runs once per response.

    Of a key that stands several times in an element, the last value counts.
    Spark refuses such elements unless its session allows them, which is set here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    is_offset = F.col("kind") == "offset"
    env = F.when(is_offset, payload.envelope("body"))
    step1 = _once(df, __env_value=env.getField("value"), offset_value=env.getField("offset_value"))
    ciphertext = F.when(is_offset, F.col("__env_value")).otherwise(F.col("body"))
    step2 = _once(step1, plaintext=F.when(F.col("http_status") == 200, crypto.decrypt_text(ciphertext, secret)))
    step3 = _once(step2.withColumn("payload", F.col("plaintext").cast("string")),
                  row_count=payload.array_length("payload").cast("bigint"))
    # Numbers and objects are read as text too; only what did not open is parsed again to tell.
    sealed_text = F.col("plaintext").isNotNull() | payload.field(payload.parse_element("body"), "value", "string").isNotNull()
    envelope_ok = ~is_offset | (F.col("__env_value").isNotNull() & F.col("offset_value").isNotNull() & sealed_text)
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(~envelope_ok, F.lit("envelope"))
        .when(F.col("plaintext").isNull(), F.lit("decrypt"))
        .when(F.col("row_count").isNull(), F.lit("json"))
    )
    return step3.withColumn("reason", reason).drop("__env_value")


def landed(spark: SparkSession, tables_dir: str, secret: str, dataset: str | None = None,
           kind: str | None = None, where: Column | None = None, table: str = "api_responses") -> DataFrame:
    """Distinct landed responses of a dataset and kind, opened with the secret.

    Filters on dataset, kind and ``where`` are applied before de-duplication
    and reach the Parquet scan.
    """
    df = read_landed(spark, tables_dir, table)
    if dataset is not None:
        df = df.filter(F.col("dataset") == dataset)
    if kind is not None:
        df = df.filter(F.col("kind") == kind)
    if where is not None:
        df = df.filter(where)
    return open_responses(distinct_responses(df), secret)


def loadable(opened: DataFrame) -> DataFrame:
    return opened.filter(F.col("reason").isNull())


def elements(opened: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of each loadable response: ``keep`` + pos + element.

    A response that cannot be loaded has no payload array, so it yields no
    element without a separate filter.
    """
    rows = opened.select(
        *keep, F.posexplode(payload.array_elements("payload")).alias("pos", "__text")
    )
    return parsed_elements(rows)


def parsed_elements(rows: DataFrame, text: str = "__text") -> DataFrame:
    """Replace element texts by their VARIANT, parsed exactly once per element.

    Every typed field reads the parsed element; produced by a one-row
    generator, the VARIANT is not re-parsed for each field that reads it.
    """
    return _once(rows, element=payload.parse_element(text)).drop(text)


def site_parts(opened: DataFrame, keep: list[str]) -> DataFrame:
    """Elements of loadable site responses as ``part``, ``result`` and ``site_code``."""
    parts = opened.select(
        *keep, F.posexplode(payload.array_elements("payload")).alias("part", "element")
    )
    parsed = F.from_json("element", "result array<string>, site_code array<string>")
    return parts.select(*keep, "part", parsed.getField("result").alias("result"),
                        parsed.getField("site_code").alias("site_code"))


def site_presence(opened: DataFrame) -> Column:
    """Kept flag of a site response: false when its last site_code array is empty."""
    parts = F.from_json("payload", "array<struct<site_code: array<string>>>")
    listed = F.filter(F.transform(parts, lambda p: p.getField("site_code")), lambda s: s.isNotNull())
    last = F.try_element_at(listed, F.lit(-1))
    return last.isNull() | (F.size(last) > 0)
