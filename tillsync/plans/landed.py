"""Jobs over landed API responses: opening, parsing, judging and auditing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync import session
from tillsync.functions import payload
from tillsync.operators import bills, pages, payload_keys, payload_rows, retries, shape
from tillsync.sources import landed
from tillsync.sources.tables import read_table


def _secret(spark: SparkSession, secret: str | None) -> str:
    return secret or session.setting(spark, "source.secret")


def bill_details_from_payloads(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Bill-detail documents (one line per bill) from sealed daily sales payloads."""
    opened = landed.landed(spark, tables_dir, _secret(spark, secret), "sales", "day")
    rows = payload_rows.sales_rows(opened)
    return bills.bill_details_by_load_day(rows, "start_date")


def decrypt_payloads(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Every distinct landed response with its opened payload bytes and an ok flag."""
    opened = landed.landed(spark, tables_dir, _secret(spark, secret))
    return opened.select("response_id", "dataset", "kind", F.col("plaintext").isNotNull().alias("ok"),
                         "plaintext")


def json_to_rows(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    opened = landed.landed(spark, tables_dir, _secret(spark, secret), "sales", "day")
    return payload_rows.json_to_rows(opened)


def default_missing_field(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    opened = landed.landed(spark, tables_dir, _secret(spark, secret), "sales", "day")
    return payload_rows.sales_rows(opened).select("response_id", "pos", "loyaltydiscount")


def flatten_site_results(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    opened = landed.landed(spark, tables_dir, _secret(spark, secret), kind="site")
    rows = payload_rows.site_sales_rows(opened, default_loyalty=False)
    return rows.select("response_id", "part", "pos", "start_date", *[n for n, _ in payload.SALES_FIELDS])


def keep_columns(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Customer page rows reduced to code and lpcardno, advancing or not."""
    opened = landed.landed(spark, tables_dir, _secret(spark, secret), "customers", "offset")
    rows = payload_rows.record_rows(opened, payload.CUSTOMER_FIELDS, as_sent=True)
    return rows.select("response_id", "pos", *shape.keep_columns(rows).columns)


def keep_advancing_pages(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    opened = landed.landed(spark, tables_dir, _secret(spark, secret), kind="offset")
    return pages.keep_advancing_pages(opened)


def audit_offset_ranges(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Offset range of every accepted page, written as JSON audit lines and read back."""
    opened = landed.landed(spark, tables_dir, _secret(spark, secret), kind="offset")
    folder = session.new_folder(spark, "audit_offset_ranges")
    audited = pages.audit_offset_ranges(opened)
    audited.write.json(folder)
    return spark.read.schema(audited.schema).json(folder)


def audit_daily_counts(spark: SparkSession, tables_dir: str, secret: str | None = None,
                       dataset: str = "sales") -> DataFrame:
    """Rows per non-empty day: JSON audit lines and a count table with creation times."""
    opened = landed.landed(spark, tables_dir, _secret(spark, secret), dataset, "day")
    folder = session.new_folder(spark, "audit_daily_counts")
    counts = pages.audit_daily_counts(opened)
    counts.write.parquet(f"{folder}/counts")
    staged = spark.read.parquet(f"{folder}/counts")
    staged.select("count", "start_date", "end_date").write.json(f"{folder}/lines")
    staged.select(F.current_timestamp().alias("created_at"), "count", "start_date").write.parquet(
        f"{folder}/count_table")
    return staged


def split_empty_days(spark: SparkSession, tables_dir: str, start=None, end=None,
                     secret: str | None = None) -> DataFrame:
    """Requested days of each fact dataset without rows; default: the landed span."""
    datasets = ("sales", "collections")
    opened = landed.landed(spark, tables_dir, _secret(spark, secret), kind="day",
                           where=F.col("dataset").isin(*datasets))
    if start is None or end is None:
        lo, hi = opened.select(F.min("start_date"), F.max("start_date")).first()
        start = start or lo or dt.date(1970, 1, 1)
        end = end or (hi + dt.timedelta(days=1) if hi else start)
    grid = pages.day_grid(spark, datasets, start, end)
    return pages.split_empty_days(opened, grid)


def gate_on_site_presence(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    opened = landed.landed(spark, tables_dir, _secret(spark, secret), kind="site")
    return pages.gate_on_site_presence(opened)


def reject_bad_payloads(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Responses that cannot be loaded, with their first reason, written as a reject table."""
    opened = landed.landed(spark, tables_dir, _secret(spark, secret))
    folder = session.new_folder(spark, "reject_bad_payloads")
    pages.reject_bad_payloads(opened).write.parquet(folder)
    return spark.read.parquet(folder)


def drain_offset_chain(spark: SparkSession, tables_dir: str, dataset: str = "customers",
                       secret: str | None = None) -> DataFrame:
    """Customer rows of every page taken while following offset chains from their starts."""
    opened = landed.landed(spark, tables_dir, _secret(spark, secret), dataset, "offset")
    meta = opened.select("response_id", "request_offset", "offset_value", "row_count", "reason").persist()
    steps, ends = pages.drain_offset_chain(meta)
    ends.write.json(session.new_folder(spark, "drain_offset_chain"))  # final cursor of each chain
    meta.unpersist()  # the walk's results are checkpointed
    rows = payload_rows.record_rows(opened.join(steps, "response_id", "left_semi"), payload.CUSTOMER_FIELDS)
    return rows.join(steps, "response_id").select("response_id", "pos", "step", "code", "lpcardno",
                                                  "row_offset")


def audit_payload_keys(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Keys that the source sends per dataset, with their value types and since when."""
    columns = ["dataset", "kind", "response_id", "received_at", "payload"]
    everything = [landed.landed(spark, tables_dir, _secret(spark, secret), table=t).select(columns)
                  for t in ("api_responses", "master_pages")]
    return payload_keys.payload_keys(everything[0].unionByName(everything[1]))


def requests_to_repeat(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Requests to the source whose failed answers no later answer has settled."""
    return retries.requests_to_repeat(landed.landed(spark, tables_dir, _secret(spark, secret)))


def stale_customer_pages(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Accepted member pages with codes that stand under a smaller offset elsewhere, with their number.

    Only codes and offsets are written to disk; contact data stays sealed.
    """
    opened = landed.landed(spark, tables_dir, _secret(spark, secret), "customers", table="master_pages")
    rows = landed.elements(opened.filter(pages.page_accepted()), ["response_id", "request_offset", "row_count"])
    fields = payload.typed_fields("element", [("code", "string"), ("row_offset", "bigint")])
    rows = session.staged(rows.select("response_id", "request_offset", "row_count", *fields), "customer_codes")
    members = read_table(spark, tables_dir, "loyalty_members").select("code", "row_offset")
    first = (rows.select("code", "row_offset").unionByName(members).filter("code is not null")
             .groupBy("code").agg(F.min("row_offset").alias("first_offset")))
    repeats = rows.join(first, "code").filter("row_offset > first_offset")
    return repeats.groupBy("response_id", "request_offset").agg(
        F.first("row_count").alias("page_rows"), F.count(F.lit(1)).alias("repeat_rows"),
        F.count_distinct("code").alias("repeat_codes"))
