"""End-to-end loads: facts by day, dimensions by offset, per-site catch-up.

Every load follows the same shape: resolve the batch from the cursor,
open the landed responses on the executors, stage the batch once as a
table (cutting lineage, so each sink reads the staged copy instead of
decrypting again), write each enabled sink idempotently, and only then
append the load log that moves the cursor.  A failing sink raises before
the log is written, so the cursor stays and a rerun repeats the batch with
the same row ids.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsync import session
from tillsync.functions import ids, payload
from tillsync.operators import bills, cursors, derive, history, pages, payload_rows, shape
from tillsync.plans.cursors import AS_OF
from tillsync.plans.members import ITEM_COLUMN_MAP
from tillsync.plans.warehouse import Warehouse, fresh_warehouse
from tillsync.sinks import archive, csv, keyed, loadlog, paths
from tillsync.sources import landed
from tillsync.plans.reference_sql import BILL_DAY
from tillsync.sources.tables import POS_LINE_COLUMNS, read_table

SALES_COLUMNS = ["id", "load_day"] + [n for n, _ in payload.SALES_FIELDS] + ["savings", "tagged"]
COLLECTION_COLUMNS = ["id", "load_day"] + [n for n, _ in payload.COLLECTION_FIELDS] + ["billyear", "tagged"]
RESPONSE_COLUMNS = ["response_id", "dataset", "kind", "start_date", "end_date", "request_offset",
                    "offset_value", "http_status", "received_at", "reason", "row_count"]

# Line-table rows of the sales cursor day (the day read from the source cursor).
LOAD_INCREMENTAL_BY_DATE_SQL = f"""
WITH c AS (SELECT CAST(strptime(final_date, '%d-%b-%y') AS DATE) AS d FROM sync_state WHERE dataset = 'sales')
SELECT {", ".join(POS_LINE_COLUMNS)}, bill_day AS load_day
FROM (SELECT *, {BILL_DAY} AS bill_day FROM pos_lines)
WHERE bill_day >= (SELECT d FROM c) AND bill_day < (SELECT d FROM c) + 1
"""

# Item rows after the stored items offset, with the new offset.
LOAD_INCREMENTAL_BY_OFFSET_SQL = """
WITH o AS (SELECT coalesce(max(last_offset), 0) AS o FROM sync_state WHERE dataset = 'items')
SELECT *, max(row_offset) OVER () AS new_offset FROM item_catalog WHERE row_offset > (SELECT o FROM o)
"""


@dataclass
class LoadResult:
    """Rows a load produced (staged) and how each landed response was judged."""

    dataset: str
    rows: DataFrame
    responses: DataFrame  # response_id, dataset, accepted, rows_loaded


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _secret(spark: SparkSession, secret: str | None) -> str:
    return secret or session.setting(spark, "source.secret")


def _stage(df: DataFrame, wh: Warehouse, *parts: str) -> DataFrame:
    """Write a batch once and read it back: later sinks share the copy."""
    path = wh.path("batches", *parts)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def _opened(spark, tables_dir, wh: Warehouse, run_id: str, secret, dataset=None, kind=None, where=None,
            extra: dict | None = None, pages: str = "api_responses") -> Iterator[DataFrame]:
    """Open the batch's responses once and stage them without their sealed bodies.

    Rows and judgements both read the staged copy, so payloads are decrypted
    once, only the needed columns are read back, and a lost executor
    recomputes from the staged table instead of the landing.  The copy holds
    everything the source sent in clear text, so it is removed at the end of
    the block; what later steps need is staged inside it.
    """
    opened = landed.landed(spark, tables_dir, _secret(spark, secret), dataset, kind, where, pages)
    for name, expr in (extra or {}).items():
        opened = opened.withColumn(name, expr(opened))
    table = f"{dataset or kind}_opened"
    try:
        yield _stage(opened.drop("body", "plaintext"), wh, table, run_id)
    finally:
        paths.remove_own_folder(spark, wh.path("batches", table, run_id))


def _write_rejects(wh: Warehouse, rejected: DataFrame, run_id: str, name: str) -> None:
    """Upsert rejected responses into the dataset's own reject table (by response id)."""
    out = rejected.select("response_id", "dataset", "kind", "start_date", "request_offset", "received_at",
                          "reason").withColumn("run_id", F.lit(run_id))
    keyed.write_to(out, wh.target("rejects", name), ["response_id"], "dataset", unique_keys=True)


def _day_counts(spark: SparkSession, rows: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows per day of [start, end) with empty days as 0."""
    grid = pages.day_grid(spark, ["_"], start, end).select("day")
    counts = rows.groupBy(F.col("load_day").alias("day")).agg(F.count(F.lit(1)).alias("count"))
    return grid.join(counts, "day", "left").select(
        F.col("day").alias("start_date"), F.date_add("day", 1).alias("end_date"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def _write_day_audit(wh: Warehouse, dataset: str, per_day: DataFrame) -> None:
    """JSON audit lines (count, start_date, end_date) and the per-day count table."""
    per_day.select("count", "start_date", "end_date").write.mode("append").json(
        wh.path("audit", dataset, "lines"))
    table = per_day.select(F.current_timestamp().alias("created_at"), "count", "start_date",
                           F.lit(dataset).alias("dataset"))
    keyed.write_to(table, wh.target("audit", f"{dataset}_count"), ["dataset", "start_date"], "dataset")


def _resolve_days(spark, tables_dir, wh, dataset, start, end) -> tuple[dt.date, dt.date]:
    if (start is None) != (end is None):
        raise ValueError("give both start and end dates, or neither")
    if start is not None:
        return _day(start), _day(end)
    state = read_table(spark, tables_dir, "sync_state")
    c = loadlog.date_cursor(spark, state, wh.root, dataset)
    if c is None:
        raise ValueError(f"no stored cursor for {dataset} and no dates given")
    return c, c + dt.timedelta(days=1)


def landed_day_span(spark: SparkSession, tables_dir: str, dataset: str) -> tuple[dt.date, dt.date]:
    """[first landed day, last landed day + 1) of a fact dataset."""
    df = landed.read_landed(spark, tables_dir).filter((F.col("dataset") == dataset) & (F.col("kind") == "day"))
    lo, hi = df.agg(F.min("start_date"), F.max("start_date")).first()
    if lo is None:
        today = dt.date.today()
        return today, today
    return lo, hi + dt.timedelta(days=1)


# ----------------------------------------------------------------------------- facts

def sales_lines(rows: DataFrame) -> DataFrame:
    """Sales lines with what the store derives: load_day, savings and tagged."""
    return derive.add_tagged_flag(derive.add_savings(rows.withColumn("load_day", F.col("start_date"))))


def sales_batch(opened: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Store shape of sales lines: id, load_day, the line, savings and tagged."""
    rows = sales_lines(payload_rows.sales_rows(opened) if rows is None else rows)
    return shape.add_row_id(rows.select(*SALES_COLUMNS[1:])).select(*SALES_COLUMNS)


def collections_batch(opened: DataFrame) -> DataFrame:
    rows = payload_rows.record_rows(opened, payload.COLLECTION_FIELDS, keep=("response_id", "start_date"))
    rows = derive.add_bill_year(rows.withColumn("load_day", F.col("start_date")))
    rows = derive.add_tagged_flag(rows)
    return shape.add_row_id(rows.select(*COLLECTION_COLUMNS[1:])).select(*COLLECTION_COLUMNS)


def sales_batch_schema(spark: SparkSession) -> str:
    """DDL of the sales store rows."""
    types = dict(payload.SALES_FIELDS)
    return ", ".join(["id string", "load_day date"] + [f"{n} {types[n]}" for n in SALES_COLUMNS[2:-2]]
                     + ["savings double", "tagged string"])


def bill_detail_documents(batch: DataFrame) -> DataFrame:
    """One bill-detail document per bill and load day, with a stable document id."""
    picked = bills.least_per_group(bills.with_bill_time(batch), ["load_day", "ts", "billno", "admsite_code"])
    doc_id = ids.uuid_form(F.md5(F.to_json(F.struct("load_day", "ts", "billno", "admsite_code"),
                                           {"timeZone": "UTC"})))
    return picked.select(doc_id.alias("doc_id"), "load_day", *bills.DETAIL_COLUMNS)


def fan_out_sales(batch: DataFrame, wh: Warehouse, archived: bool = False) -> None:
    """Send a sales batch to the store, the line and bill-detail indexes and, unless it is ``archived``, the archive."""
    if wh.store:
        keyed.write_to(batch, wh.target("store", "sales"), ["id"], "load_day", unique_keys=True)
    if wh.index:
        lines = derive.parse_bill_timestamp(derive.add_day_key(batch)).withColumnRenamed("id", "doc_id")
        keyed.write_to(lines, wh.target("index", "sales_lines", "json"), ["doc_id"], "load_day",
                       unique_keys=True)
        keyed.write_to(bill_detail_documents(batch), wh.target("index", "bill_details", "json"), ["doc_id"],
                       "load_day", unique_keys=True)
    if not archived:
        archive_sales(batch, wh.path("archive", "sales"))


def archive_sales(batch: DataFrame, root: str) -> None:
    """Write the sales lines of each loaded day to the daily archive, without what the store derives."""
    base = batch.drop("savings", "tagged").filter(F.col("load_day").isNotNull())
    archive.archive_daily_csv(base, root, "load_day", keep_day_col=True)


def restore_sales(spark: SparkSession, archive_root: str, wh: Warehouse) -> DataFrame:
    """Rebuild the sales store and both search indexes from the daily archive alone.

    Ids are the archived ones, so restoring again, or loading a day again later,
    changes nothing.  Cursors and the archive stay as they are.  Returns the store.
    """
    archived = StructType([f for f in StructType.fromDDL(sales_batch_schema(spark)).fields if f.name in SALES_COLUMNS[:-2]])
    rows = csv.read_exact(spark, archive_root, csv.extended(archived, [("year", "int"), ("month", "int"), ("day", "int")]))
    batch = derive.add_tagged_flag(derive.add_savings(rows)).select(*SALES_COLUMNS)
    fan_out_sales(_stage(batch, wh, "restored_sales", uuid.uuid4().hex), wh, archived=True)
    return read_sales_store(spark, wh)


def backfill_sales_column(spark: SparkSession, tables_dir: str, wh: Warehouse, key: str, secret: str | None = None) -> DataFrame:
    """Add a key that earlier loads dropped to the sales store, from the landed responses; returns the store.

    Ids follow from a line's content and its rank among equal lines.  So the
    stored row of a sent value is known by its id, and only rows that get a
    value are written.  Of equal lines, the first ones get the values in their
    order, which a second run repeats.  All other values, ids and cursors stay.
    Keys that the store still lacks are listed under ``audit/sales/unstored_keys``.
    """
    target, sent = wh.target("store", "sales"), payload.sent_value("element", key, "string")
    store = keyed.read_table(spark, target)
    opened = landed.landed(spark, tables_dir, _secret(spark, secret), "sales", "day", F.col("start_date").isNotNull())
    elements = landed.elements(opened, ["start_date"])

    names = F.explode(F.map_keys(F.try_variant_get("element", "$", "map<string, variant>")))
    counts = elements.select(names.alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("elements"))
    counts.filter(~F.col("key").isin(*store.columns, key)).write.json(wh.path("audit", "sales", "unstored_keys", uuid.uuid4().hex))

    noted = elements.withColumn("sent", sent).filter("sent is not null")
    rows = sales_lines(payload_rows.typed_sales(noted, ["start_date", "sent"]))
    content = ids.content_hash([F.col(c) for c in SALES_COLUMNS[1:]])
    values = rows.select(content.alias("content"), "sent").groupBy("content", "sent").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("content").orderBy("sent").rowsBetween(Window.unboundedPreceding, -1)
    values = values.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    ranks = F.explode(F.sequence(F.col("start") + 1, F.col("start") + F.col("n")))
    values = values.select("content", "sent", ranks.alias("rank")).select(ids.ranked_uuid(F.col("content"), F.col("rank")).alias("id"), "sent")

    changed = store.join(values, "id")
    if key in store.columns:
        changed = changed.filter(~F.col(f"`{key}`").eqNullSafe(F.col("sent")))
    changed = _stage(changed.withColumn(key, F.col("sent")).drop("sent"), wh, "sales_backfill", uuid.uuid4().hex)
    if key not in store.columns or not changed.isEmpty():
        keyed.write_to(changed, target, ["id"], "load_day", unique_keys=True)
    return keyed.read_table(spark, target).select(*SALES_COLUMNS, key)


def fan_out_collections(batch: DataFrame, wh: Warehouse) -> None:
    if wh.store:
        keyed.write_to(batch, wh.target("store", "collections"), ["id"], "load_day", unique_keys=True)
    if wh.index:
        docs = derive.parse_bill_timestamp(shape.drop_storage_columns(batch.withColumnRenamed("id", "doc_id"),
                                                                      ["createdon", "billyear"]))
        keyed.write_to(docs, wh.target("index", "collections", "json"), ["doc_id"], "load_day",
                       unique_keys=True)
    base = batch.drop("billyear", "tagged").filter(F.col("load_day").isNotNull())
    archive.archive_daily_csv(base, wh.path("archive", "collections"), "load_day", keep_day_col=True)


def held_days(responses: DataFrame) -> DataFrame:
    """Days with a rejected response and no good one received after it (``start_date``, ``held``)."""
    bad = F.col("reason").isNotNull()
    latest = responses.groupBy("start_date").agg(
        F.count_if(bad).alias("n_bad"), F.max(F.when(bad, F.col("received_at"))).alias("bad_at"),
        F.max(F.when(~bad, F.col("received_at"))).alias("good_at"))
    retried = F.coalesce(F.col("good_at") > F.col("bad_at"), F.lit(False))
    return latest.filter((F.col("n_bad") > 0) & ~retried).select("start_date", F.lit(True).alias("held"))


def load_days(spark: SparkSession, tables_dir: str, wh: Warehouse, dataset: str = "sales", start=None,
              end=None, secret: str | None = None, every_day: bool = False) -> LoadResult:
    """Load a fact dataset for [start, end) (default: the day at its cursor).

    With ``every_day`` the load takes every landed response of the dataset,
    without date limits (a response without a day included); the audit and
    the log then cover the landed span.
    """
    if every_day:
        start, end = landed_day_span(spark, tables_dir, dataset)
        in_range = None
    else:
        start, end = _resolve_days(spark, tables_dir, wh, dataset, start, end)
        in_range = (F.col("start_date") >= F.lit(start)) & (F.col("start_date") < F.lit(end))
    run_id = uuid.uuid4().hex
    make = sales_batch if dataset == "sales" else collections_batch
    with _opened(spark, tables_dir, wh, run_id, secret, dataset, "day", in_range) as opened:
        batch = _stage(make(opened), wh, dataset, run_id)
        responses = _stage(opened.select(*RESPONSE_COLUMNS), wh, f"{dataset}_responses", run_id)
    (fan_out_sales if dataset == "sales" else fan_out_collections)(batch, wh)
    per_day = _day_counts(spark, batch, start, end).persist()
    _write_day_audit(wh, dataset, per_day)
    rejected = responses.filter(F.col("reason").isNotNull())
    _write_rejects(wh, rejected, run_id, dataset)
    # A rejected day is logged without a count, which holds the cursor there.
    entries = per_day.join(held_days(responses), "start_date", "left").select(
        F.lit(dataset).alias("dataset"), "start_date", "end_date",
        F.when(F.col("held").isNull(), F.col("count")).alias("row_count"))
    loadlog.append_log(entries, wh.root, run_id)
    per_day.unpersist()
    judged = responses.select("response_id", "dataset", F.col("reason").isNull().alias("accepted"),
                              F.when(F.col("reason").isNull(), F.col("row_count")).alias("rows_loaded"))
    return LoadResult(dataset, batch, judged)


# ----------------------------------------------------------------------------- dimensions

def _finish_pages(wh: Warehouse, responses: DataFrame, run_id: str, dataset: str) -> None:
    """Write the pages that were not accepted to the reject table, and log the others, which moves the cursor."""
    rejected = responses.filter(~F.col("accepted")).withColumn(
        "reason", F.coalesce("reason", F.when(F.col("row_count") == 0, F.lit("empty")).otherwise(
            F.lit("not_advancing"))))
    _write_rejects(wh, rejected, run_id, dataset)
    entries = responses.filter("accepted").select(
        F.lit(dataset).alias("dataset"), F.col("request_offset").alias("start_offset"),
        F.col("offset_value").alias("last_offset"), F.col("row_count"))
    loadlog.append_log(entries, wh.root, run_id)


def load_pages(spark: SparkSession, tables_dir: str, wh: Warehouse, dataset: str,
               from_offset: int | None = None, secret: str | None = None, every_page: bool = False,
               infer_columns: bool = False, table: str = "api_responses") -> LoadResult:
    """Load the accepted offset pages of a dimension dataset after an offset.

    With ``every_page`` every landed page of the dataset is judged, those
    without a request offset included (they are never accepted).  With
    ``infer_columns`` site rows keep every key the source sent as a column
    (types inferred from the payloads) instead of the declared site columns;
    the store then has the columns of all loads, in types that hold their values.
    """
    if not (wh.store or wh.index):
        # Dimension pages are not archived: with both sinks off nothing would be written.
        raise ValueError(f"no sink enabled for {dataset}: switch on the store or the index")
    if from_offset is None:
        state = read_table(spark, tables_dir, "sync_state")
        from_offset = loadlog.offset_cursor(spark, state, wh.root, dataset)
    run_id = uuid.uuid4().hex
    where = None if every_page else F.col("request_offset") >= F.lit(from_offset)
    unfilled = []
    with _opened(spark, tables_dir, wh, run_id, secret, dataset, "offset", where, pages=table) as opened:
        accepted = opened.filter(pages.page_accepted())
        if dataset == "customers":
            # Ids depend on the response too, so they are the same however pages are split over loads.
            rows = shape.keep_columns(payload_rows.record_rows(accepted, payload.CUSTOMER_FIELDS, as_sent=True),
                                      ("code", "lpcardno", "response_id"))
            batch = _stage(shape.add_row_id(rows).select("id", "code", "lpcardno"), wh, dataset, run_id)
            store = shape.fill_null_strings(batch, ["lpcardno"])
            key = ["id"]
        elif dataset == "sites" and infer_columns:
            elements = landed.elements(accepted, [])
            columns = {"row_offset": (["row_offset"], "bigint"), "site_code": (["site_code"], "string")}
            columns |= payload_rows.sent_columns(elements)
            unfilled = [c for c, (_, dtype) in columns.items() if dtype == "void"]
            # The id follows from the site alone, so it stays when columns are added.
            batch = _stage(payload_rows.sent_rows(elements, columns).withColumn("id", ids.uuid_form(F.md5("site_code"))),
                           wh, dataset, run_id)
            store, key = batch, ["site_code"]
        elif dataset == "sites":
            rows = payload_rows.record_rows(accepted, payload.SITE_FIELDS, as_sent=True).drop("response_id", "pos")
            batch = _stage(shape.add_row_id(rows).select("id", *rows.columns), wh, dataset, run_id)
            store, key = batch, ["site_code"]
        elif dataset == "items":
            rows = payload_rows.record_rows(accepted, payload.ITEM_FIELDS, as_sent=True)
            # The row's offset says which version of an item is the latest; it is not stored.
            store = _stage(shape.rename_by_mapping(rows, ITEM_COLUMN_MAP | {"row_offset": "row_offset"}), wh, dataset, run_id)
            batch, key = store.drop("row_offset"), ["icode"]
        else:
            raise ValueError(f"unknown dimension dataset {dataset!r}")
        responses = _stage(opened.select(*RESPONSE_COLUMNS, pages.page_accepted().alias("accepted")), wh,
                           f"{dataset}_responses", run_id)
    latest = keyed.one_per_key(store, key, "row_offset" if "row_offset" in store.columns else None)
    if dataset == "items":
        latest = latest.drop("row_offset")
    latest = latest.withColumns({c: F.lit(None) for c in unfilled})  # later values decide on the type
    if wh.store:
        keyed.write_to(latest, wh.target("store", dataset), key, unique_keys=True)
    if wh.index:
        docs = (batch.withColumnRenamed("id", "doc_id") if dataset == "customers"
                else latest.drop("id").withColumn("doc_id", F.col(key[0])))
        keyed.write_to(docs, wh.target("index", dataset, "json"), ["doc_id"], unique_keys=True)
    good = responses.filter("accepted")
    good.select(F.col("request_offset").cast("string").alias("start_offset"),
                F.col("offset_value").cast("string").alias("last_offset")).write.mode("append").json(
        wh.path("audit", dataset, "offsets"))
    _finish_pages(wh, responses, run_id, dataset)
    judged = responses.select("response_id", "dataset", "accepted",
                              F.when(F.col("accepted"), F.col("row_count")).alias("rows_loaded"))
    return LoadResult(dataset, batch, judged)


SITE_STATE = ["site_name", "city", "zone", "status", "opened_on"]


def load_site_history(spark: SparkSession, tables_dir: str, wh: Warehouse, from_offset: int | None = None,
                      secret: str | None = None) -> DataFrame:
    """Add the versions of outlets in the landed master pages to the history table, and return it.

    By default the load goes on after the last offset it has loaded.  A later
    page closes an outlet's latest version and never changes older ones, so
    page after page or all at once, the history ends the same.
    """
    if from_offset is None:
        from_offset = loadlog.offset_cursor(spark, None, wh.root, "site_history")
    run_id, target = uuid.uuid4().hex, wh.target("history", "sites")
    where = F.col("request_offset") >= F.lit(from_offset)
    with _opened(spark, tables_dir, wh, run_id, secret, "sites", "offset", where, pages="master_pages") as opened:
        rows = payload_rows.record_rows(opened.filter(pages.page_accepted()), payload.SITE_FIELDS, ("received_at",), as_sent=True)
        stored = keyed.read_table(spark, target)
        latest = stored.filter("until_offset is null") if stored is not None else None
        versions = _stage(history.next_versions(rows.filter("site_code is not null"), latest, "site_code", SITE_STATE),
                          wh, "site_history", run_id)
        responses = _stage(opened.select(*RESPONSE_COLUMNS, pages.page_accepted().alias("accepted")), wh,
                           "site_history_responses", run_id)
    keyed.write_to(versions, target, ["site_code", "version"], unique_keys=True)
    _finish_pages(wh, responses, run_id, "site_history")
    return keyed.read_table(spark, target).select("site_code", "version", *SITE_STATE, "from_offset", "until_offset", "received_at")


# ----------------------------------------------------------------------------- per-site catch-up

def current_site_cursors(spark: SparkSession, tables_dir: str, wh: Warehouse) -> DataFrame:
    stored = keyed.read_table(spark, wh.target("cursors", "sites"))
    if stored is not None:
        return stored.select("id", "site_code", "final_date")
    return read_table(spark, tables_dir, "site_cursors")


def load_site_catch_up(spark: SparkSession, tables_dir: str, wh: Warehouse, as_of: dt.date | None = AS_OF,
                       secret: str | None = None) -> LoadResult:
    """Load lagging sites' sales from kept site responses; move present sites' cursors."""
    run_id = uuid.uuid4().hex
    where = F.col("start_date") < F.lit(as_of) if as_of is not None else None
    with _opened(spark, tables_dir, wh, run_id, secret, kind="site", where=where,
                 extra={"kept": landed.site_presence}) as opened:
        kept = opened.filter(F.col("reason").isNull() & F.col("kept"))
        rows = payload_rows.site_sales_rows(kept)
        batch = _stage(sales_batch(kept, rows), wh, "site_sales", run_id)
        reported = _stage(
            landed.site_parts(kept, ["start_date"]).select(F.explode("site_code").alias("site_code"),
                                                           F.col("start_date").alias("day")).distinct(),
            wh, "site_sales_reported", run_id)
        counts = rows.groupBy("response_id").agg(F.count(F.lit(1)).alias("__n"))
        responses = _stage(opened.join(counts, "response_id", "left").select(
            *RESPONSE_COLUMNS, "kept", F.coalesce("__n", F.lit(0)).alias("result_rows")), wh, "site_sales_responses", run_id)
    if wh.store:
        keyed.write_to(batch, wh.target("store", "sales"), ["id"], "load_day", unique_keys=True)
    per_day = batch.groupBy(F.col("load_day").alias("start_date")).agg(
        F.count(F.lit(1)).alias("count")).withColumn("end_date", F.date_add("start_date", 1))
    _write_day_audit(wh, "site_sales", per_day)
    bad = responses.filter(F.col("reason").isNotNull() | ~F.col("kept")).withColumn(
        "reason", F.coalesce("reason", F.lit("absent")))
    _write_rejects(wh, bad, run_id, "site_sales")
    moved = cursors.advance_site_cursors(current_site_cursors(spark, tables_dir, wh), reported)
    moved = _stage(moved, wh, "site_cursors", run_id)
    keyed.write_to(moved, wh.target("cursors", "sites"), ["id"])
    entries = reported.select(F.lit("site_sales").alias("dataset"), "site_code", F.col("day").alias("start_date"),
                              F.date_add("day", 1).alias("end_date"))
    loadlog.append_log(entries, wh.root, run_id)
    accepted = F.col("reason").isNull() & F.col("kept")
    judged = responses.select("response_id", "dataset", accepted.alias("accepted"),
                              F.when(accepted, F.col("result_rows")).alias("rows_loaded"))
    return LoadResult("site_sales", batch, judged)


# ----------------------------------------------------------------------------- runnable jobs

def sync_sales(spark: SparkSession, tables_dir: str, start=None, end=None, secret: str | None = None,
               wh: Warehouse | None = None) -> DataFrame:
    """Load sales lines of [start, end) (default: the cursor day) into every sink."""
    wh = wh or fresh_warehouse(spark, "sync_sales")
    return load_days(spark, tables_dir, wh, "sales", start, end, secret).rows


def sync_collections(spark: SparkSession, tables_dir: str, start=None, end=None, secret: str | None = None,
                     wh: Warehouse | None = None) -> DataFrame:
    wh = wh or fresh_warehouse(spark, "sync_collections")
    return load_days(spark, tables_dir, wh, "collections", start, end, secret).rows


def sync_customers(spark: SparkSession, tables_dir: str, from_offset: int | None = None,
                   secret: str | None = None, wh: Warehouse | None = None) -> DataFrame:
    wh = wh or fresh_warehouse(spark, "sync_customers")
    return load_pages(spark, tables_dir, wh, "customers", from_offset, secret).rows


def sync_sites(spark: SparkSession, tables_dir: str, from_offset: int | None = None,
               secret: str | None = None, wh: Warehouse | None = None, infer_columns: bool = False) -> DataFrame:
    """Load site pages with all their columns (``infer_columns``: every key sent)."""
    wh = wh or fresh_warehouse(spark, "sync_sites")
    return load_pages(spark, tables_dir, wh, "sites", from_offset, secret, infer_columns=infer_columns).rows


def sync_sites_inferred(spark: SparkSession, tables_dir: str, from_offset: int | None = None,
                        secret: str | None = None, wh: Warehouse | None = None) -> DataFrame:
    """The sites store after loading the landed master pages with every key they carry.

    By default a load goes on after the last offset that the warehouse has
    loaded.  Columns are in name order; page after page or all at once, the
    store ends the same.
    """
    wh = wh or fresh_warehouse(spark, "sync_sites_inferred")
    if from_offset is None:
        from_offset = loadlog.offset_cursor(spark, None, wh.root, "sites")
    load_pages(spark, tables_dir, wh, "sites", from_offset, secret, infer_columns=True, table="master_pages")
    store = keyed.read_table(spark, wh.target("store", "sites"))
    return store.select(*[F.col(f"`{c}`") for c in sorted(store.columns)])


def site_history(spark: SparkSession, tables_dir: str, secret: str | None = None, wh: Warehouse | None = None) -> DataFrame:
    """Every version of each outlet's master data, which the sites store overwrites."""
    return load_site_history(spark, tables_dir, wh or fresh_warehouse(spark, "site_history"), secret=secret)


def sync_items(spark: SparkSession, tables_dir: str, from_offset: int | None = None,
               secret: str | None = None, wh: Warehouse | None = None) -> DataFrame:
    wh = wh or fresh_warehouse(spark, "sync_items")
    return load_pages(spark, tables_dir, wh, "items", from_offset, secret).rows


def catch_up_site_sales(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                        secret: str | None = None, wh: Warehouse | None = None) -> DataFrame:
    wh = wh or fresh_warehouse(spark, "catch_up_site_sales")
    return load_site_catch_up(spark, tables_dir, wh, as_of, secret).rows


def nightly_sync_all(spark: SparkSession, tables_dir: str, secret: str | None = None,
                     wh: Warehouse | None = None) -> DataFrame:
    """Every dataset load over all landed responses, summarised per dataset.

    A dataset whose load fails is reported with its error in the run log and
    does not stop the others.
    """
    wh = wh or fresh_warehouse(spark, "nightly_sync_all")
    results: list[LoadResult] = []
    failures: list[tuple[str, str]] = []
    # Independent loads run concurrently (each writes its own tables); the
    # site catch-up shares the sales store, so it follows the sales load.
    chains = [
        [("sales", lambda: load_days(spark, tables_dir, wh, "sales", secret=secret, every_day=True)),
         ("site_sales", lambda: load_site_catch_up(spark, tables_dir, wh, AS_OF, secret))],
        [("collections", lambda: load_days(spark, tables_dir, wh, "collections", secret=secret, every_day=True))],
        [("customers", lambda: load_pages(spark, tables_dir, wh, "customers", 0, secret, every_page=True))],
        [("sites", lambda: load_pages(spark, tables_dir, wh, "sites", 0, secret, every_page=True))],
        [("items", lambda: load_pages(spark, tables_dir, wh, "items", 0, secret, every_page=True))],
    ]

    def run_chain(chain):
        for name, job in chain:
            try:
                results.append(job())
            except Exception as exc:  # one dataset's failure must not stop the others
                failures.append((name, f"{type(exc).__name__}: {exc}"))

    with ThreadPoolExecutor(max_workers=len(chains)) as pool:
        list(pool.map(run_chain, chains))
    if failures:
        spark.createDataFrame(failures, "dataset string, error string").write.mode("append").json(
            wh.path("run_failures"))
    judged = spark.createDataFrame([], "response_id bigint, dataset string, accepted boolean, rows_loaded bigint")
    for r in results:
        judged = judged.unionByName(r.responses.select("response_id", "dataset", "accepted",
                                                       F.col("rows_loaded").cast("bigint")))
    # Every landed response counts: one that no load took (outside a load's
    # window, or of a failed load) is rejected.
    every = landed.read_landed(spark, tables_dir).select("response_id", "dataset").distinct()
    judged = every.join(judged, ["response_id", "dataset"], "left").withColumn(
        "accepted", F.coalesce("accepted", F.lit(False)))
    return judged.groupBy("dataset").agg(
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def read_sales_store(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return keyed.read_table(spark, wh.target("store", "sales")).select(*SALES_COLUMNS)


def merge_overlapping_sales_loads(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The sales store after the daily load and the site catch-up both wrote it."""
    wh = fresh_warehouse(spark, "merge_overlapping_sales_loads")
    load_days(spark, tables_dir, wh, "sales", secret=secret, every_day=True)
    load_site_catch_up(spark, tables_dir, wh, None, secret)
    return read_sales_store(spark, wh)


def replay_sales_days(spark: SparkSession, tables_dir: str, first: tuple | None = None,
                      replay: tuple | None = None, interrupted_after_days: int | None = None,
                      secret: str | None = None) -> DataFrame:
    """The sales store after a first load (possibly interrupted) and an overlapping replay.

    By default the first load covers the first half of the landed days and
    stops after half of them; the replay starts a quarter of the way in and
    runs to the end, overlapping the days already loaded.
    """
    lo, hi = landed_day_span(spark, tables_dir, "sales")
    span = (hi - lo).days
    first = first or (lo, lo + dt.timedelta(days=span // 2))
    replay = replay or (lo + dt.timedelta(days=span // 4), hi)
    f_start, f_end = _day(first[0]), _day(first[1])
    if interrupted_after_days is None:
        interrupted_after_days = max((f_end - f_start).days // 2, 1)
    wh = fresh_warehouse(spark, "replay_sales_days")
    done = min(f_end, f_start + dt.timedelta(days=interrupted_after_days))
    load_days(spark, tables_dir, wh, "sales", f_start, done, secret)
    load_days(spark, tables_dir, wh, "sales", _day(replay[0]), _day(replay[1]), secret)
    return read_sales_store(spark, wh)


def fan_out(spark: SparkSession, tables_dir: str, start=None, end=None, secret: str | None = None,
            store: bool = True, index: bool = True) -> DataFrame:
    """Send a sales batch (default: every landed day) to store, indexes and archive.

    ``store`` and ``index`` switch those sinks; the archive is always
    written.  Returns the row count read back from each sink.
    """
    wh = fresh_warehouse(spark, "fan_out")
    wh.store, wh.index = store, index
    every = start is None or end is None
    batch = load_days(spark, tables_dir, wh, "sales", start, end, secret, every_day=every).rows
    store = keyed.read_table(spark, wh.target("store", "sales"))
    lines = keyed.read_table(spark, wh.target("index", "sales_lines", "json"))
    details = keyed.read_table(spark, wh.target("index", "bill_details", "json"))
    archive_schema = csv.extended(batch.drop("savings", "tagged").schema, [("year", "int"), ("month", "int"), ("day", "int")])
    archived = csv.read_exact(spark, wh.path("archive", "sales"), archive_schema)
    parts = [("store", store), ("line_index", lines), ("bill_detail_index", details), ("archive", archived)]
    counts = [(name, df.count() if df is not None else 0) for name, df in parts]
    return spark.createDataFrame(counts, "sink string, rows bigint")


# ----------------------------------------------------------------------------- table sources

def load_incremental_by_date(spark: SparkSession, tables_dir: str, start=None, end=None,
                             wh: Warehouse | None = None) -> DataFrame:
    """Load line-table rows whose bill day is in [start, end) (default: the cursor day).

    The rows land in the warehouse's line table, replacing their days; then
    every day of the range is logged with its row count (empty days as 0),
    which moves the cursor to the range end.  A backfill never moves it back.
    """
    from tillsync.sources import extract

    wh = wh or fresh_warehouse(spark, "load_incremental_by_date")
    start, end = _resolve_days(spark, tables_dir, wh, "sales", start, end)
    run_id = uuid.uuid4().hex
    lines = read_table(spark, tables_dir, "pos_lines")
    rows = extract.extract_date_range(lines, start, end).withColumnRenamed("slice_start", "load_day").drop(
        "slice_end")
    batch = _stage(rows, wh, "sales_lines", run_id)
    (batch.write.option("partitionOverwriteMode", "dynamic").partitionBy("load_day").mode("overwrite")
     .parquet(wh.path("store", "sales_lines")))
    per_day = _day_counts(spark, batch, start, end)
    loadlog.append_log(per_day.select(F.lit("sales").alias("dataset"), "start_date", "end_date",
                                      F.col("count").alias("row_count")), wh.root, run_id)
    return batch


def load_incremental_by_offset(spark: SparkSession, tables_dir: str, offset: int | None = None,
                               wh: Warehouse | None = None) -> DataFrame:
    """Load item master rows after the offset (given, else stored, else 0).

    Rows are upserted into the item store keyed by itemcode, then one log
    entry (start offset, new offset) moves the cursor.  Nothing returned
    leaves the cursor where it was.
    """
    from tillsync.sources import extract

    wh = wh or fresh_warehouse(spark, "load_incremental_by_offset")
    if offset is None:
        offset = loadlog.offset_cursor(spark, read_table(spark, tables_dir, "sync_state"), wh.root, "items")
    run_id = uuid.uuid4().hex
    items = read_table(spark, tables_dir, "item_catalog")
    batch = _stage(extract.extract_after_offset(items, offset, next_col="new_offset"), wh, "items", run_id)
    keyed.write_to(batch.drop("new_offset"), wh.target("store", "items"), ["itemcode"], order_by="row_offset")
    entry = batch.agg(F.max("new_offset").alias("last_offset"), F.count(F.lit(1)).alias("row_count")).filter(
        F.col("last_offset").isNotNull())
    loadlog.append_log(entry.select(F.lit("items").alias("dataset"), F.lit(offset).alias("start_offset"),
                                    "last_offset", "row_count"), wh.root, run_id)
    return batch


def advance_site_cursors(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Site cursors after a catch-up over every kept site response, read back."""
    wh = fresh_warehouse(spark, "advance_site_cursors")
    load_site_catch_up(spark, tables_dir, wh, None, secret)
    return keyed.read_table(spark, wh.target("cursors", "sites")).select("id", "site_code", "final_date")
