"""Jobs over the point-of-sale line table (and collections beside it)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync import session
from tillsync.functions import dates
from tillsync.operators import approx, bills, derive, masking, reports, shape
from tillsync.operators.joins import small_side
from tillsync.sources import extract
from tillsync.sources.tables import POS_LINE_COLUMNS, read_table
from tillsync.plans.reference_sql import BILL_DAY, BILL_TIME, DIVISION, MASK, SAVINGS

_LINE_COLS = ", ".join(POS_LINE_COLUMNS)
_DETAIL_ORDER = ("division, section, department, cat1, icode, saleamt, netamt, billyear, date")

# One line per bill, the least by the detail columns, nulls first.
DEDUPE_BILLS_SQL = f"""
WITH t AS (
  SELECT {BILL_DAY} AS bill_day, {BILL_TIME} AS billdate, billno, admsite_code, division, section,
         department, cat1, icode, saleamt, netamt, billyear,
         strftime({BILL_TIME}, '%Y-%m-%d') AS date
  FROM pos_lines)
SELECT bill_day, billdate, billno, admsite_code, division, section, department, cat1, icode,
       saleamt, netamt, billyear, date
FROM (SELECT *, row_number() OVER (PARTITION BY bill_day, billdate, billno, admsite_code
                                   ORDER BY division ASC NULLS FIRST, section ASC NULLS FIRST,
                                            department ASC NULLS FIRST, cat1 ASC NULLS FIRST,
                                            icode ASC NULLS FIRST, saleamt ASC NULLS FIRST,
                                            netamt ASC NULLS FIRST, billyear ASC NULLS FIRST,
                                            date ASC NULLS FIRST) AS rn FROM t)
WHERE rn = 1
"""

# Bill-detail documents: the detail columns of one line per bill.
PROJECT_BILL_DETAILS_SQL = f"""
SELECT admsite_code, division, section, department, cat1, icode, saleamt, netamt, billyear, date
FROM ({DEDUPE_BILLS_SQL})
"""

# Every line with its savings.
ADD_SAVINGS_SQL = f"SELECT {_LINE_COLS}, {SAVINGS} AS savings FROM pos_lines"

# Every line with the text bill date replaced by its bill time.
PARSE_BILL_TIMESTAMP_SQL = ("SELECT " + _LINE_COLS.replace("billdate,", f"{BILL_TIME} AS billdate,", 1)
                            + " FROM pos_lines")

# Every line with its yyyy-MM-dd day key.
ADD_DAY_KEY_SQL = f"SELECT {_LINE_COLS}, strftime({BILL_TIME}, '%Y-%m-%d') AS date FROM pos_lines"

# Every collections row with the constant tagged flag.
ADD_TAGGED_FLAG_SQL = "SELECT *, 'n' AS tagged FROM bill_headers"

# Every collections row with the year of its bill day.
ADD_BILL_YEAR_SQL = f"SELECT *, CAST(year({BILL_DAY}) AS INTEGER) AS billyear FROM bill_headers"

# Collections rows without the store-only createdon.
DROP_STORAGE_COLUMNS_SQL = ("SELECT billdate, billno, admsite_code, amount, paymode, counter, customer_code "
                            "FROM bill_headers")

# Daily sales per site.
DAILY_SITE_SALES_SQL = f"""
SELECT bill_day, admsite_code, count(*) AS lines, count(DISTINCT (billdate, billno)) AS bills,
       sum(saleamt) AS saleamt, sum(netamt) AS netamt, sum({SAVINGS}) AS savings,
       count(lpcardno) AS card_lines
FROM (SELECT *, {BILL_DAY} AS bill_day FROM pos_lines) WHERE bill_day IS NOT NULL
GROUP BY bill_day, admsite_code
"""

# Monthly sales per normalized division.
MONTHLY_DIVISION_SALES_SQL = f"""
SELECT date_trunc('month', bill_day)::DATE AS month, {DIVISION} AS division, count(*) AS lines,
       sum(saleamt) AS saleamt, sum(netamt) AS netamt
FROM (SELECT *, {BILL_DAY} AS bill_day FROM pos_lines) WHERE bill_day IS NOT NULL
GROUP BY ALL
"""

# Activity per loyalty card.
LOYALTY_CARD_ACTIVITY_SQL = f"""
SELECT lpcardno, count(*) AS lines, count(DISTINCT (billdate, billno, admsite_code)) AS bills,
       min(bill_day) AS first_day, max(bill_day) AS last_day, sum(netamt) AS netamt,
       sum({SAVINGS}) AS savings
FROM (SELECT *, {BILL_DAY} AS bill_day FROM pos_lines) WHERE lpcardno IS NOT NULL
GROUP BY lpcardno
"""

# The five items with the highest net sales per site.
TOP_ITEMS_PER_SITE_SQL = """
SELECT admsite_code, item_rank, icode, netamt, lines FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY admsite_code ORDER BY netamt DESC, icode ASC) AS INTEGER)
         AS item_rank
  FROM (SELECT admsite_code, icode, sum(netamt) AS netamt, count(*) AS lines FROM pos_lines GROUP BY ALL))
WHERE item_rank <= 5
"""

# Lines posted a day or more after their bill day, per site.
LATE_POSTED_LINES_SQL = f"""
SELECT admsite_code, count(*) AS lines, count(*) FILTER (WHERE delay >= 1) AS late_lines,
       CAST(coalesce(max(delay) FILTER (WHERE delay >= 1), 0) AS INTEGER) AS max_delay_days
FROM (SELECT admsite_code, date_diff('day', {BILL_DAY}, CAST(timezone('UTC', posted_at) AS DATE)) AS delay
      FROM pos_lines WHERE {BILL_DAY} IS NOT NULL)
GROUP BY admsite_code
"""

# Lines failing a check, with the first failing check.
VALIDATE_SALES_LINES_SQL = f"""
SELECT * FROM (
  SELECT {_LINE_COLS},
         CASE WHEN {BILL_TIME} IS NULL THEN 'billdate'
              WHEN billyear IS NULL OR billyear <> year({BILL_TIME}) THEN 'billyear'
              WHEN CAST(admsite_code AS VARCHAR) NOT IN (SELECT site_code FROM store_sites
                                                         WHERE site_code IS NOT NULL) THEN 'site'
         END AS reason
  FROM pos_lines)
WHERE reason IS NOT NULL
"""

# Bills whose lines and collection rows disagree.
RECONCILE_LINES_AND_COLLECTIONS_SQL = """
WITH l AS (SELECT billdate, billno, admsite_code, sum(netamt) AS line_net FROM pos_lines GROUP BY ALL),
     h AS (SELECT billdate, billno, admsite_code,
                  CASE WHEN count(*) FILTER (WHERE amount IS NULL) = 0 THEN sum(amount) END AS amount
           FROM (SELECT DISTINCT * FROM bill_headers) GROUP BY ALL)
SELECT coalesce(l.billdate, h.billdate) AS billdate, coalesce(l.billno, h.billno) AS billno,
       coalesce(l.admsite_code, h.admsite_code) AS admsite_code, l.line_net, h.amount,
       CASE WHEN h.billno IS NULL THEN 'no_header' WHEN l.billno IS NULL THEN 'no_lines' ELSE 'mismatch' END
         AS status
FROM l FULL OUTER JOIN h USING (billdate, billno, admsite_code)
WHERE h.billno IS NULL OR l.billno IS NULL OR h.amount IS NULL OR abs(h.amount - l.line_net) > 1.0
"""

# Lines in one-day slices over the table's whole span of bill days.
EXTRACT_DATE_RANGE_SQL = f"""
SELECT {_LINE_COLS}, bill_day AS slice_start, CAST(bill_day + INTERVAL 1 DAY AS DATE) AS slice_end
FROM (SELECT *, {BILL_DAY} AS bill_day FROM pos_lines) WHERE bill_day IS NOT NULL
"""

# Lines with chosen columns replaced by the MD5 of their trimmed text.
PSEUDONYMIZE_COLUMNS_SQL = ("SELECT " + _LINE_COLS.replace("barcode,", MASK.format(c="barcode") + " AS barcode,")
                            .replace("lpcardno,", MASK.format(c="lpcardno") + " AS lpcardno,") + " FROM pos_lines")

# Nine sales columns each beside its masked value.
BUILD_MASK_LOOKUP_SQL = "SELECT " + ", ".join(
    f"{c}, {MASK.format(c=c)} AS {c}_en" for c in
    ["barcode", "billno", "cat1", "cat2", "department", "division", "icode", "lpcardno", "section"]
) + " FROM pos_lines"

# Paid bills per month and normalized payment mode, identical repeats once.
PAYMENT_MODE_MIX_SQL = f"""
SELECT date_trunc('month', bill_day)::DATE AS month,
       upper(regexp_replace(paymode, '^\\s+|\\s+$', '', 'g')) AS paymode,
       count(*) AS bills, sum(amount) AS amount, count(*) FILTER (WHERE amount IS NULL) AS null_amounts
FROM (SELECT *, {BILL_DAY} AS bill_day FROM (SELECT DISTINCT * FROM bill_headers))
WHERE bill_day IS NOT NULL
GROUP BY ALL
"""

# Items holding at least 0.1% of all lines (exact counts).
APPROX_HEAVY_ITEMS_SQL = """
SELECT icode, count(*) AS lines FROM pos_lines GROUP BY icode
HAVING count(*) >= 0.001 * (SELECT count(*) FROM pos_lines)
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pos_lines")


def _headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bill_headers")


def bill_day_span(lines: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """[first bill day, last bill day + 1) of a line table (one aggregate job)."""
    lo, hi = lines.select(F.min(dates.bill_day("billdate")), F.max(dates.bill_day("billdate"))).first()
    return lo, (hi + dt.timedelta(days=1) if hi else None)


def dedupe_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per bill, chosen deterministically, amounts never summed."""
    return bills.dedupe_bills(_lines(spark, tables_dir))


def project_bill_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill-detail index documents (no bill number) from one line per bill."""
    return bills.project_bill_details(bills.dedupe_bills(_lines(spark, tables_dir)))


def add_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive.add_savings(_lines(spark, tables_dir))


def parse_bill_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive.parse_bill_timestamp(_lines(spark, tables_dir))


def add_day_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive.add_day_key(_lines(spark, tables_dir))


def add_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shape.add_row_id(_lines(spark, tables_dir))


def add_tagged_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive.add_tagged_flag(_headers(spark, tables_dir))


def add_bill_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return derive.add_bill_year(_headers(spark, tables_dir))


def drop_storage_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shape.drop_storage_columns(_headers(spark, tables_dir))


def daily_site_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_site_sales(_lines(spark, tables_dir))


def monthly_division_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_division_sales(_lines(spark, tables_dir))


def loyalty_card_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.loyalty_card_activity(_lines(spark, tables_dir))


def top_items_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_items_per_site(_lines(spark, tables_dir))


def late_posted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_posted_lines(_lines(spark, tables_dir))


def validate_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines failing a check, written as a quarantine table; the valid lines are written beside it."""
    sites = small_side(read_table(spark, tables_dir, "store_sites").select("site_code"))
    lines = _lines(spark, tables_dir)
    folder = session.new_folder(spark, "validate_sales_lines")
    checked = reports.check_sales_lines(lines, sites)
    checked.write.partitionBy("valid").parquet(folder)
    staged = spark.read.parquet(folder)
    return staged.filter(~F.col("valid")).select(*lines.columns, "reason")


def reconcile_lines_and_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.reconcile_lines_and_collections(_lines(spark, tables_dir), _headers(spark, tables_dir))


def extract_date_range(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Lines in one-day slices for [start, end); by default the table's whole span."""
    lines = _lines(spark, tables_dir)
    if start is None or end is None:
        lo, hi = bill_day_span(lines)
        start, end = start or lo, end or hi
    if start is None:
        start = end = dt.date(1970, 1, 1)
    return extract.extract_date_range(lines, start, end)


def pseudonymize_columns(spark: SparkSession, tables_dir: str,
                         columns: tuple[str, ...] = ("lpcardno", "barcode")) -> DataFrame:
    return masking.pseudonymize_columns(_lines(spark, tables_dir), columns)


def build_mask_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return masking.build_mask_lookup(_lines(spark, tables_dir))


def approx_distinct_cards_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_cards_per_site(_lines(spark, tables_dir))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.amount_quantiles(_lines(spark, tables_dir))


def approx_heavy_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_items(_lines(spark, tables_dir))


def payment_mode_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid bills per month and payment mode, to watch the payment mix per period."""
    return reports.payment_mode_mix(_headers(spark, tables_dir))
