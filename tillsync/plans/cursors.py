"""Jobs over site cursors and the site master."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsync import session

from tillsync.operators import cursors
from tillsync.sources import extract
from tillsync.plans.reference_sql import BILL_DAY
from tillsync.sources.tables import POS_LINE_COLUMNS, read_table

# The catch-up date of the landed data: sites load up to the day before it.
AS_OF = dt.date(2025, 1, 1)
# First date given to a newly seeded site cursor.
FIRST_DATE = dt.date(2020, 1, 9)

# Sites grouped by cursor date, codes joined in code order.
GROUP_SITES_BY_CURSOR_SQL = """
SELECT final_date, string_agg(site_code, ',' ORDER BY site_code) AS site_codes, count(*) AS site_count
FROM site_cursors GROUP BY final_date
"""

# The greatest cursor date.
LATEST_LOADED_DATE_SQL = "SELECT max(final_date) AS latest FROM site_cursors"

# Site codes of the cursor table, duplicates kept.
LIST_SITE_CODES_SQL = "SELECT site_code FROM site_cursors"

# Every (site, day) from a cursor up to the day before 2025-01-01.
EXPAND_SITE_BACKLOG_SQL = """
SELECT DISTINCT site_code, CAST(day AS DATE) AS day
FROM (SELECT site_code, unnest(generate_series(CAST(final_date AS TIMESTAMP), TIMESTAMP '2024-12-31',
                                               INTERVAL 1 DAY)) AS day
      FROM site_cursors WHERE final_date IS NOT NULL AND final_date < DATE '2025-01-01')
"""

# Cursors for sites without one, numbered after the greatest id in code order.
SEED_SITE_CURSORS_SQL = """
SELECT CAST((SELECT coalesce(max(id), 0) FROM site_cursors) + row_number() OVER (ORDER BY site_code) AS INTEGER)
         AS id, site_code, DATE '2020-01-09' AS final_date
FROM (SELECT DISTINCT site_code FROM store_sites
      WHERE site_code NOT IN (SELECT site_code FROM site_cursors))
"""

# Lag of every site code known to the site table or the cursor table.
SITE_LAG_REPORT_SQL = """
WITH k AS (SELECT DISTINCT site_code FROM store_sites),
     c AS (SELECT site_code, count(*) AS cursor_rows, min(final_date) AS cursor FROM site_cursors GROUP BY ALL)
SELECT coalesce(k.site_code, c.site_code) AS site_code, k.site_code IS NOT NULL AS in_sites,
       coalesce(c.cursor_rows, 0) AS cursor_rows, c.cursor,
       CAST(CASE WHEN c.cursor IS NULL THEN NULL ELSE greatest(DATE '2025-01-01' - c.cursor, 0) END AS INTEGER)
         AS backlog_days
FROM k FULL OUTER JOIN c USING (site_code)
"""


def _cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "site_cursors")


def group_sites_by_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cursors.group_sites_by_cursor(_cursors(spark, tables_dir))


def latest_loaded_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cursors.latest_loaded_date(_cursors(spark, tables_dir))


def list_site_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cursors.list_site_codes(_cursors(spark, tables_dir))


def expand_site_backlog(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return cursors.expand_site_backlog(_cursors(spark, tables_dir), as_of)


def seed_site_cursors(spark: SparkSession, tables_dir: str, first_date: dt.date = FIRST_DATE) -> DataFrame:
    """Cursors for sites without one, appended to a copy of the site cursor table.

    Returns the appended rows, read back from the table.
    """
    sites = read_table(spark, tables_dir, "store_sites")
    table = session.new_folder(spark, "site_cursor_table")
    _cursors(spark, tables_dir).withColumn("seeded", F.lit(False)).write.parquet(table)
    current = spark.read.parquet(table).drop("seeded")
    new = cursors.seed_site_cursors(sites, current, first_date)
    new.withColumn("seeded", F.lit(True)).write.mode("append").parquet(table)
    return spark.read.parquet(table).filter("seeded").drop("seeded")


def site_lag_report(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    sites = read_table(spark, tables_dir, "store_sites")
    return cursors.site_lag_report(sites, _cursors(spark, tables_dir), as_of)


def extract_site_days(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    backlog = cursors.expand_site_backlog(_cursors(spark, tables_dir), as_of)
    return extract.extract_site_days(read_table(spark, tables_dir, "pos_lines"), backlog)


# Lines of each lagging site's backlog days, each line once.
EXTRACT_SITE_DAYS_SQL = f"""
SELECT {", ".join(POS_LINE_COLUMNS)}, bill_day AS load_day
FROM (SELECT *, {BILL_DAY} AS bill_day FROM pos_lines) l
WHERE EXISTS (SELECT 1 FROM site_cursors c
              WHERE c.site_code = CAST(l.admsite_code AS VARCHAR) AND c.final_date IS NOT NULL
                AND c.final_date <= l.bill_day AND l.bill_day < DATE '2025-01-01')
"""
