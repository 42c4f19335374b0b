"""Analyses of the sales lines: baskets, gaps, forecasts, returning cards, lines with their masters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsync import session
from tillsync.operators import baskets, forecast, reports
from tillsync.operators.joins import looked_up
from tillsync.sinks import keyed
from tillsync.sinks.keyed import Target
from tillsync.plans.reference_sql import BILL_DAY
from tillsync.sources.tables import POS_LINE_COLUMNS, read_table

# Pairs of items on common bills, with bill counts and lift.
ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT billdate, billno, admsite_code, icode FROM pos_lines),
     n AS (SELECT icode, count(*) AS bills FROM b GROUP BY icode),
     p AS (SELECT x.icode AS item_a, y.icode AS item_b, count(*) AS bills_together
           FROM b x JOIN b y USING (billdate, billno, admsite_code) WHERE x.icode < y.icode GROUP BY ALL)
SELECT item_a, item_b, bills_together, a.bills AS bills_a, c.bills AS bills_b,
       CAST(bills_together AS DOUBLE)
       * (SELECT count(*) FROM (SELECT DISTINCT billdate, billno, admsite_code FROM pos_lines))
       / (CAST(a.bills AS DOUBLE) * c.bills) AS lift
FROM p JOIN n a ON a.icode = item_a JOIN n c ON c.icode = item_b
"""

# Gaps between a site's bill days.
MISSING_SITE_DAYS_SQL = f"""
SELECT admsite_code, before + 1 AS first_missing, day - 1 AS last_missing, CAST(day - before - 1 AS INTEGER) AS days
FROM (SELECT admsite_code, day, lag(day) OVER (PARTITION BY admsite_code ORDER BY day) AS before
      FROM (SELECT DISTINCT admsite_code, {BILL_DAY} AS day FROM pos_lines) WHERE day IS NOT NULL)
WHERE day - before > 1
"""

# Every line with its item, site and the latest member of its card.
ENRICH_SALES_LINES_SQL = f"""
SELECT {", ".join("l." + c for c in POS_LINE_COLUMNS)}, i.itemname, i.grp_division AS item_division, i.mrp,
       s.site_name, s.city, s.zone, m.code AS member_code, m.created_on AS member_since
FROM pos_lines l
LEFT JOIN item_catalog i ON i.itemcode = l.icode
LEFT JOIN store_sites s ON s.site_code = CAST(l.admsite_code AS VARCHAR)
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY lpcardno ORDER BY row_offset DESC) AS n
           FROM loyalty_members) m ON m.lpcardno = l.lpcardno AND m.n = 1
"""

# Cards of each first month that are active so many months later.
CARD_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT lpcardno, date_trunc('month', {BILL_DAY}) AS month FROM pos_lines
           WHERE lpcardno IS NOT NULL AND {BILL_DAY} IS NOT NULL),
     f AS (SELECT lpcardno, min(month) AS cohort_month FROM a GROUP BY lpcardno),
     n AS (SELECT cohort_month, count(*) AS cohort_cards FROM f GROUP BY cohort_month)
SELECT CAST(cohort_month AS DATE) AS cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after,
       count(*) AS cards, any_value(n.cohort_cards) AS cohort_cards, count(*) / any_value(n.cohort_cards) AS retention
FROM a JOIN f USING (lpcardno) JOIN n USING (cohort_month) GROUP BY cohort_month, month
"""


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two items are on one bill, and how much more often than by chance."""
    blocks = baskets.item_blocks(read_table(spark, tables_dir, "pos_lines"))
    return baskets.items_bought_together(session.staged(blocks, "baskets"))


def missing_site_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days for which a site's sales are missing, to be asked for again."""
    return reports.missing_site_days(read_table(spark, tables_dir, "pos_lines"))


def enrich_sales_lines(spark: SparkSession, tables_dir: str, target: Target | None = None) -> DataFrame:
    """The analysis table: every sales line with its item, site and loyalty member.

    Lines are neither lost nor multiplied, as each master has one row per key.
    A rerun replaces the table under ``target``.
    """
    lines = read_table(spark, tables_dir, "pos_lines")
    items = read_table(spark, tables_dir, "item_catalog").select(
        F.col("itemcode").alias("icode"), "itemname", F.col("grp_division").alias("item_division"), "mrp")
    sites = read_table(spark, tables_dir, "store_sites").select(F.col("site_code").alias("__site"), "site_name", "city", "zone")
    latest = F.row_number().over(Window.partitionBy("lpcardno").orderBy(F.col("row_offset").desc()))
    members = (read_table(spark, tables_dir, "loyalty_members").filter("lpcardno is not null").withColumn("__n", latest)
               .filter("__n = 1").select("lpcardno", F.col("code").alias("member_code"), F.col("created_on").alias("member_since")))
    by = ["billdate", "billno", "icode"]
    # The lookups that add the fewest columns come first, as later ones shuffle them too.
    rows = looked_up(looked_up(lines, members, "lpcardno", by), items, "icode", by)
    rows = looked_up(rows.withColumn("__site", F.col("admsite_code").cast("string")), sites, "__site", by)
    added = ["itemname", "item_division", "mrp", "site_name", "city", "zone", "member_code", "member_since"]
    target = target or Target(session.new_folder(spark, "sales_analysis"))
    keyed.replace(rows.select(*POS_LINE_COLUMNS, *added), target, spread=False)
    return keyed.read_table(spark, target)


def card_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the loyalty cards of each month that buy again in later months."""
    return reports.card_retention(read_table(spark, tables_dir, "pos_lines"))


def forecast_site_sales(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 12, 4)) -> DataFrame:
    """Each site's expected net sales for the four weeks from ``as_of``, to plan stock and staff."""
    return forecast.forecast_site_sales(read_table(spark, tables_dir, "pos_lines"), as_of)
