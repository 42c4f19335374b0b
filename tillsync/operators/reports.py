"""Sales reports over loaded lines: daily, monthly, per card, per item, lateness.

All are grouped aggregates with map-side partial aggregation, so a hot site
or card (one key holding a large share of the lines) is reduced inside each
map task before the shuffle.  Distinct bill counts aggregate on (group,
bill) first, which keeps every group's distinct set out of a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsync.functions import dates
from tillsync.operators.derive import savings

_EDGE_SPACE = r"^\s+|\s+$"


def normalized_division(col: str = "division"):
    """Division compared without case or surrounding white space."""
    return F.upper(F.regexp_replace(F.col(col), _EDGE_SPACE, ""))


def with_bill_day(lines: DataFrame) -> DataFrame:
    """Lines that have a bill day, with the day added as ``bill_day``."""
    return lines.withColumn("bill_day", dates.bill_day("billdate")).filter(F.col("bill_day").isNotNull())


def daily_site_sales(lines: DataFrame) -> DataFrame:
    return (
        with_bill_day(lines)
        .groupBy("bill_day", "admsite_code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("billdate", "billno").alias("bills"),
            F.sum("saleamt").alias("saleamt"),
            F.sum("netamt").alias("netamt"),
            F.sum(savings()).alias("savings"),
            F.count("lpcardno").alias("card_lines"),
        )
    )


def monthly_division_sales(lines: DataFrame) -> DataFrame:
    return (
        with_bill_day(lines)
        .select(F.trunc("bill_day", "month").alias("month"),
                normalized_division().alias("division"), "saleamt", "netamt")
        .groupBy("month", "division")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("saleamt").alias("saleamt"),
             F.sum("netamt").alias("netamt"))
    )


def loyalty_card_activity(lines: DataFrame) -> DataFrame:
    carded = lines.filter(F.col("lpcardno").isNotNull()).withColumn("bill_day", dates.bill_day("billdate"))
    return carded.groupBy("lpcardno").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("billdate", "billno", "admsite_code").alias("bills"),
        F.min("bill_day").alias("first_day"),
        F.max("bill_day").alias("last_day"),
        F.sum("netamt").alias("netamt"),
        F.sum(savings()).alias("savings"),
    )


def top_items_per_site(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k items with the highest net sales per site (ties by icode).

    The rank filter is planned as a group limit, so each task keeps only
    its k best items per site before the window shuffle.
    """
    per_item = lines.groupBy("admsite_code", "icode").agg(
        F.sum("netamt").alias("netamt"), F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("admsite_code").orderBy(F.col("netamt").desc(), F.col("icode").asc())
    ranked = per_item.withColumn("item_rank", F.row_number().over(w)).filter(F.col("item_rank") <= k)
    return ranked.select("admsite_code", "item_rank", "icode", "netamt", "lines")


def late_posted_lines(lines: DataFrame) -> DataFrame:
    delay = F.datediff(dates.utc_date("posted_at"), F.col("bill_day"))
    return (
        with_bill_day(lines)
        .withColumn("delay", delay)
        .groupBy("admsite_code")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("delay") >= 1).alias("late_lines"),
            F.coalesce(F.max(F.when(F.col("delay") >= 1, F.col("delay"))), F.lit(0)).alias("max_delay_days"),
        )
    )


def validate_sales_lines(lines: DataFrame, site_codes: DataFrame) -> DataFrame:
    """Failing lines with the first failing check: billdate, billyear, site.

    ``site_codes`` is a one-column (``site_code``) table of known sites; it
    is joined as a (size-checked) broadcast side by the caller's choice.
    """
    return check_sales_lines(lines, site_codes).filter(~F.col("valid")).drop("valid")


def check_sales_lines(lines: DataFrame, site_codes: DataFrame) -> DataFrame:
    """Every line with ``reason`` (the first failing check, null when valid) and ``valid``."""
    ts = dates.bill_time("billdate")
    known = site_codes.select(F.col("site_code").alias("__site"), F.lit(True).alias("__known")).distinct()
    joined = lines.join(known, lines["admsite_code"].cast("string") == known["__site"], "left")
    reason = (
        F.when(ts.isNull(), F.lit("billdate"))
        .when(F.col("billyear").isNull() | (F.col("billyear") != F.year(dates.utc_date(ts))), F.lit("billyear"))
        .when(F.col("__known").isNull(), F.lit("site"))
    )
    return (joined.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
            .drop("__site", "__known"))


def reconcile_lines_and_collections(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Bills whose lines and collection rows disagree, with a status."""
    key = ["billdate", "billno", "admsite_code"]
    line_net = lines.groupBy(*key).agg(F.sum("netamt").alias("line_net"), F.lit(True).alias("__lines"))
    amount = (
        headers.distinct()
        .groupBy(*key)
        .agg(F.when(F.count_if(F.col("amount").isNull()) == 0, F.sum("amount")).alias("amount"),
             F.lit(True).alias("__header"))
    )
    both = line_net.join(amount, key, "full_outer")
    status = (
        F.when(F.col("__header").isNull(), F.lit("no_header"))
        .when(F.col("__lines").isNull(), F.lit("no_lines"))
        .when(F.col("amount").isNull() | (F.abs(F.col("amount") - F.col("line_net")) > 1.0), F.lit("mismatch"))
    )
    return (both.withColumn("status", status).filter(F.col("status").isNotNull())
            .select(*key, "line_net", "amount", "status"))


def normalized_text(col: str):
    """Text compared without case or surrounding white space."""
    return F.upper(F.regexp_replace(F.col(col), _EDGE_SPACE, ""))


def payment_mode_mix(headers: DataFrame) -> DataFrame:
    """Paid bills per month and payment mode (case and spaces ignored).

    Identical landed repeats of a collections row count once.  Rows without
    a bill day are left out; amounts sum over rows that have one.
    """
    dated = headers.distinct().withColumn("bill_day", dates.bill_day("billdate")).filter(
        F.col("bill_day").isNotNull())
    return dated.groupBy(F.trunc("bill_day", "month").alias("month"), normalized_text("paymode").alias("paymode")).agg(
        F.count(F.lit(1)).alias("bills"),
        F.sum("amount").alias("amount"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
    )


def reregistered_members(members: DataFrame) -> DataFrame:
    """Member codes held by more than one row: rows, latest offset, distinct cards."""
    return (
        members.groupBy("code")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("row_offset").alias("latest_offset"),
             F.count_distinct("lpcardno").alias("cards"))
        .filter(F.col("rows") > 1)
    )


def missing_site_days(lines: DataFrame) -> DataFrame:
    """Runs of days without a line, between each site's first and last bill day.

    Works on the distinct days of each site: a run is the gap between one day
    and the next, so no row is made for a missing day.
    """
    days = with_bill_day(lines).select("admsite_code", "bill_day").distinct()
    before = F.lag("bill_day").over(Window.partitionBy("admsite_code").orderBy("bill_day"))
    gap = F.date_diff("bill_day", "before") - 1
    return days.withColumn("before", before).filter(gap > 0).select(
        "admsite_code", F.date_add("before", 1).alias("first_missing"), F.date_sub("bill_day", 1).alias("last_missing"),
        gap.alias("days"))


def card_retention(lines: DataFrame) -> DataFrame:
    """How many loyalty cards buy again, by month of first purchase and months since then.

    Works on the distinct months of each card, of which there are few however
    many lines a card has.
    """
    month = F.trunc("bill_day", "month")
    active = with_bill_day(lines.filter(F.col("lpcardno").isNotNull())).select("lpcardno", month.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("lpcardno"))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    cards = active.withColumn("cohort_month", first).groupBy("cohort_month", since.cast("int").alias("months_after")).agg(
        F.count(F.lit(1)).alias("cards"))
    # Every card is active in its first month.
    cohort = F.max(F.when(F.col("months_after") == 0, F.col("cards"))).over(Window.partitionBy("cohort_month"))
    return cards.withColumn("cohort_cards", cohort).withColumn("retention", F.col("cards") / F.col("cohort_cards"))
