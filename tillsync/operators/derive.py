"""Derived columns of sales lines and collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsync.functions import dates


def savings(promo: str = "promoamt", discount: str = "toataldiscountamt",
            loyalty: str = "loyaltydiscount") -> Column:
    """promoamt + toataldiscountamt + loyaltydiscount, in that order; null if any is null."""
    return F.col(promo) + F.col(discount) + F.col(loyalty)


def add_savings(df: DataFrame) -> DataFrame:
    return df.withColumn("savings", savings())


def add_tagged_flag(df: DataFrame, value: str = "n") -> DataFrame:
    return df.withColumn("tagged", F.lit(value))


def add_bill_year(df: DataFrame, source: str = "billdate", target: str = "billyear") -> DataFrame:
    """Year of the bill day at the start of the bill date text (INT, null if none)."""
    return df.withColumn(target, F.year(dates.bill_day(source)))


def parse_bill_timestamp(df: DataFrame, column: str = "billdate") -> DataFrame:
    """Replace the text bill date with its bill time (null when not a valid time)."""
    return df.withColumn(column, dates.bill_time(column))


def add_day_key(df: DataFrame, source: str = "billdate", target: str = "date") -> DataFrame:
    """Add the yyyy-MM-dd day key of the bill time of a text bill date."""
    return df.withColumn(target, dates.day_text(dates.bill_time(source)))
