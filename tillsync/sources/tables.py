"""Source tables, one Parquet dataset per name under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column order of the point-of-sale line table.
POS_LINE_COLUMNS = [
    "billdate", "billno", "admsite_code", "billyear", "division", "section",
    "department", "cat1", "cat2", "icode", "barcode", "lpcardno", "saleamt",
    "netamt", "promoamt", "toataldiscountamt", "loyaltydiscount", "qty",
    "posted_at", "remarks",
]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
