"""Jobs over the customer (loyalty member) and item masters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsync import session
from tillsync.operators import links, masking, reports, shape
from tillsync.sources import extract
from tillsync.sources.tables import read_table

# Item master columns under their loaded names.
ITEM_COLUMN_MAP = {
    "itemcode": "icode",
    "grp_division": "division",
    "grp_section": "section",
    "grp_department": "department",
    "category1": "cat1",
    "category2": "cat2",
}

# Members reduced to code, card and offset, a null card written N/A.
FILL_NULL_STRINGS_SQL = "SELECT code, coalesce(lpcardno, 'N/A') AS lpcardno, row_offset FROM loyalty_members"

# Members after offset 0, each with the greatest offset returned.
EXTRACT_AFTER_OFFSET_SQL = ("SELECT *, max(row_offset) OVER () AS next_offset FROM loyalty_members "
                            "WHERE row_offset > 0")

# Item master columns under their loaded names.
RENAME_BY_MAPPING_SQL = ("SELECT itemcode AS icode, grp_division AS division, grp_section AS section, "
                         "grp_department AS department, category1 AS cat1, category2 AS cat2 FROM item_catalog")

# Member codes held by more than one row.
REREGISTERED_MEMBERS_SQL = """
SELECT code, count(*) AS rows, max(row_offset) AS latest_offset, count(DISTINCT lpcardno) AS cards
FROM loyalty_members GROUP BY code HAVING count(*) > 1
"""


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loyalty_members")


def fill_null_strings(spark: SparkSession, tables_dir: str, column: str = "lpcardno") -> DataFrame:
    members = _members(spark, tables_dir).select("code", "lpcardno", "row_offset")
    return shape.fill_null_strings(members, [column])


def encrypt_table_columns(spark: SparkSession, tables_dir: str,
                          columns: tuple[str, ...] = ("lpcardno", "phone", "email"),
                          secret: str | None = None) -> DataFrame:
    secret = secret or session.setting(spark, "mask.secret")
    return masking.encrypt_table_columns(_members(spark, tables_dir), columns, secret)


def tokenize_columns(spark: SparkSession, tables_dir: str, column: str = "phone") -> DataFrame:
    members = _members(spark, tables_dir).select("code", "phone", "row_offset")
    return masking.tokenize_columns(members, [column], row_key=["row_offset"])


def extract_after_offset(spark: SparkSession, tables_dir: str, offset: int = 0) -> DataFrame:
    return extract.extract_after_offset(_members(spark, tables_dir), offset)


def rename_by_mapping(spark: SparkSession, tables_dir: str, mapping: dict | None = None) -> DataFrame:
    items = read_table(spark, tables_dir, "item_catalog")
    return shape.rename_by_mapping(items, mapping or ITEM_COLUMN_MAP)


def reregistered_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member codes registered more than once; the keyed member table keeps the latest row."""
    return reports.reregistered_members(_members(spark, tables_dir))


def link_member_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations that belong to one person, so that each is counted and written to once."""
    return links.same_person(_members(spark, tables_dir))
