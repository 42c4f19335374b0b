"""Reading JSON payload elements into typed columns.

A payload array is split into element texts with ``from_json(.., array<string>)``
(one streaming pass, no size cap on the whole payload); each element is then
parsed on its own into a VARIANT and typed fields are read from it with
``try_variant_get``.  Reading from the VARIANT also tells an absent key
(SQL null) apart from an explicit JSON null (a VARIANT null), which the
discount default of sales rows depends on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsync.functions.widening import number_text

# Keys of a sales line as the source sends them ("toataldiscountamt" is the
# real, misspelled column name).
SALES_FIELDS: list[tuple[str, str]] = [
    ("billdate", "string"),
    ("billno", "string"),
    ("admsite_code", "bigint"),
    ("billyear", "bigint"),
    ("division", "string"),
    ("section", "string"),
    ("department", "string"),
    ("cat1", "string"),
    ("cat2", "string"),
    ("icode", "string"),
    ("barcode", "string"),
    ("lpcardno", "string"),
    ("saleamt", "double"),
    ("netamt", "double"),
    ("promoamt", "double"),
    ("toataldiscountamt", "double"),
    ("loyaltydiscount", "double"),
]

# Keys of a collections (paid bill) row.
COLLECTION_FIELDS: list[tuple[str, str]] = [
    ("billdate", "string"),
    ("createdon", "string"),
    ("billno", "string"),
    ("admsite_code", "bigint"),
    ("amount", "double"),
    ("paymode", "string"),
]

# Keys of a loyalty member row.
CUSTOMER_FIELDS: list[tuple[str, str]] = [
    ("code", "string"),
    ("lpcardno", "string"),
    ("full_name", "string"),
    ("phone", "string"),
    ("email", "string"),
    ("address", "string"),
    ("birth_date", "string"),
    ("created_on", "string"),
    ("row_offset", "bigint"),
]

# Keys of a site row.
SITE_FIELDS: list[tuple[str, str]] = [
    ("site_code", "string"),
    ("site_name", "string"),
    ("city", "string"),
    ("zone", "string"),
    ("opened_on", "string"),
    ("status", "string"),
    ("row_offset", "bigint"),
]

# Keys of an item master row before renaming.
ITEM_FIELDS: list[tuple[str, str]] = [
    ("itemcode", "string"),
    ("itemname", "string"),
    ("grp_division", "string"),
    ("grp_section", "string"),
    ("grp_department", "string"),
    ("category1", "string"),
    ("category2", "string"),
    ("barcode", "string"),
    ("mrp", "double"),
    ("uom", "string"),
    ("row_offset", "bigint"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def array_length(text: Column | str) -> Column:
    """Number of elements when the text is a JSON array, else null."""
    return F.json_array_length(_col(text))


def array_elements(text: Column | str) -> Column:
    """The element texts of a JSON array text (null when not an array)."""
    return F.from_json(_col(text), "array<string>")


def elements_or_object(text: Column | str) -> Column:
    """Element texts of an array; a lone JSON object counts as one element."""
    t = _col(text)
    return (
        F.when(F.json_array_length(t).isNotNull(), F.from_json(t, "array<string>"))
        .when(F.json_object_keys(t).isNotNull(), F.array(t))
    )


def parse_element(text: Column | str) -> Column:
    return F.try_parse_json(_col(text))


# JSON value kinds, as ``schema_of_variant`` names them, accepted per target type:
# text takes JSON strings only, numbers take JSON numbers only.
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_KINDS = _INTEGER_KINDS + ("DOUBLE", "FLOAT")


def field(variant: Column | str, key: str, dtype: str) -> Column:
    """Typed value of a key (exact, case-sensitive name).

    Null when the key is absent, holds JSON null, or holds a value of another
    JSON type (a number under a text key, text or a boolean under a number).
    """
    sub = F.variant_get(_col(variant), _path(key), "variant")
    kind = F.schema_of_variant(sub)
    value = F.try_variant_get(sub, "$", dtype)
    if dtype == "string":
        return F.when(kind == "STRING", value)
    if dtype in ("bigint", "int"):
        return F.when(kind.isin(*_INTEGER_KINDS) | kind.startswith("DECIMAL"), value)
    if dtype == "double":
        return F.when(kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL"), value)
    return value


def value_kind(value: Column) -> Column:
    """Kind of a JSON value: null, integer, fraction, boolean, text, array or object."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "VOID", "null").when(kind == "BOOLEAN", "boolean").when(kind == "STRING", "text")
            .when(kind.isin(*_INTEGER_KINDS), "integer").when(kind.startswith("ARRAY"), "array")
            .when(kind.startswith("OBJECT"), "object").otherwise("fraction"))


def type_of_kinds(kinds: set[str]) -> str:
    """Column type for values of these kinds: void for nulls only, text for a mixture."""
    held = kinds - {"null"}
    if not held:
        return "void"
    if held <= {"integer", "fraction"}:
        return "bigint" if held == {"integer"} else "double"
    return "boolean" if held == {"boolean"} else "string"


def sent_value(variant: Column | str, key: str, dtype: str) -> Column:
    """Value of a key as the given type; under text, values of other kinds are written as text."""
    value = F.variant_get(_col(variant), _path(key), "variant")
    if dtype != "string":
        return F.try_variant_get(value, "$", dtype)
    kind = value_kind(value)
    return (F.when(kind == "null", None).when(kind.isin("array", "object"), F.to_json(value))
            .when(kind == "fraction", number_text(F.try_variant_get(value, "$", "double")))
            .otherwise(F.try_variant_get(value, "$", "string")))


def has_key(variant: Column | str, key: str) -> Column:
    """True when the element object holds the key, even with a JSON null."""
    return F.variant_get(_col(variant), _path(key), "variant").isNotNull()


def typed_fields(variant: Column | str, fields: list[tuple[str, str]]) -> list[Column]:
    return [field(variant, name, dtype).alias(name) for name, dtype in fields]


def envelope(body: Column | str) -> Column:
    """Offset page envelope: the sealed rows and the next offset."""
    return F.from_json(_col(body), "value string, offset_value bigint")
