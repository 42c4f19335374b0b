"""CSV writing and reading that round-trip text exactly.

Text keeps surrounding white space, commas, quotes and line breaks; nulls
are written as empty unquoted fields and empty text as a quoted ``""``, and
both read back as they were.  Timestamps keep microseconds and their UTC
offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
# Read-side marker of a quoted empty field, turned back into "" after reading.
_EMPTY_MARK = "\u0001\u0002"


def read_exact(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written with :data:`CSV_OPTIONS`, restoring empty text."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK).csv(path)
    return df.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def extended(schema: StructType, extra: list[tuple[str, str]]) -> StructType:
    """A copy of ``schema`` with extra (name, type) fields; the original is untouched."""
    from pyspark.sql.types import StructField, _parse_datatype_string

    return StructType(list(schema.fields) + [StructField(n, _parse_datatype_string(t), True) for n, t in extra])
