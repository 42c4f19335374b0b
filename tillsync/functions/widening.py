"""Types that hold the values of two others, for columns whose type changes over time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StringType,
    StructType,
    TimestampType,
)

_INTEGERS = (ByteType, ShortType, IntegerType, LongType)
_NUMBERS = (*_INTEGERS, FloatType, DoubleType, DecimalType)
# Whole numbers up to here are exact as doubles.
_EXACT = 2 ** 53


def wider(a: DataType, b: DataType) -> DataType:
    """A type for the values of both: the wider number, else text."""
    if isinstance(a, NullType) or a.simpleString() == b.simpleString():
        return b
    if isinstance(b, NullType):
        return a
    if isinstance(a, _INTEGERS) and isinstance(b, _INTEGERS):
        return max(a, b, key=lambda t: _INTEGERS.index(type(t)))
    if isinstance(a, _NUMBERS) and isinstance(b, _NUMBERS):
        return DoubleType()
    if {type(a), type(b)} == {DateType, TimestampType}:
        return TimestampType()
    return StringType()


def number_text(value: Column) -> Column:
    """Text of a number without a fraction that is zero: 3 for 3.0."""
    whole = (value == F.floor(value)) & (F.abs(value) <= _EXACT)
    return F.when(whole, value.cast("bigint").cast("string")).otherwise(value.cast("string"))


def as_type(value: Column, held: DataType, wanted: DataType) -> Column:
    """A value of type ``held`` as one of a wider type."""
    if held.simpleString() == wanted.simpleString():
        return value
    if isinstance(wanted, StringType) and isinstance(held, (FloatType, DoubleType, DecimalType)):
        return number_text(value)
    if isinstance(wanted, StringType) and isinstance(held, (ArrayType, MapType, StructType)):
        return F.to_json(value)
    return value.cast(wanted)
