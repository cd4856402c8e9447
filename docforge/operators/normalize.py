"""Schema-driven conversion of types a search index cannot hold.

One pass over the schema builds one ``select``: timestamps become UTC text, dates become
midnight text, decimals become integers (scale 0) or doubles. Conversion recurses into structs,
arrays and map values, so nested fields get the same treatment as top-level ones. Column names
and order are kept, and the conversion is idempotent (converted types match no rule).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from docforge.functions.columns import date_text, narrow_decimal, timestamp_text

Rule = Callable[[Column, DataType, str], "Column | None"]


def _convert(col: Column, dtype: DataType, label: str, rule: Rule) -> Column | None:
    """Converted column, or ``None`` when nothing inside ``dtype`` changes."""
    direct = rule(col, dtype, label)
    if direct is not None:
        return direct
    if isinstance(dtype, StructType):
        parts = [(f.name, _convert(col.getField(f.name), f.dataType, f"{label}.{f.name}", rule))
                 for f in dtype.fields]
        if all(p is None for _, p in parts):
            return None
        rebuilt = F.struct(*[(p if p is not None else col.getField(n)).alias(n) for n, p in parts])
        return F.when(col.isNull(), F.lit(None)).otherwise(rebuilt)
    if isinstance(dtype, ArrayType):
        probe = _convert(F.col("x"), dtype.elementType, f"{label}[]", rule)
        if probe is None:
            return None
        return F.transform(col, lambda x: _convert(x, dtype.elementType, f"{label}[]", rule))
    if isinstance(dtype, MapType):
        probe = _convert(F.col("x"), dtype.valueType, f"{label}{{}}", rule)
        if probe is None:
            return None
        return F.transform_values(col, lambda _, v: _convert(v, dtype.valueType, f"{label}{{}}", rule))
    return None


def convert_columns(df: DataFrame, rule: Rule) -> DataFrame:
    """Apply ``rule`` to every column and nested field; one ``select``, names and order kept."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        converted = _convert(c, field.dataType, field.name, rule)
        cols.append(c if converted is None else converted.alias(field.name))
    return df.select(cols)


def _timestamp_rule(col: Column, dtype: DataType, label: str) -> Column | None:
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return timestamp_text(col)
    return None


def _date_rule(col: Column, dtype: DataType, label: str) -> Column | None:
    if isinstance(dtype, DateType):
        return date_text(col)
    return None


def _decimal_rule(integral: str, on_overflow: str) -> Rule:
    def rule(col: Column, dtype: DataType, label: str) -> Column | None:
        if isinstance(dtype, DecimalType):
            return narrow_decimal(col, dtype, integral=integral, on_overflow=on_overflow, label=label)
        return None
    return rule


def format_timestamps(df: DataFrame) -> DataFrame:
    """Every timestamp (with or without zone) becomes ``yyyy-MM-ddTHH:mm:ssZ`` text."""
    return convert_columns(df, _timestamp_rule)


def format_dates(df: DataFrame) -> DataFrame:
    """Every date becomes ``yyyy-MM-ddT00:00:00Z`` text."""
    return convert_columns(df, _date_rule)


def narrow_decimals(df: DataFrame, *, integral: str = "long", on_overflow: str = "error") -> DataFrame:
    """Every decimal becomes an integral type (scale 0) or a double (any other scale)."""
    return convert_columns(df, _decimal_rule(integral, on_overflow))


def normalize_types(df: DataFrame, *, integral: str = "long", on_overflow: str = "error") -> DataFrame:
    """Timestamps, decimals and dates converted together, in a single projection."""
    decimal_rule = _decimal_rule(integral, on_overflow)

    def rule(col: Column, dtype: DataType, label: str) -> Column | None:
        for r in (_timestamp_rule, decimal_rule, _date_rule):
            out = r(col, dtype, label)
            if out is not None:
                return out
        return None

    return convert_columns(df, rule)
