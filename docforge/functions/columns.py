"""Scalar column expressions used by the document operators."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, IntegerType, LongType, StringType

#: Text form of a document time: whole seconds, UTC, literal ``Z``.
ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"

#: Integral target types a scale-0 decimal may be narrowed to.
INTEGRAL_TYPES: dict[str, DataType] = {"int": IntegerType(), "long": LongType()}

#: What a narrowing cast does with a value that does not fit.
OVERFLOW_POLICIES = ("error", "null")


def timestamp_text(col: Column) -> Column:
    """``2024-07-01T12:00:00Z``; fractions of a second are cut off, NULL stays NULL.

    Rendered in the session time zone, which the document jobs pin to UTC.
    """
    return F.date_format(col, ISO_UTC_PATTERN)


def date_text(col: Column) -> Column:
    """A date as document time text at midnight, ``2024-07-01T00:00:00Z``.

    Uses the calendar text of the date itself, so no time zone is involved.
    """
    return F.concat(col.cast("string"), F.lit("T00:00:00Z"))


def narrow_decimal(col: Column, dtype: DecimalType, *, integral: str = "long",
                   on_overflow: str = "error", label: str = "value") -> Column:
    """Decimal to a type a search index can hold: integral when the scale is 0, else double.

    ``on_overflow="error"`` fails the job on a value that does not fit, whatever the session's
    ANSI setting; ``"null"`` turns such a value into NULL and never wraps around.
    """
    if on_overflow not in OVERFLOW_POLICIES:
        raise ValueError(f"on_overflow must be one of {OVERFLOW_POLICIES}, got {on_overflow!r}")
    if dtype.scale != 0:
        return col.cast(DoubleType())
    if integral not in INTEGRAL_TYPES:
        raise ValueError(f"integral must be one of {sorted(INTEGRAL_TYPES)}, got {integral!r}")
    target = INTEGRAL_TYPES[integral]
    narrowed = col.try_cast(target)
    if on_overflow == "null":
        return narrowed
    message = F.concat(
        F.lit(f"CAST_OVERFLOW: {label} "), col.cast("string"),
        F.lit(f" does not fit {target.simpleString()}"),
    )
    return F.when(col.isNotNull() & narrowed.isNull(), F.raise_error(message)).otherwise(narrowed)


def greatest_skip_nulls(*cols: Column) -> Column:
    """Row-wise maximum that ignores NULLs; NULL only when every input is NULL."""
    return F.greatest(*cols)


def utf8_bytes(col: Column) -> Column:
    """UTF-8 byte length of a string; 0 for NULL."""
    return F.coalesce(F.octet_length(col), F.lit(0))


def normal_tag_form(col: Column) -> Column:
    """Unicode NFC, surrounding white space removed, lower-cased by Unicode rules.

    Spark has no built-in Unicode normalisation, so this one step runs as an Arrow-batched
    pandas UDF (vectorised string methods, no per-row Python calls from the JVM).
    """
    return _nfc_strip_lower(col)


#: Characters with the Unicode White_Space property, as a regular-expression class.
WHITE_SPACE_CLASS = "[\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_EDGE_SPACE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"


@F.pandas_udf(StringType())
def _nfc_strip_lower(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFC").str.replace(_EDGE_SPACE, "", regex=True).str.lower()


def tag_type(col: Column) -> Column:
    """The text before the first ``:`` of a taxonomy lineage, or the whole text."""
    return F.substring_index(col, ":", 1)

