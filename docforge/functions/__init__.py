"""Column-level helpers built only from Spark's built-in functions (JVM-side, code-generated)."""

from docforge.functions.columns import (
    ISO_UTC_PATTERN,
    date_text,
    greatest_skip_nulls,
    narrow_decimal,
    normal_tag_form,
    tag_type,
    timestamp_text,
    utf8_bytes,
)

__all__ = [
    "ISO_UTC_PATTERN",
    "date_text",
    "greatest_skip_nulls",
    "narrow_decimal",
    "normal_tag_form",
    "tag_type",
    "timestamp_text",
    "utf8_bytes",
]
