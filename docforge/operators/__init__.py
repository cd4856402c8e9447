"""``DataFrame -> DataFrame`` operators that compose with ``df.transform``."""

from docforge.operators.documents import dedupe_by_id, latest_per_key, to_json_documents
from docforge.operators.joins import expand_children, flatten_hierarchy, lookup_parent
from docforge.operators.nesting import (
    attach_children,
    child_counts,
    latest_over_key,
    nest_children,
    nest_counts,
)
from docforge.operators.normalize import (
    convert_columns,
    format_dates,
    format_timestamps,
    narrow_decimals,
    normalize_types,
)
from docforge.operators.shape import conform_schema, project, rename_positional

__all__ = [
    "attach_children", "child_counts", "conform_schema", "convert_columns", "dedupe_by_id",
    "expand_children", "flatten_hierarchy", "format_dates", "format_timestamps", "latest_over_key",
    "latest_per_key", "lookup_parent", "narrow_decimals", "nest_children", "nest_counts",
    "normalize_types", "project", "rename_positional", "to_json_documents",
]
