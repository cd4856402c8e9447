"""Column selection, positional renaming and conformance to a declared target schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def project(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Select and order columns; a mapping renames ``source -> alias`` on the way."""
    if isinstance(columns, Mapping):
        return df.select([F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select([F.col(c) for c in columns])


def check_names(names: Sequence[str], width: int) -> list[str]:
    """Validate a positional name list: exactly ``width`` names, none repeated."""
    names = list(names)
    if len(names) != width:
        raise ValueError(f"rename list has {len(names)} names for {width} columns")
    seen: set[str] = set()
    repeated = sorted({n for n in names if n in seen or seen.add(n)})
    if repeated:
        raise ValueError(f"rename list repeats {repeated}")
    return names


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give the i-th column the i-th name. Fails, before any row is read, on a list of the
    wrong length or with a repeated name."""
    return df.toDF(*check_names(names, len(df.columns)))


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Make a DataFrame match a target's declared fields and types.

    Columns are matched by name and reordered; columns the target does not declare are
    dropped; declared nullable columns that are missing come out NULL; types are cast where
    Spark allows it safely (``DataFrame.to`` rejects lossy casts such as string to int). The output
    has the declared types to the letter, also where nested values that are never NULL are declared nullable.
    """
    matched = df.to(schema)
    return matched.select(*(matched[f"`{f.name}`"].cast(f.dataType).alias(f.name) for f in schema.fields))
