"""Folding child rows into arrays on their parent, and latest-update derivation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docforge.functions.columns import greatest_skip_nulls


def child_counts(child: DataFrame, key: str, fields: Sequence[str], latest: str | None = None) -> DataFrame:
    """Distinct ``(key, fields...)`` with their row count ``n`` and latest ``latest`` value.

    This is the map-side-combinable form of a child table: count and max are partial
    aggregates, so a key that holds a large share of all rows (a catalogue-wide bundle) is
    reduced in every map task before anything is shuffled. NULL keys can never match a parent
    and are dropped here, before the shuffle.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    if latest is not None:
        aggs.append(F.max(latest).alias("latest"))
    return child.where(F.col(key).isNotNull()).groupBy(key, *fields).agg(*aggs)


def nest_counts(counts: DataFrame, key: str, fields: Sequence[str], into: str,
                latest_into: str | None = None) -> DataFrame:
    """Turn :func:`child_counts` rows into one row per key with a sorted array of structs.

    The array holds one ``struct(fields...)`` element per original child row: duplicates are
    restored from the counts, NULL fields are kept, and elements are sorted ascending with NULLs
    first (string order is code-point order). Sorting distinct values and repeating them gives
    the same array as sorting every row, with far less work on the hot key's task.
    """
    element = F.struct(*[F.col(f) for f in fields])
    aggs = [F.sort_array(F.collect_list(F.struct(element.alias("item"), F.col("n").alias("n"))))
            .alias("__runs")]
    if latest_into is not None:
        aggs.append(F.max("latest").alias(latest_into))
    grouped = counts.groupBy(key).agg(*aggs)
    expanded = F.flatten(F.transform("__runs", lambda r: F.array_repeat(r["item"], r["n"].cast("int"))))
    out = [F.col(key), expanded.alias(into)]
    if latest_into is not None:
        out.append(F.col(latest_into))
    return grouped.select(out)


def nest_children(child: DataFrame, key: str, fields: Sequence[str], into: str,
                  latest: str | None = None, latest_into: str | None = None) -> DataFrame:
    """Group child rows by key into ``into: array<struct<fields>>``, keeping duplicates.

    With ``latest`` set, also returns ``latest_into``: the greatest non-NULL ``latest`` of the
    key's rows. Rows with a NULL key are dropped, since they never match a parent.
    """
    counts = child_counts(child, key, fields, latest)
    return nest_counts(counts, key, fields, into, latest_into if latest is not None else None)


def attach_children(parent: DataFrame, nested: DataFrame, parent_key: str, nested_key: str) -> DataFrame:
    """Left-join parents to their already nested children: parent row count is unchanged.

    ``nested`` has one row per key, so each parent row matches at most once; parents without
    children get NULL arrays (not empty ones), NULL parent keys never match, and children
    without a parent are dropped.
    """
    return parent.join(nested, F.col(parent_key) == F.col(nested_key), "left")


def latest_over_key(df: DataFrame, key: str, column: str, into: str) -> DataFrame:
    """Every row gains the greatest non-NULL ``column`` among all rows sharing its key.

    Equivalent to ``max(column) OVER (PARTITION BY key)`` with NULL keys forming one group, but
    computed as a partial aggregate joined back, so no single task has to hold all the rows of
    a hot key: non-NULL keys join their one-row aggregate, NULL-key rows take the value of a
    scalar subquery over the NULL-key rows.
    """
    per_key = (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__k"))
               .agg(F.max(column).alias("__latest")))
    null_group = df.where(F.col(key).isNull()).agg(F.max(column)).scalar()
    keyed = (df.where(F.col(key).isNotNull())
             .join(per_key, F.col(key) == F.col("__k"), "left")
             .drop("__k").withColumnRenamed("__latest", into))
    unkeyed = df.where(F.col(key).isNull()).withColumn(into, null_group)
    return keyed.unionByName(unkeyed)


def greatest_of(*cols: str | Column) -> Column:
    """Row-wise latest of several columns, skipping NULLs."""
    return greatest_skip_nulls(*[F.col(c) if isinstance(c, str) else c for c in cols])
