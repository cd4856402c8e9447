"""Left outer equi-joins for denormalising a hierarchy.

No join is forced to broadcast: adaptive execution measures each side at run time and switches
to a broadcast join only when a side is actually below the configured threshold, otherwise it
keeps the shuffle join and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_parent(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Add the parent's columns to every child row (sub-category -> category).

    A plain left outer join: each child row keeps one row per matching parent row (versions
    multiply), and a child whose key is NULL or dangling keeps one row with NULL parent
    columns. The child is the preserved side, so adaptive execution can split a child key
    that many rows share. Column names must already be distinct on the two sides.
    """
    return child.join(parent, F.col(child_key) == F.col(parent_key), "left")


def expand_children(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str) -> DataFrame:
    """Fan every parent row out to one row per matching child (sub-category -> paths).

    Same rows as ``parent LEFT JOIN child``, written as an inner join plus the parents that
    have no child. In a left outer join Spark may only split skewed partitions of the preserved
    (parent) side; here the heavy side is the child, where one parent key may hold a large share
    of all rows. The inner join lets adaptive execution split those hot child partitions, and
    the anti join reads only the child's distinct keys, which are combined map-side before they
    are shuffled. NULL keys never match, so NULL-key parents come out childless.
    """
    matched = parent.join(child, F.col(parent_key) == F.col(child_key), "inner")
    child_keys = child.select(F.col(child_key).alias("__child_key")).where(
        F.col("__child_key").isNotNull()).distinct()
    childless = parent.join(child_keys, F.col(parent_key) == F.col("__child_key"), "left_anti")
    for field in child.schema.fields:
        childless = childless.withColumn(field.name, F.lit(None).cast(field.dataType))
    return matched.unionByName(childless)


def flatten_hierarchy(middle: DataFrame, top: DataFrame, bottom: DataFrame, *,
                      middle_to_top: tuple[str, str], middle_to_bottom: tuple[str, str]) -> DataFrame:
    """Three-level hierarchy driven by its middle level.

    Every middle row is kept: it gains its top-level row(s) (NULL when missing) and fans out to
    its bottom-level rows (kept once with NULLs when it has none). Top rows that no middle row
    references, and bottom rows whose middle row is missing, do not appear.
    """
    with_top = lookup_parent(middle, top, *middle_to_top)
    return expand_children(with_top, bottom, *middle_to_bottom)
