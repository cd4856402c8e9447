"""Rows to search documents: JSON text, one document per id, latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ``to_json`` options that keep NULL fields as explicit ``null`` instead of dropping them.
KEEP_NULLS = {"ignoreNullFields": "false"}
#: What happens to rows without an id where documents are keyed by one.
NULL_ID_RULES = ("error", "drop", "keep")


def to_json_documents(df: DataFrame, id_col: str | None = None, *, keep_nulls: bool = True,
                      id_name: str = "docId") -> DataFrame:
    """One JSON object per row holding every column (nested arrays and structs included).

    With ``id_col`` the result also carries the document id as ``id_name``. NULL fields are
    written as ``null`` unless ``keep_nulls`` is false.
    """
    options = KEEP_NULLS if keep_nulls else {}
    doc = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), options).alias("doc")
    if id_col is None:
        return df.select(doc)
    return df.select(F.col(f"`{id_col}`").alias(id_name), doc)


def dedupe_by_id(df: DataFrame, id_col: str, order_by: Sequence[str] = (), on_null_id: str = "drop") -> DataFrame:
    """One row per non-NULL id: the one with the greatest values of ``order_by``, in this order, NULL lowest.

    Ties are decided by all columns in the same way, so the choice is repeatable. Rows without an id are
    never merged: ``on_null_id`` drops them, keeps them all, or with ``"error"`` fails at once and tells their number.
    The reduction is a partial aggregate: each map task keeps one row per id
    before the shuffle, so a hot id costs no more than any other.
    """
    if on_null_id not in NULL_ID_RULES:
        raise ValueError(f"on_null_id must be one of {NULL_ID_RULES}, got {on_null_id!r}")
    missing = df.where(F.col(id_col).isNull())
    if on_null_id == "error" and (n := missing.count()):
        raise ValueError(f"{n} documents have no {id_col}")
    others = [c for c in df.columns if c != id_col]
    order = [F.col(f"`{c}`").alias(f"__o{k}") for k, c in enumerate(order_by)]
    row = F.struct(*[F.col(f"`{c}`") for c in others]).alias("row")
    best = df.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(F.struct(*order, row)).alias("__best"))
    chosen = best.select(*[F.col(id_col) if c == id_col else F.col(f"__best.row.`{c}`").alias(c) for c in df.columns])
    return chosen.unionByName(missing) if on_null_id == "keep" else chosen


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per non-NULL key: the row whose ``order_col`` is greatest (NULL lowest).

    Ties are broken by the rest of the row, so the result is repeatable. Computed as a partial
    aggregate over ``struct(order_col, row)``.
    """
    others = [c for c in df.columns if c != key]
    best = (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max(F.struct(F.col(order_col).alias("__o"),
                                F.struct(*[F.col(f"`{c}`") for c in others]).alias("__r"))).alias("__best")))
    return best.select(*[F.col(key) if c == key else F.col(f"__best.__r.`{c}`").alias(c)
                         for c in df.columns])
