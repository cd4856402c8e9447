"""Compare a Spark result with DuckDB SQL over the same parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter
from importlib import resources

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["role_category", "role_subcategory", "role_path", "training_ref", "training_taxonomy_tag"]


def sql_text(name: str) -> str:
    return resources.files("docforge.plans.sql").joinpath(f"{name}.sql").read_text()


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def canon(value):
    """A hashable, comparison-friendly form of a value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, Row):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.12g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def json_canon(text):
    if text is None:
        return None
    return json.dumps(_json_norm(json.loads(text)), sort_keys=True)


def _json_norm(v):
    if isinstance(v, dict):
        return {k: _json_norm(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_json_norm(x) for x in v]
    if isinstance(v, float):
        return float(f"{v:.12g}")
    return v


def spark_multiset(df: DataFrame, json_columns=()) -> Counter:
    cols = df.columns
    rows = df.collect()
    out = Counter()
    for r in rows:
        vals = [json_canon(r[c]) if c in json_columns else canon(r[c]) for c in cols]
        out[tuple(vals)] += 1
    return out


def duck_multiset(rows, columns, json_columns=()) -> Counter:
    out = Counter()
    for r in rows:
        vals = [json_canon(v) if c in json_columns else canon(v) for c, v in zip(columns, r)]
        out[tuple(vals)] += 1
    return out


def assert_matches(df: DataFrame, source_dir: str, sql: str, json_columns=()) -> int:
    cols, rows = duckdb_rows(source_dir, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = spark_multiset(df, json_columns)
    want = duck_multiset(rows, cols, json_columns)
    if got != want:
        missing = want - got
        extra = got - want
        raise AssertionError(
            f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected;\n"
            f"missing e.g. {list(missing)[:2]}\nextra e.g. {list(extra)[:2]}")
    return sum(got.values())
