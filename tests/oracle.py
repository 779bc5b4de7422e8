"""Runs reference SQL in DuckDB over the same Parquet tables and compares row multisets."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("business", "review", "reviewers", "feed_lines", "events")


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _key(v):
    if isinstance(v, float):
        return (1, "NaN") if math.isnan(v) else (0, round(v, 4))
    if v is None:
        return (2, "")
    if isinstance(v, list):
        return (0, tuple(v))
    return (0, v)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def _sorted(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(_key(v) for v in r))


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when both row multisets agree (floats within a relative 1e-7); else a short report."""
    a, b = _sorted(spark_rows), _sorted(duck_rows)
    if len(a) == len(b) and all(len(x) == len(y) and all(_same(u, v) for u, v in zip(x, y)) for x, y in zip(a, b)):
        return ""
    ca = Counter(tuple(_key(v) for v in r) for r in a)
    cb = Counter(tuple(_key(v) for v in r) for r in b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}\nspark-only: {only_a}\nsql-only: {only_b}"
