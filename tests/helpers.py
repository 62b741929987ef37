"""Comparison helpers for tests: DuckDB over the same Parquet tables, order-insensitive row sets."""

import math
import os

import duckdb


def duck(data_dir):
    con = duckdb.connect()
    for t in ("retail_data1", "retail_data2", "product_details"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 4) if abs(v) < 1e6 else round(v / 1e6, 6))
    if isinstance(v, int):
        return ("num", float(v))
    if hasattr(v, "isoformat"):
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(norm(x) for x in v))
    return ("s", str(v))


def row_set(rows):
    return sorted(tuple(norm(x) for x in r) for r in rows)


def _field_close(a, b, rel):
    if a[0] == "num" and b[0] == "num":
        return abs(a[1] - b[1]) <= rel * max(1.0, abs(a[1]), abs(b[1]))
    return a == b


def _close(row_a, row_b, rel=1e-6):
    return len(row_a) == len(row_b) and all(_field_close(x, y, rel) for x, y in zip(row_a, row_b))


def rows_match(got, want):
    """Equal as row multisets, numbers equal within a relative 1e-6 (float sums differ in the last digits)."""
    a, b = row_set(got), row_set(want)
    if a == b:
        return True
    if len(a) != len(b):
        return False
    coarse = lambda r: tuple(("num", round(x[1], 1)) if x[0] == "num" else x for x in r)
    return all(_close(x, y) for x, y in zip(sorted(a, key=coarse), sorted(b, key=coarse)))
