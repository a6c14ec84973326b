"""Compare a Spark result with a DuckDB reference query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("seed_lines", "fetch_log", "subcategory_feed", "leaf_feed", "listing_feed", "product_snapshot")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def _pair_close(missing: Counter, extra: Counter):
    """Match rows whose only differences are float rounding noise (sums in another order)."""
    left = list(missing.elements())
    right = list(extra.elements())
    unmatched = []
    for row in left:
        for i, other in enumerate(right):
            if _close(row, other):
                del right[i]
                break
        else:
            unmatched.append(row)
    return Counter(unmatched), Counter(right)


def assert_same(spark_df, data_dir: str, sql: str, columns=None):
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    if columns is not None:
        assert got_cols == list(columns), (got_cols, columns)
    got = [tuple(r) for r in spark_df.collect()]
    assert [c.lower() for c in got_cols] == [c.lower() for c in cols], (got_cols, cols)
    e, g = normalise(expected), normalise(got)
    missing = e - g
    extra = g - e
    if missing and extra:
        missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, (
        f"{len(expected)} expected, {len(got)} got; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
    return len(got)
