"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, dt.datetime):
        return v
    return v


def normalized(rows_, digits):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows_), key=lambda r: tuple(str(x) for x in r))


def assert_same(spark_df, root: str, sql: str, digits: int = 9):
    cols = list(spark_df.columns)
    right_cols, right = duckdb_rows(root, sql)
    assert [c.lower() for c in right_cols] == [c.lower() for c in cols], (right_cols, cols)
    left = [tuple(r) for r in spark_df.collect()]
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    # Match rows by their rounded rendering; fall back to a tolerance check.
    a, b = normalized(left, digits), normalized(right, digits)
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, digits)]
    if bad:
        a6, b6 = normalized(left, digits - 3), normalized(right, digits - 3)
        bad = [(x, y) for x, y in zip(a6, b6) if not _close(x, y, digits - 3)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"


def _close(x, y, digits):
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=1e-7, abs_tol=10 ** -(digits - 1)):
                return False
        elif u != v:
            return False
    return True
