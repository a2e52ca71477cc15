"""Comparing a Spark result with the DuckDB SQL that states it."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import numpy as np

REL_TOL = 1e-6
ABS_TOL = 1e-6


def duckdb_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``data_dir`` as a view of its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        cols = con.execute(f"DESCRIBE SELECT * FROM read_parquet('{path}')").fetchall()
        zoned = [c[0] for c in cols if c[1] == "TIMESTAMP WITH TIME ZONE"]
        replace = f" REPLACE ({', '.join(f'{c}::TIMESTAMP AS {c}' for c in zoned)})" if zoned else ""
        con.execute(f"CREATE VIEW {name} AS SELECT *{replace} FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, float(f"{v:.4g}"))
    if isinstance(v, int) and not isinstance(v, bool):
        return (1, v)
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    return (3, str(v))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, int | float) and isinstance(b, int | float) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result, as messages (empty when equal)."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = [tuple(_norm(x) for x in row) for row in res.fetchall()]
    if sorted(names) != sorted(spark_df.columns):
        return [f"columns differ: spark {spark_df.columns} vs sql {names}"]
    got = [tuple(_norm(r[c]) for c in names) for r in spark_df.collect()]
    problems = []
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} vs expected {len(expected)}")
    got.sort(key=lambda r: tuple(_key(x) for x in r))
    expected.sort(key=lambda r: tuple(_key(x) for x in r))
    for g, e in zip(got, expected):
        if not _same(g, e):
            problems.append(f"row differs: spark {g} vs sql {e}")
            if len(problems) >= max_report:
                break
    return problems
