"""Compare a Spark result with a DuckDB result as multisets of rows, with a tolerance for doubles."""

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_views(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def rows_equal(spark_rows, duck_rows, rel=1e-9, abs_=1e-9):
    """Return '' when equal, otherwise a description of the first difference."""
    a = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_sort_key)
    b = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_sort_key)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (u, w) in enumerate(zip(x, y)):
            if isinstance(u, (int, float)) and isinstance(w, (int, float)) and not isinstance(u, bool) and not isinstance(w, bool):
                if not math.isclose(u, w, rel_tol=rel, abs_tol=abs_):
                    return f"row {i} col {j}: {x} != {y}"
            elif u != w:
                return f"row {i} col {j}: {x!r} != {y!r}"
    return ""
