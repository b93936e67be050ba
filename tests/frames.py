"""Order-free comparison of result rows from Spark and DuckDB, floats within a tolerance."""

from __future__ import annotations

import datetime as dt
import math


def _plain(v):
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row, float_cols):
    out = []
    for i, v in enumerate(row):
        if i in float_cols:
            v = None if v is None or (isinstance(v, float) and math.isnan(v)) else round(v, 2)
        out.append((v is None, "" if v is None else str(v)))
    return tuple(out)


def assert_same_rows(spark_rows, duck_rows, columns, tol=1.5e-4):
    """Rows as sequences in ``columns`` order; every row must match one-to-one."""
    a = [tuple(_plain(v) for v in r) for r in spark_rows]
    b = [tuple(_plain(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    float_cols = {i for i in range(len(columns))
                  if any(isinstance(r[i], float) for r in a + b)}
    a.sort(key=lambda r: _sort_key(r, float_cols))
    b.sort(key=lambda r: _sort_key(r, float_cols))
    for ra, rb in zip(a, b):
        for i, (x, y) in enumerate(zip(ra, rb)):
            if i in float_cols and x is not None and y is not None:
                ok = math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=tol)
            else:
                ok = x == y
            assert ok, f"column {columns[i]}: spark {x!r} vs sql {y!r}\n{ra}\n{rb}"
