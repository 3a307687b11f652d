"""Compare a Spark DataFrame with the rows of a DuckDB query, order-free.

Rows are matched on their exact non-float values; float columns then agree
within 1e-9. Maps compare as sorted entries and timestamps as UTC instants.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import duckdb

from tastegraph.sources.tables import SCHEMAS, table_path


def _norm(v):
    if isinstance(v, dict):
        return ("__map__", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _split(row):
    key, floats = [], []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            floats.append(v)
            key.append("__f__")
        elif isinstance(v, tuple) and v and v[0] == "__map__":
            key.append(tuple(k for k, _ in v[1]))
            floats.extend(float(x) if x is not None else None for _, x in v[1])
        else:
            key.append(v)
    return tuple(key), floats


def duck_rows(base: str, sql: str, tables=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables or SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base, name)}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, duck, tol: float = 1e-9):
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(duck), f"row counts differ: spark {len(got)} vs duckdb {len(duck)}"
    a, b = defaultdict(list), defaultdict(list)
    for r in got:
        k, f = _split(r)
        a[k].append(f)
    for r in duck:
        k, f = _split(r)
        b[k].append(f)
    missing = set(b) - set(a)
    extra = set(a) - set(b)
    assert not missing and not extra, f"keys differ; missing {list(missing)[:3]} extra {list(extra)[:3]}"
    for k in a:
        fa = sorted(a[k], key=lambda t: [x if x is not None else -1e300 for x in t])
        fb = sorted(b[k], key=lambda t: [x if x is not None else -1e300 for x in t])
        for x, y in zip(fa, fb):
            for p, q in zip(x, y):
                if p is None or q is None:
                    assert p is None and q is None, f"{k}: {x} vs {y}"
                else:
                    assert math.isclose(p, q, rel_tol=tol, abs_tol=tol), f"{k}: {x} vs {y}"
