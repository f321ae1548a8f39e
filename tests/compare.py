"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dict):
        return ("m", tuple(sorted((_norm(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(r) for r in df.collect()]


def same_rows(df, sql: str, base: str, ordered: bool = False):
    """Assert equal multisets of rows (or equal sequences when ``ordered``)."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, base)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    s = [tuple(_norm(v) for v in r) for r in srows]
    d = [tuple(_norm(v) for v in r) for r in drows]
    if ordered:
        assert s == d
    else:
        cs, cd = Counter(s), Counter(d)
        extra = list((cs - cd).elements())[:5]
        missing = list((cd - cs).elements())[:5]
        assert not extra and not missing, f"spark extra {extra}\nspark missing {missing}"
    return len(srows)
