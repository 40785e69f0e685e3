"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math

import duckdb


def duckdb_session(data_dir: str, tables=("sale_records", "new_listings")):
    con = duckdb.connect()
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), places)
    return v


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def rows_of_duckdb(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    return [tuple(r[names.index(c)] for c in columns) for r in rel.fetchall()]


def differences(left, right, places=6, rel_tol=1e-9, limit=5):
    """Rows only on one side after sorting; floats compared with a tolerance."""
    a = sorted((tuple(_norm(v, places) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v, places) for v in r) for r in right), key=_key)
    out = []
    if len(a) != len(b):
        out.append(f"row counts differ: {len(a)} vs {len(b)}")
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) or isinstance(v, float) and isinstance(u, (float, int)):
                if not math.isclose(float(u), float(v), rel_tol=rel_tol, abs_tol=10 ** -places):
                    out.append(f"{x} != {y}")
                    break
            elif u != v:
                out.append(f"{x} != {y}")
                break
        if len(out) >= limit:
            break
    return out
