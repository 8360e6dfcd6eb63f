"""Compare a Spark DataFrame with the result of reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["sst_region_daily", "sst_feed_pages", "sst_depth_bins", "bottom_temp_cube", "rho_grid",
          "marine_areas", "bathymetry", "chlorophyll_cube", "sst_anomaly_grid"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def compare(df, sql: str, data_dir: str, digits: int = 6, rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset equality of rows.  Rows are sorted with doubles rounded to
    ``digits`` places and then compared pairwise, doubles within ``rel``."""
    columns = df.columns
    con = duck(data_dir)
    res = con.execute(sql)
    ref_cols = [d[0] for d in res.description]
    ref = res.fetchall()
    if [c.lower() for c in ref_cols] != [c.lower() for c in columns]:
        return False, f"columns differ: {columns} vs {ref_cols}"
    got = sorted((tuple(_norm(v, 15) for v in r) for r in rows_of_spark(df, columns)),
                 key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    want = sorted((tuple(_norm(v, 15) for v in r) for r in ref),
                  key=lambda r: _key(tuple(_norm(v, digits) for v in r)))
    if len(got) == len(want) and all(
            len(g) == len(w) and all(_close(a, b, rel) for a, b in zip(g, w)) for g, w in zip(got, want)):
        return True, f"{len(got)} rows equal"
    rg = [tuple(_norm(v, digits) for v in r) for r in got]
    rw = [tuple(_norm(v, digits) for v in r) for r in want]
    gs, ws = set(rg), set(rw)
    only_g = [r for r in rg if r not in ws][:3]
    only_w = [r for r in rw if r not in gs][:3]
    return False, f"{len(got)} vs {len(want)} rows; spark only {only_g}; sql only {only_w}"
