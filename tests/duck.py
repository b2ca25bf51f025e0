"""Run a query's oracle SQL in DuckDB over Parquet tables, for comparison."""

from __future__ import annotations

import math
import os

import duckdb


def run_sql(folder: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def normalize(rows) -> list[tuple]:
    """Rows as comparable tuples: NaN as None, datetimes as epoch ms."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float) and math.isnan(v):
                v = None
            elif hasattr(v, "timestamp") and hasattr(v, "tzinfo"):
                from datetime import timezone
                ts = v if v.tzinfo else v.replace(tzinfo=timezone.utc)
                v = round(ts.timestamp() * 1000)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, x if x is not None else 0) if not isinstance(x, str) else (False, x) for x in t))
