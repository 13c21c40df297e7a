"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("sheet_2009_2010", "sheet_2010_2011", "late_lines", "distributor_registry",
          "model_scores", "search_trials")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, data_dir: str, ordered: bool = False, rel: float = 1e-9,
            abs_: float = 1e-9) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    cols, drows = duckdb_rows(sql, data_dir)
    srows = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    drows = [tuple(_norm(x) for x in r) for r in drows]
    problems = []
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: {spark_df.columns} vs {cols}")
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} vs duckdb {len(drows)}")
    if not ordered:
        srows = sorted(srows, key=_key)
        drows = sorted(drows, key=_key)
    for a, b in zip(srows, drows):
        if not _close(a, b, rel, abs_):
            problems.append(f"spark {a} != duckdb {b}")
            if len(problems) > 8:
                break
    return problems
