"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "kgloom" / "plans" / "sql"


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW \"{f.stem}\" AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def bag(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(x, digits) for x in r) for r in rows)


def compare(df, folder: str, sql: str, digits: int = 10) -> tuple[Counter, Counter]:
    """Rows only in Spark's result and rows only in DuckDB's, compared as bags by column name."""
    names, expected = duckdb_rows(folder, sql)
    got = [tuple(r[n] for n in names) for r in df.select(*names).collect()]
    a, b = bag(got, digits), bag(expected, digits)
    return a - b, b - a
