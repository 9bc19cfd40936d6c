"""Comparing a Spark result with a DuckDB result of the same question, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

TABLES = ("persons", "houses", "listing_versions", "feed_lines", "towns", "tax_bands", "orders", "customer")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else v)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("o", v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _close(a, b) -> bool:
    if a == b:
        return True
    if a is None or b is None:
        return False
    if a[0] == "f" and b[0] in ("f", "i"):
        x, y = a[1], float(b[1])
        return x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if b[0] == "f" and a[0] == "i":
        return _close(b, a)
    if a[0] == b[0] == "l" and len(a[1]) == len(b[1]):
        return all(_close(x, y) for x, y in zip(a[1], b[1]))
    return False


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(r) for r in df.collect()]
    return df.columns, rows


def diff_multisets(spark_df, sql: str, data_dir: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result; empty when equal."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark {s_cols} vs sql {d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}")
    a = sorted((tuple(_norm(v) if v is not None else None for v in r) for r in s_rows), key=_key)
    b = sorted((tuple(_norm(v) if v is not None else None for v in r) for r in d_rows), key=_key)
    bad = 0
    for x, y in zip(a, b):
        if not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"row differs: spark {x} vs sql {y}")
            bad += 1
            if bad >= limit:
                break
    return problems
