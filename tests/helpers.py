"""Shared test utilities: DuckDB views over the input tables and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "customers",
    "products",
    "stores",
    "txns",
    "inventory",
    "customer_feed",
    "product_feed",
    "store_feed",
)


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("d", v.date().isoformat() if v.time() == dt.time() else v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", str(v))


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "n":
            out.append(("n", round(n[1], 6)))
        else:
            out.append(n)
    return tuple(out)


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    na, nb = _norm(a), _norm(b)
    if na[0] == "n" and nb[0] == "n":
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_tol)
    return na == nb


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], label: str = "", abs_tol: float = 1e-6
) -> None:
    """Multiset equality with a small tolerance on numbers."""
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"{label}: row width differs"
        for j, (x, y) in enumerate(zip(ra, re_)):
            assert _close(x, y, abs_tol=abs_tol), f"{label}: row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"
