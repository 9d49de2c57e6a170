"""Comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "raw_gl_journal_entries", "raw_invoices", "raw_budget", "raw_chart_of_accounts",
    "raw_chart_of_accounts_extracts", "raw_cost_centers", "raw_legal_entities", "raw_fx_rates",
    "account_category_mapping", "raw_gl_trading_partners",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 4))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else round(v, 4))
    if isinstance(v, bool) or v is None or isinstance(v, (str, int, dt.date, dt.datetime)):
        return ("v", v if not isinstance(v, int) or isinstance(v, bool) else v)
    return ("v", str(v))


def _key(row):
    exact = tuple((v is None, str(v)) for t, v in row if t == "v")
    approx = tuple((v is None, v if v is not None else 0.0) for t, v in row if t == "n")
    return exact, approx


def normalise(rows, ordered=False):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def _close(a, b) -> bool:
    if a == b:
        return True
    (ta, va), (tb, vb) = a, b
    if ta == tb == "n" and va is not None and vb is not None:
        return math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-3)
    return False


def diff(spark_rows, duck_rows, ordered=False, limit=5):
    """Differences between two row lists as a list of messages (empty when equal)."""
    a, b = normalise(spark_rows, ordered), normalise(duck_rows, ordered)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)} vs sql {len(b)}"]
    msgs = []
    for i, (ra, rb) in enumerate(zip(a, b)):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            msgs.append(f"row {i}: spark {ra} vs sql {rb}")
            if len(msgs) >= limit:
                break
    return msgs
