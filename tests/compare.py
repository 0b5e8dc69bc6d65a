"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "register_rows", "feed_lines", "feed_registry", "intake_forms",
    "alarm_history", "alert_keys", "dept_routes",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):  # a struct, whose fields are in order
        return tuple(_norm(x) for x in v.values())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the difference."""
    a = spark_rows(df)
    b = duck_rows(con, sql, df.columns)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows\n"
        f"  only in spark: {only_a}\n  only in sql: {only_b}"
    )


def alarm_sequence(con, ticks, all_sources: bool = True, received_filter: bool = False) -> Counter:
    """Alarms of daily checks computed one check at a time in plain Python.

    Each check ages the complaints at its time (in DuckDB), groups the
    overdue keys per department and alarms departments with any key not in
    the state; the alarmed departments' keys then join the state.
    """
    from loomwatch.plans.statements import enriched_at

    state = {r[0] for r in con.sql("SELECT alert_key FROM alert_keys").fetchall()}
    routes = dict(con.sql("SELECT dept, recipient FROM dept_routes").fetchall())
    out = Counter()
    for t in ticks:
        lit = f"TIMESTAMP '{t:%Y-%m-%d %H:%M:%S}'"
        sql = enriched_at(lit, all_sources, lit if received_filter else None) + (
            "SELECT dept, coalesce(customer, 'nan') || '|' || coalesce(issue, 'nan') || '|' || "
            "CAST(days_open AS VARCHAR) FROM enriched WHERE is_overdue AND dept IS NOT NULL"
        )
        by_dept: dict[str, list[str]] = {}
        for dept, key in con.sql(sql).fetchall():
            by_dept.setdefault(dept, []).append(key)
        alarmed = [d for d, keys in by_dept.items() if any(k not in state for k in keys)]
        for d in alarmed:
            out[(t.isoformat(), d, len(by_dept[d]), routes.get(d, routes.get("Other")))] += 1
        for d in alarmed:
            state.update(by_dept[d])
    return out
