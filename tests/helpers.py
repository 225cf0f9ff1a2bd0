"""Result comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb


def norm(v):
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def multiset(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def shuffled_rows(df) -> list[int]:
    """Runs ``df`` and returns how many rows each of its shuffles wrote, the last one first."""
    df.collect()

    def visit(node) -> list[int]:
        kind = node.nodeName()
        own = [node.metrics().apply("shuffleRecordsWritten").value()] if kind == "Exchange" else []
        if kind == "AdaptiveSparkPlan":
            inner = [node.executedPlan()]
        elif kind.endswith("QueryStage"):
            inner = [node.plan()]
        else:
            inner = [node.children().apply(i) for i in range(node.children().size())]
        return own + [n for child in inner for n in visit(child)]

    return visit(df._jdf.queryExecution().executedPlan())
