"""Helpers to compare a Spark result with a DuckDB expected-result query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

from larder.plans.search_sql import STRIP_MACRO

TABLES = ["recipe_docs", "search_requests", "recipe_topic", "chat_updates", "fetch_calls",
          "api_responses", "fallback_recipes"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    con.execute(STRIP_MACRO)
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def json_value(text):
    """A JSON text as a comparable value (key order and white space ignored)."""
    return _norm(json.loads(text)) if text is not None else None


def assert_same_rows(got, want, limit=5):
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return
    extra = list((cg - cw).elements())[:limit]
    missing = list((cw - cg).elements())[:limit]
    raise AssertionError(f"{len(got)} rows vs {len(want)} expected\nunexpected: {extra}\nmissing: {missing}")
