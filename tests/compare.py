"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import datetime
import decimal
import json
import math
from collections import Counter

import duckdb

FEED_TABLES = ("bundle_entries", "price_lines", "retailer_lines", "file_headers",
               "barcode_requests", "search_requests", "job_runs")


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each feed table of `folder` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, json_text: bool = False):
    if v is None:
        return None
    if json_text and isinstance(v, str):
        return _norm(json.loads(v))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("num", "nan")
        return ("num", str(decimal.Decimal(repr(round(v, 6))).normalize()) if v != 0 else "0")
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def normalise_rows(rows, json_columns: set[int] = frozenset()) -> Counter:
    return Counter(tuple(_norm(v, i in json_columns) for i, v in enumerate(r)) for r in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, json_names=("json", "body")):
    """Return (ok, message).  Columns are matched by position; their names must agree."""
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    spark_cols = spark_df.columns
    if [c.lower() for c in duck_cols] != [c.lower() for c in spark_cols]:
        return False, f"columns differ: spark {spark_cols} duckdb {duck_cols}"
    jcols = {i for i, c in enumerate(spark_cols) if c in json_names}
    got = normalise_rows(spark_df.collect(), jcols)
    want = normalise_rows(duck_rows, jcols)
    if got == want:
        return True, f"{sum(got.values())} rows match"
    extra = list((got - want).elements())[:5]
    missing = list((want - got).elements())[:5]
    return False, (f"spark {sum(got.values())} rows, duckdb {sum(want.values())} rows; "
                   f"only in spark {extra}; only in duckdb {missing}")
