"""Every job that has reference SQL returns the same rows as DuckDB does.

The SQL runs over the input tables registered as DuckDB views under their own
names.  Rows are compared as multisets after normalising types (timestamps to
UTC, structs to tuples, maps to sorted pairs, JSON text to parsed values).
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from mirrorsync import jobs
from mirrorsync.reference_sql import reference_sql
from mirrorsync.sources.tables import TABLES

SQL = reference_sql()
# Columns holding JSON text that is compared as parsed JSON.
JSON_VALUED = {"sections"}


def _norm(value, json_text: bool = False):
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dict):
        items = [
            (_norm(k), _norm(v, json_text)) for k, v in value.items()
        ]
        return ("map", tuple(sorted(items, key=repr)))
    if hasattr(value, "asDict"):
        return tuple(_norm(v, json_text) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, json_text) for v in value)
    if json_text and isinstance(value, str):
        try:
            return ("json", json.dumps(json.loads(value), sort_keys=True))
        except ValueError:
            return value
    return value


def _duck_norm(value, json_text: bool = False):
    """DuckDB gives structs as dicts; they compare as tuples of their fields."""
    if isinstance(value, dict):
        return tuple(_duck_norm(v, json_text) for v in value.values())
    if isinstance(value, list):
        return tuple(_duck_norm(v, json_text) for v in value)
    return _norm(value, json_text)


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    types = [str(d[1]) for d in cur.description]
    rows = []
    for row in cur.fetchall():
        out = []
        for value, col, typ in zip(row, columns, types):
            if typ.startswith("MAP") and isinstance(value, dict):
                items = [(k, _norm(v, col in JSON_VALUED)) for k, v in value.items()]
                out.append(("map", tuple(sorted(items, key=repr))))
            else:
                out.append(_duck_norm(value, col in JSON_VALUED))
        rows.append(tuple(out))
    return columns, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    columns = df.columns
    rows = [
        tuple(_norm(v, c in JSON_VALUED) for v, c in zip(r, columns)) for r in df.collect()
    ]
    return columns, rows


def compare(spark, base: str, name: str) -> None:
    s_cols, s_rows = spark_rows(getattr(jobs, name)(spark, base))
    d_cols, d_rows = duck_rows(base, SQL[name])
    assert s_cols == d_cols
    got, want = Counter(s_rows), Counter(d_rows)
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    assert not missing and not extra, f"{name}: missing {missing} extra {extra}"


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    compare(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    compare(spark, odd, name)
