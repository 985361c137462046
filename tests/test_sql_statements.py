"""Each query that has a DuckDB statement beside its code returns the same
rows as that statement over the same tables."""

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
import pytest

from tillstar import jobs
from tillstar.statements import statements

STATEMENTS = statements()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 3)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 3)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(tiny_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in sorted(Path(tiny_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_statement(spark, duck, tiny_dir, name):
    got = _rows(tuple(r) for r in getattr(jobs, name)(spark, tiny_dir).collect())
    expected = _rows(duck.execute(STATEMENTS[name]).fetchall())
    assert got == expected
