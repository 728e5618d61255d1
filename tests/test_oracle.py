"""Each query with expected-result SQL equals that SQL run by DuckDB over the same tables."""

import datetime as dt
import decimal

import duckdb
import pytest

from gridmill.feed import TABLES
from gridmill.plans import queries as q
from gridmill.plans.oracle import ORACLE_SQL


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_expected_sql(spark, data_dir, name, sample):
    folder = str(data_dir / sample)
    got = spark_rows(getattr(q, name)(spark, folder))
    want = duckdb_rows(folder, ORACLE_SQL[name])
    assert got == want
