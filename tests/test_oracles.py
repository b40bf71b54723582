"""Each job with a DuckDB statement gives the same rows as that statement."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from ratelane.plans import batch, oracles


def duck(base):
    con = duckdb.connect()
    for t in ("customer_msgs", "address_msgs", "phone_msgs", "customer_backlog"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        return round((v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).timestamp(), 3)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (float, Decimal)):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(oracles.ORACLE_SQL))
def test_job_matches_statement(spark, base, name):
    got_df = getattr(batch, name)(spark, base)
    cols = got_df.columns
    got = sorted((tuple(norm(r[c]) for c in cols) for r in got_df.collect()), key=repr)
    rel = duck(base).sql(oracles.ORACLE_SQL[name])
    names = rel.columns
    want = sorted((tuple(norm(dict(zip(names, row))[c]) for c in cols) for row in rel.fetchall()), key=repr)
    assert got == want
