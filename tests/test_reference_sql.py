"""Every DuckDB reference statement against its job, on the odd tables
(nulls, repeated rows, repeated keys), compared as bags of rows."""

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import pytest

from ledgerflow.plans import batch, streams
from ledgerflow.plans.reference_sql import ORACLES

# Jobs whose function name differs from the statement's name.
RENAMED = {"user_stats_update_stream": streams.user_stats_updates}


def job(name):
    if name in RENAMED:
        return RENAMED[name]
    return getattr(streams, name, None) or getattr(batch, name)


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{data_dir}/odd/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, duck, data_dir, name):
    rel = duck.sql(ORACLES[name])
    want = Counter(tuple(norm(x) for x in r) for r in rel.fetchall())
    df = job(name)(spark, f"{data_dir}/odd")
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    assert df.columns == rel.columns
    assert got == want
