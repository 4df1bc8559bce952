"""Jobs whose result SQL can state agree with that SQL run by DuckDB over the raw feeds."""

import datetime as dt
import os

import duckdb
import pytest

from staffline import jobs
from staffline.plans.oracle import oracle_queries
from staffline.sources.feeds import FEEDS

SQL = oracle_queries()


def _value(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{folder}/{feed}.parquet')")
    rel = con.execute(SQL[name])
    cols = [d[0] for d in rel.description]
    expected = sorted((tuple(_value(v) for v in r) for r in rel.fetchall()), key=repr)
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == cols
    got = sorted((tuple(_value(r[c]) for c in cols) for r in df.collect()), key=repr)
    assert got == expected
    assert got, "an empty result proves nothing"
