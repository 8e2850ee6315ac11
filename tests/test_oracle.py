"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from stationpulse.plans import jobs
from stationpulse.plans.oracle import oracle_queries
from tests.compare import assert_same_rows

TABLES = ["messages", "archived_readings", "api_responses", "changelog", "store_snapshot", "stations"]
ORACLES = oracle_queries()


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    tables_dir = os.path.join(data_dir, scale)
    if not os.path.isdir(tables_dir):
        tables_dir = os.path.join(os.path.dirname(data_dir), scale)
    expected = duck(tables_dir).execute(ORACLES[name]).fetchall()
    actual = getattr(jobs, name)(spark, tables_dir).collect()
    assert_same_rows(actual, expected)
