"""Each query with reference SQL returns the same bag of rows as DuckDB
running that SQL over the same raw tables."""

from __future__ import annotations

import duckdb
import pytest
from frames import diff_bags, duckdb_rows, spark_rows

from tidewire.plans import queries
from tidewire.plans.reference_sql import REFERENCE_SQL

RAW_TABLES = ["price_messages", "weather_messages", "weather_backfill", "quote_responses", "forecast_responses"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


@pytest.fixture(scope="module")
def medium_con(medium_dir):
    return duck(medium_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, medium_dir, medium_con, name):
    got = spark_rows(getattr(queries, name)(spark, medium_dir))
    want = duckdb_rows(medium_con, REFERENCE_SQL[name])
    problems = diff_bags(got, want)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    got = spark_rows(getattr(queries, name)(spark, odd_dir))
    want = duckdb_rows(odd_con, REFERENCE_SQL[name])
    problems = diff_bags(got, want)
    assert not problems, "\n".join(problems)
