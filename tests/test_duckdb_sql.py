"""Each query with DuckDB SQL gives the same rows in Spark and in DuckDB.

Runs on the sf0.01 tables and on the odd tables (nulls, repeated rows and
repeated keys).
"""

import pytest

from compare import compare_rows, duckdb_connection
from voltaic.plans import jobs
from voltaic.plans.sql import oracle_queries

SQL = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_duckdb_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    rows = df.collect()
    rel = duckdb_connection(data_dir).sql(SQL[name])
    problems = compare_rows(rows, df.columns, rel.fetchall(), rel.columns)
    assert not problems, "\n".join(problems)
