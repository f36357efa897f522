"""Every query with SQL beside it agrees with DuckDB on the shared tables."""

import pytest

from quarry.oracles import oracle_sql
from quarry.plans import table_queries
from quarry.testing import diff, duckdb_rows

ORACLES = oracle_sql()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, data_dir, scale, name):
    folder = f"{data_dir}/{scale}"
    df = getattr(table_queries, name)(spark, folder)
    columns, expected = duckdb_rows(folder, ORACLES[name])
    assert list(df.columns) == list(columns)
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem
