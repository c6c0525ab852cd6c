"""Test that every query with a reference SQL statement matches that statement's result in DuckDB."""

import pytest

from barmill.cli import named_queries
from barmill.sqlspec import PACKAGE_DIR, statement
from tests.compare import assert_same_rows, connect_duckdb

QUERIES_WITH_SQL = sorted(
    named_queries().keys() & {path.stem for path in PACKAGE_DIR.glob("*/sql/*.sql")}
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = connect_duckdb(data_dir).sql(statement(name)).to_arrow_table()
    assert len(expected), "an empty result would prove nothing"
    assert_same_rows(named_queries()[name](spark, data_dir), expected)
