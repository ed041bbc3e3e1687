"""Check that every query with a reference SQL statement matches DuckDB's result for that statement."""

import inspect

import pytest

from lakeload.cli import reports
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    pytest.param(query, statement, id=name)
    for name, query in reports().items()
    if (
        statement := getattr(
            inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None
        )
    )
]
QUERIES_WITHOUT_SQL = [
    pytest.param(query, id=name)
    for name, query in reports().items()
    if name not in {p.id for p in QUERIES_WITH_SQL}
]


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), statement, data_dir)


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL)
def test_query_without_sql_has_same_schema_across_datasets(
    spark, data_dir, tables_root, query
):
    result_df = query(spark, data_dir)
    result_df.collect()
    assert result_df.dtypes == query(spark, f"{tables_root}/sf0.001").dtypes
