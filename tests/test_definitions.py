"""Test that every query with a reference SQL definition returns exactly the same rows as that SQL."""

import pytest

from tests.comparing import assert_same_rows, run_reference_sql
from wattyard.plans.catalog import named_queries
from wattyard.plans.definitions import get_sql_definition

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in named_queries().items()
    if get_sql_definition(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_sample_data(spark, sample_dir, query):
    expected = run_reference_sql(query, sample_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, sample_dir), expected)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_case_data_with_hot_key_split(
    spark, awkward_dir, small_pieces, query
):
    expected = run_reference_sql(query, awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, awkward_dir), expected)
