"""Check that every query with a SQL equivalent matches the DuckDB result."""

import importlib
import importlib.util

import pytest

from reeltally.cli import get_builtin_queries
from reeltally.operators.joins import MIN_BYTES_SETTING
from reeltally.streaming.replay import DELIVERIES_SETTING
from tests.support import arrow_to_rows, assert_same_rows, connect_duckdb, collect_rows


def _get_queries_with_sql():
    for name, query in get_builtin_queries().items():
        module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(module_name):
            if sql := getattr(importlib.import_module(module_name), name.upper(), None):
                yield pytest.param(query, sql, id=name)


def _assert_query_matches_sql(spark, query, sql, data_dir):
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    result_df = query(spark, data_dir)
    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_rows(result_df), arrow_to_rows(expected))


@pytest.mark.parametrize(("query", "sql"), list(_get_queries_with_sql()))
def test_matches_sql_on_edge_cases_in_small_chunks(
    spark, query, sql, awkward_dir, tiny_pieces, setting
):
    setting(DELIVERIES_SETTING, 3)
    setting(MIN_BYTES_SETTING, 0)
    _assert_query_matches_sql(spark, query, sql, awkward_dir)


@pytest.mark.parametrize(("query", "sql"), list(_get_queries_with_sql()))
def test_matches_sql_on_stored_tables_in_single_batch(
    spark, query, sql, test_data, setting
):
    setting(DELIVERIES_SETTING, 1)
    _assert_query_matches_sql(spark, query, sql, str(test_data / "sf0.001"))
