"""Helpers to read corpus tables and inspect results outside Spark."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import collect_rows


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_rows(data_dir: str, query: str) -> list[dict]:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return connection.sql(query).to_arrow_table().to_pylist()


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each tuple of column values. Unlike sorting, this handles nulls."""
    return Counter(tuple(row.values()) for row in collect_rows(df.select(*columns)))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
