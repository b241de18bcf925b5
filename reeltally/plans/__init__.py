"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries that write output use a new scratch directory and return the data read back from it.
Companion ``_sql`` modules hold the equivalent DuckDB SQL, which the tests use as a reference.
"""
