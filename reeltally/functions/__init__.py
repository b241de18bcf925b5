"""Scalar helpers that take and return Spark SQL expression strings.

They can be composed and passed directly to ``selectExpr``, ``where`` or ``expr``. None of them
uses a Python UDF or depends on the session time zone.
"""
