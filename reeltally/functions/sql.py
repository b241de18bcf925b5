"""Helpers for building SQL expressions and using them in aggregations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote and escape a column or field name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lookup_int(key: str, mapping: Mapping[int | str, int | None]) -> str:
    """Look up a numeric key in a small map literal of integers, returning null if it is missing."""
    entries = (f"{k}L, {v}L" for k, v in mapping.items() if v is not None)
    return (
        f"try_element_at(CAST(map({', '.join(entries)}) AS MAP<BIGINT, BIGINT>), {key})"
    )


def let(result: str, **bindings: str) -> str:
    """Evaluate each binding once, in order. Later bindings and ``result`` reference it by name."""
    for name, value in reversed(bindings.items()):
        result = f"transform(array({value}), {name} -> {result})[0]"
    return result


def aggregate(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(group_by).agg(agg_exprs)`` with both given as SQL expressions."""
    return df.groupBy(*map(F.expr, group_by)).agg(*map(F.expr, agg_exprs))
