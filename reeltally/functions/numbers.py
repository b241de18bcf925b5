"""Numeric helpers shared by the totals aggregations."""


def is_finite(value: str) -> str:
    """Check that a value is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return f"({value} > double('-Infinity') AND {value} < double('Infinity'))"


def average(total: str, count: str) -> str:
    """Return ``total / count`` without rounding, or 0 if the count is not positive."""
    return f"IF({count} > 0, {total} / {count}, 0D)"
