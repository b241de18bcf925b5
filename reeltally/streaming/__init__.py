"""Structured Streaming jobs whose results are independent of micro-batch boundaries.

Order-independent aggregations and event-time windows use Spark's state store. Jobs that depend on
arrival order do not, because a custom stateful operator sends all rows for a hot key to one task.
They instead run the skew-safe batch operators on each micro-batch and store their state in tables.
"""
