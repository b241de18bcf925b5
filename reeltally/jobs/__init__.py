"""Idempotent batch jobs that write to caller-supplied locations."""
