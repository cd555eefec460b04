"""Idempotent batch jobs that connect sources, operators and stored outputs."""
