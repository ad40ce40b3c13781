"""Idempotent batch jobs that modify stored tables."""
