"""Structured Streaming jobs. Each job is checkpointed and resumes without data loss or duplicates."""
