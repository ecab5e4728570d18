"""Structured Streaming versions of the cleaning jobs, with exactly-once output across restarts."""
