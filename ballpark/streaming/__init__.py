"""Structured Streaming versions of the jobs, fed by files as they arrive."""
