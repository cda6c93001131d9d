"""Structured Streaming versions of the jobs, which process events as they arrive."""
