"""Structured Streaming jobs that update results incrementally as uploads arrive."""
