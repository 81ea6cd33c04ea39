"""Structured Streaming: the running job with context held per collection id."""
