"""Incremental forms of the index and mention-count jobs (Structured Streaming)."""
