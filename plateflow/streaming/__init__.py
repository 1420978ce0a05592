"""Structured Streaming: exactly-once ingest and incrementally maintained metrics."""
