"""Structured Streaming jobs: exactly-once file ingest and an incrementally maintained monthly rollup."""
