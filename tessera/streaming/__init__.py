"""Structured Streaming jobs: file streams, stateful windows and counters, upserts."""
