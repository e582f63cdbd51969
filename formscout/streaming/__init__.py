"""Structured Streaming jobs: keep unit counters current and emit new downloads."""
