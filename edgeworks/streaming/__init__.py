"""Structured Streaming jobs: per-key state for micro-batches, and runners."""
