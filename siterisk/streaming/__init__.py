"""Structured Streaming jobs that keep monitoring results current as records arrive."""
