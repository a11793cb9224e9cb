"""Structured Streaming jobs. Each starts its queries in a `StreamRun`."""
